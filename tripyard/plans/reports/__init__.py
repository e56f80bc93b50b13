"""Analytical queries and reports on trip data.

Input trips use the schema returned by ``tripyard.sources.dataset.normalize_trips``. Unless a report
states otherwise, duplicate trips and refunds are all counted, zone names are matched exactly,
location ids that share a zone name are aggregated together, and null names form their own group.
"""
