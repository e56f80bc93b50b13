"""Models that train on historical trips and score later ones.

Input trips use the schema returned by ``tripyard.sources.dataset.normalize_trips``. Each model
trains on all eligible trips in a small, fixed number of passes. Iterative steps run on counts
aggregated by location, hour or bucket, whose cardinality does not grow with the number of trips.
"""
