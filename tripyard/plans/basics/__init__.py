"""Individual load and report steps, each run in isolation against a dataset.

Use them to inspect one step's output on real data when debugging an unexpected job result.
"""
