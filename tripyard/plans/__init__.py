"""Batch jobs.

Most jobs have two parts: a core function that takes DataFrames or table names, and an entry point
``(spark, data_dir)`` that runs it on a dataset with default parameters. Modules named ``*_sql``
contain equivalent DuckDB SQL queries that the tests use as reference implementations.
"""
