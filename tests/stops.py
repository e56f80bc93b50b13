"""Fault injection helpers for simulating a crash partway through a job."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_statement(pattern: str, occurrence: int = 1) -> Iterator[None]:
    """Raise ``SimulatedCrash`` instead of running the nth SQL statement matching ``pattern``."""
    original_sql = SparkSession.sql
    match_counter = itertools.count(1)

    def patched_sql(spark: SparkSession, statement: str):
        if re.search(pattern, statement) and next(match_counter) == occurrence:
            raise SimulatedCrash(statement)
        return original_sql(spark, statement)

    with mock.patch.object(SparkSession, "sql", patched_sql):
        yield
