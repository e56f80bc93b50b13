"""Streaming version of the keyed load: ingests the monthly files landed since the last run."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.plans.loads.deliveries import land_trip_files
from tripyard.plans.loads.keyed import (
    FileOutcome,
    create_keyed_table,
    keyed_table,
    load_files,
)
from tripyard.schemas import YELLOW, TripLayout
from tripyard.sinks.ledger import read_ledger
from tripyard.sinks.tables import create_scratch_database
from tripyard.sources.dataset import read_source, split_evenly
from tripyard.sources.landing import Landing
from tripyard.streaming.batches import process_available_batches


def load_new_files(
    spark: SparkSession,
    landing: Landing,
    layout: TripLayout,
    database: str,
    checkpoint: str,
) -> list[FileOutcome]:
    """Load one taxi colour's files that are not yet in the checkpoint, in arrival order.

    Files must appear atomically, so write them elsewhere and move them in. A malformed or truncated
    file is rejected without blocking other files and is not retried; once it is fixed, load it with
    ``load_month``. The keyed table is the job's only deduplication state, so replaying a batch adds
    no duplicates.
    """
    create_keyed_table(spark, database, layout)
    outcomes = []

    def load_batch(batch_df: DataFrame, _load_id: str) -> None:
        filenames = [name for (name,) in batch_df.distinct().collect()]
        ordered_filenames = landing.in_arrival_order(spark, filenames)
        outcomes.extend(load_files(spark, landing, ordered_filenames, database, layout))

    process_available_batches(
        landing.arrivals(spark, layout.file_prefix), checkpoint, load_batch
    )
    return outcomes


def incremental_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's yellow files over two incremental runs and return the keyed table."""
    staging = land_trip_files(spark, data_dir, prefix=YELLOW.file_prefix)
    files_df = read_source(spark, data_dir, "trip_files")
    yellow_files_df = files_df.filter(F.col("filename").startswith(YELLOW.file_prefix))
    ordered_filenames = [
        name
        for _, name in sorted(yellow_files_df.select("landed_at", "filename").collect())
    ]

    folder = storage.create_scratch_folder(spark, "arrivals")
    landing = replace(staging, folder=f"{folder}/files")
    storage.make_folder(spark, landing.folder)
    database = create_scratch_database(spark)
    start_epoch_seconds = int(time.time()) - len(ordered_filenames)
    for batch in split_evenly(ordered_filenames, 2) or [[]]:
        for name in batch:
            landed_at_millis = 1000 * (
                start_epoch_seconds + ordered_filenames.index(name)
            )
            storage.move(spark, staging.path(name), landing.path(name))
            storage.set_modification_time(spark, landing.path(name), landed_at_millis)
        load_new_files(spark, landing, YELLOW, database, f"{folder}/checkpoint")
    return read_ledger(spark, keyed_table(database, YELLOW))
