"""Roll back the keyed load of a single file, e.g. when its publisher recalls it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.errors import LoadRefused
from tripyard.operators.keyed import first_per_key
from tripyard.plans.loads import keyed
from tripyard.plans.loads.deliveries import land_trip_files
from tripyard.schemas import PERIOD, YELLOW, TripLayout
from tripyard.sinks import ledger
from tripyard.sinks.publish import get_distinct_periods
from tripyard.sinks.tables import cluster_for_write, read_table, create_scratch_database
from tripyard.sources.landing import Landing
from tripyard.sources.monthly import MonthlyFile

# Load id prefix for restored trips.
RESTORED_PREFIX = "restored-"


def withdraw_file(
    spark: SparkSession,
    landing: Landing,
    filename: str,
    loaded_filenames: Sequence[str],
    database: str,
    layout: TripLayout,
    *,
    just_loaded: Sequence[keyed.FileOutcome] = (),
) -> None:
    """Roll back one file, leaving the keyed table as if the file had never been loaded.

    ``loaded_filenames`` must be in load order. Duplicates of the file's trips in later files were
    skipped at load time, so those files are restaged and each withdrawn trip is replaced by its
    first duplicate, if any. All affected months are overwritten atomically. Raises
    ``LoadRefused`` if a later file is missing from the landing folder, since its trips cannot
    be restored.

    Immediately after a load, and only if nothing else has been staged since, pass its outcomes as
    ``just_loaded``. If that load included all the later files, the staging table is reused and the
    files are not read again.
    """
    table = keyed.create_keyed_table(spark, database, layout)
    stored_trips = ledger.recover_and_read_ledger(spark, table)
    is_withdrawn = F.col("filename") == filename
    if not (affected_months := get_distinct_periods(stored_trips.filter(is_withdrawn))):
        return
    later_filenames = (
        loaded_filenames[loaded_filenames.index(filename) + 1 :]
        if filename in loaded_filenames
        else loaded_filenames
    )
    staged_trips = _get_staged_trips(
        spark, landing, later_filenames, database, layout, just_loaded
    )

    in_affected_months = F.col(PERIOD).isin(affected_months)
    withdrawn_keys = stored_trips.filter(in_affected_months & is_withdrawn).select(
        keyed.KEY
    )
    duplicates = staged_trips.filter(in_affected_months & ~is_withdrawn).join(
        withdrawn_keys, keyed.KEY, "left_semi"
    )
    restored_trips = first_per_key(
        duplicates, [keyed.KEY], [keyed.POSITION]
    ).withColumn(ledger.LOAD_ID, F.lit(RESTORED_PREFIX + uuid.uuid4().hex))
    retained_trips = stored_trips.filter(in_affected_months & ~is_withdrawn).drop(
        ledger.VERSION
    )
    output_trips = retained_trips.unionByName(restored_trips.drop(keyed.POSITION))
    ledger.overwrite_months(
        cluster_for_write(output_trips, [PERIOD]), table, affected_months
    )


def _get_staged_trips(
    spark: SparkSession,
    landing: Landing,
    filenames: Sequence[str],
    database: str,
    layout: TripLayout,
    just_loaded: Sequence[keyed.FileOutcome],
) -> DataFrame:
    """Return the valid files' keyed rows, restaging unless all were just loaded in this order."""
    outcomes = [outcome for outcome in just_loaded if outcome.filename in filenames]
    if not outcomes or [outcome.filename for outcome in outcomes] != list(filenames):
        outcomes = keyed.stage_files(
            spark, landing, filenames, database, layout
        ).outcomes
    if missing_file_errors := [
        outcome.reason for outcome in outcomes if outcome.status == keyed.MISSING
    ]:
        raise LoadRefused("; ".join(missing_file_errors))
    valid_filenames = [
        outcome.filename for outcome in outcomes if outcome.status == keyed.LOADED
    ]
    return (
        read_table(spark, keyed.staging_table(database, layout))
        .filter(F.col("filename").isin(valid_filenames))
        .select(*keyed.keyed_columns(layout), PERIOD, keyed.POSITION)
    )


def withdraw_loaded_file(
    spark: SparkSession, data_dir: str, filename: str = MonthlyFile().filename
) -> DataFrame:
    """Load all yellow files, withdraw one (January 2021 by default) and return the keyed trips."""
    landing = land_trip_files(spark, data_dir, prefix=YELLOW.file_prefix)
    filenames = landing.filenames(spark)
    database = create_scratch_database(spark)
    outcomes = keyed.load_files(spark, landing, filenames, database, YELLOW)
    withdraw_file(
        spark, landing, filename, filenames, database, YELLOW, just_loaded=outcomes
    )
    return read_table(spark, keyed.keyed_table(database, YELLOW)).select(
        *(
            keyed.KEY,
            "filename",
            F.col(ledger.LOAD_ID).startswith(RESTORED_PREFIX).alias("restored"),
        ),
        *(YELLOW.pickup, "pulocationid", "dolocationid", "passenger_count"),
        *("fare_amount", "tip_amount", "total_amount"),
    )
