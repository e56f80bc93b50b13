"""Match refunds to the charges they reverse, regardless of arrival order or delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.functions.times import month_label
from tripyard.operators.materialize import materialize
from tripyard.operators.ordering import block_count
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import GREEN, PERIOD
from tripyard.session import get_parallelism
from tripyard.sinks.ledger import (
    LOAD_ID,
    append_load,
    create_ledger,
    find_candidate_matches,
    read_ledger,
)
from tripyard.sinks.tables import allocate_scratch_table_name
from tripyard.sources.dataset import read_trips
from tripyard.streaming.batches import process_available_batches, replay_as_stream

_RIDE_KEY = ["vendorid", "pickup_time", "dropoff_time", PICKUP, DROPOFF]
_FARE_COLUMNS = ["row_id", *_RIDE_KEY, "fare_amount"]
_REFUND_MATCH_SCHEMA = {
    "refund_row_id": "bigint",
    "charge_row_id": "bigint",
    "pickup_time": "timestamp_ntz",
    "fare_amount": "double",
}
_PAIRS_PER_BUCKET = 100_000


def match_refunds(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Append every refund-charge pair with the same ride key and opposite fares to ``table``.

    Fare history is stored in ``<table>_fares``. Each micro-batch is joined to its candidate matches
    in that history, and a pair is written by the batch that delivers its second record.
    """
    fares_table = f"{table}_fares"
    fares = trips.select(*_FARE_COLUMNS).dropna().filter("fare_amount <> 0")
    create_ledger(trips.sparkSession, fares_table, dict(fares.dtypes))
    create_ledger(trips.sparkSession, table, _REFUND_MATCH_SCHEMA)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        candidates = find_candidate_matches(
            append_load(batch, fares_table, load_id), fares_table, _RIDE_KEY
        )
        with storage.temporary_folder(batch.sparkSession, "batch") as temp_dir:
            pairs = match_refunds_to_charges(
                candidates.withColumn("is_new", F.col(LOAD_ID) == load_id), temp_dir
            )
            append_load(pairs, table, load_id)

    process_available_batches(
        fares.withColumn(PERIOD, month_label("pickup_time")), checkpoint, write_batch
    )


def match_refunds_to_charges(
    fares: DataFrame, temp_dir: str | None = None
) -> DataFrame:
    """Return all matching refund-charge pairs where at least one record has ``is_new`` set.

    A ride produces charges * refunds output rows, which Spark's skew handling cannot detect.
    Both sides are therefore counted first and the join is salted: the larger side is hashed into
    salt buckets (the ``lot`` column), and the smaller side is replicated to every bucket.
    """
    ride_key = F.struct(*_RIDE_KEY, F.abs("fare_amount").alias("fare_amount")).alias(
        "ride"
    )
    fares = fares.select(
        ride_key, "row_id", "is_new", F.expr("fare_amount > 0 AS is_charge")
    )
    rides = (
        fares.groupBy("ride")
        .agg(
            F.expr("count_if(is_charge) AS charges"),
            F.expr("count_if(NOT is_charge) AS refunds"),
            F.expr("bool_or(is_new) AS has_news"),
        )
        .filter("has_news AND charges > 0 AND refunds > 0")
        .selectExpr(
            "ride",
            "monotonically_increasing_id() AS ride_no",
            "charges >= refunds AS deal_charges",
            f"least(ceil(double(charges) * refunds / {_PAIRS_PER_BUCKET}),"
            f" {block_count(fares.sparkSession)}) AS lots",
        )
    )
    hashed_salt = "array(pmod(hash(row_id), lots))"
    all_salts = "sequence(0, lots - 1)"
    salts_expr = f"if(is_charge = deal_charges, {hashed_salt}, {all_salts})"
    ride_fares = materialize(fares.join(materialize(rides, temp_dir), "ride"), temp_dir)
    salted = ride_fares.withColumn("lot", F.explode(F.expr(salts_expr))).repartition(
        get_parallelism(fares.sparkSession), "ride_no", "lot"
    )
    refunds = salted.filter("NOT is_charge").selectExpr(
        "ride_no", "lot", "row_id AS refund_row_id", "is_new AS refund_is_new"
    )
    return (
        salted.filter("is_charge")
        .selectExpr("ride_no", "lot", "row_id AS charge_row_id", "is_new", "ride.*")
        .join(refunds, ["ride_no", "lot"])
        .filter("is_new OR refund_is_new")
        .select(*_REFUND_MATCH_SCHEMA, month_label("pickup_time").alias(PERIOD))
    )


def stream_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the green trip files as a stream and return the matched refund-charge pairs."""
    source_df = read_trips(spark, data_dir, GREEN).select("filename", *_FARE_COLUMNS)
    table = allocate_scratch_table_name(spark, "refund_pairs")
    for stream, checkpoint in replay_as_stream(source_df, by="filename"):
        match_refunds(stream, table, checkpoint)
    return read_ledger(spark, table)
