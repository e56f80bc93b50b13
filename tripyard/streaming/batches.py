"""Process a stream in micro-batches, and replay a table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.sources.dataset import split_evenly

REPLAY_WAVES = 3

BatchHandler = Callable[[DataFrame, str], None]


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, load_id)`` for each micro-batch since the checkpoint, then stop.

    After a failure, Spark replays the last batch with the same rows and the same ``load_id``.
    Passing that ID to ``publish_partitions`` gives exactly-once writes to each table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def replay_as_stream(
    df: DataFrame, by: str, waves: int = REPLAY_WAVES
) -> Iterator[tuple[DataFrame, str]]:
    """Replay ``df`` as a file stream in up to ``waves`` batches, ordered by ``by`` cast to string.

    After moving each batch into the source folder, yields a stream over that folder and the same
    checkpoint path. A job run on each stream therefore stops and resumes between batches. Rows with
    the same ``by`` value arrive together, and there is always at least one batch.
    """
    spark = df.sparkSession
    folder = storage.create_scratch_folder(spark, "replay")
    staging_folder = f"{folder}/waiting"
    source_folder = f"{folder}/feed"
    partition_key = F.concat(F.lit("x"), F.hex(F.col(by).cast("string")))
    df.withColumn("delivery", partition_key).write.parquet(
        staging_folder, partitionBy="delivery"
    )
    storage.make_folder(spark, source_folder)

    for batch in split_evenly(storage.list_names(spark, staging_folder), waves) or [[]]:
        for name in batch:
            storage.move(spark, f"{staging_folder}/{name}", f"{source_folder}/{name}")
        stream_df = spark.readStream.schema(df.schema).parquet(
            source_folder, recursiveFileLookup=True
        )
        yield stream_df, f"{folder}/checkpoint"
