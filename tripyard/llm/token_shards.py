"""Store a tokenized corpus as compressed shards with random access to individual documents.

Each document is one Zstandard frame (see ``seekable``). Frames are built map-side, so the single
shuffle that sorts the corpus moves compressed token ids instead of text.
"""

from __future__ import annotations

import math
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm import files, seekable
from tripyard.llm.ragged import (
    as_list,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    row_slices,
)
from tripyard.llm.tokenizing import broadcast_encoder
from tripyard.llm.workers import (
    Batches,
    select_id_and_text,
    map_batches,
    group_sorted_batches,
    split_batches,
)
from tripyard.session import get_parallelism

_FRAME_SCHEMA = (
    "shard int, doc_id long, frame binary, id_width int, n_tokens long, checksum long"
)
_MANIFEST_SCHEMA = (
    "shard int, file string, first_id long, last_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Sentinel that makes null ids sort first.
_NULL_ID = -(2**63)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_docs: int = 200_000,
    level: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each text's token ids, followed by ``end_id``, in ascending order of document id.

    Shards hold about ``shard_docs`` documents, or fewer if that improves parallelism. A null or
    empty text is stored as just ``end_id``, and long texts are never truncated. Every row is
    written, including duplicates. Null ids sort first, and rows with the same id sort by checksum.
    An empty table produces a manifest with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = files.prepare_output_folder(spark, folder)
    docs = select_id_and_text(docs, id_column, text_column)
    bounds = _compute_shard_bounds(
        docs, max(get_parallelism(spark), math.ceil(docs.count() / shard_docs))
    )
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def make_frames(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=level).compress
        id_type = get_encoder().narrow_type(end_id)
        for batch in split_batches(batches, size=4 << 20):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            payloads = as_list(to_binary_array(token_ids.astype(id_type), offsets))
            checksums = np.fromiter(
                map(seekable.checksum, payloads), np.int64, len(payloads)
            )
            yield pa.record_batch(
                {
                    "shard": _assign_shards(bounds, batch["doc_id"], checksums),
                    "doc_id": batch["doc_id"],
                    "frame": pa.array(map(compress, payloads), pa.binary()),
                    "id_width": np.full(len(batch), id_type.itemsize, np.int32),
                    "n_tokens": np.diff(offsets),
                    "checksum": checksums,
                }
            )

    frames = map_batches(docs, make_frames, _FRAME_SCHEMA).repartitionById(
        len(bounds) + 1, "shard"
    )
    sorted_frames = frames.sortWithinPartitions("shard", "doc_id", "checksum", "frame")
    manifest = map_batches(
        sorted_frames, lambda batches: _write_shards(batches, folder), _MANIFEST_SCHEMA
    )
    files.commit_manifest(manifest, folder)


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all stored documents, or only those with the given ids.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and the packed
    ``ids``. With ``doc_ids``, shards are pruned by id range and only the matching frames are
    fetched. A checksum mismatch in any fetched frame fails the job.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = files.read_manifest(spark, folder, _MANIFEST_SCHEMA).withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0))
    )

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard, requested_ids)

    return map_batches(
        shards.repartition(get_parallelism(spark)), read_shards, _DOCUMENT_SCHEMA
    )


def _compute_shard_bounds(docs: DataFrame, num_shards: int) -> np.ndarray:
    """Compute approximate id quantiles. A range shuffle would tokenize twice to sample them."""
    probabilities = F.lit([n / num_shards for n in range(1, num_shards + 1)])
    ids = F.coalesce("doc_id", F.lit(_NULL_ID))
    quantiles = (
        docs.agg(F.percentile_approx(ids, probabilities, 10 * num_shards)).first()[0]
        or []
    )
    return np.array(quantiles[:-1], np.int64)


def _assign_shards(
    bounds: np.ndarray, doc_ids: pa.Array, checksums: np.ndarray
) -> np.ndarray:
    """Assign shards by id range. A hot id that spans several bounds is salted by checksum."""
    ids = doc_ids.fill_null(_NULL_ID).to_numpy()
    first, last = (np.searchsorted(bounds, ids, side) for side in ("left", "right"))
    return (first + ((last - first) * checksums >> 32)).astype(np.int32)


def _write_shards(batches: Batches, folder: str) -> Batches:
    for (shard,), shard_batches in group_sorted_batches(batches, "shard"):
        filename = f"tokens-{shard:06d}.zst"
        metadata_batches = []
        with files.new_file(folder, filename) as out:
            for batch in shard_batches:
                data, offsets = flatten_bytes(batch["frame"])
                out.write(data)
                batch_metadata = batch.drop_columns("frame").append_column(
                    "size", pa.array(np.diff(offsets))
                )
                # Copy the metadata, since a view would keep the batch's frames in memory.
                metadata_batches.append(batch_metadata.take(np.arange(len(batch))))
            metadata = pa.concat_batches(metadata_batches)
            id_width, token_counts = (
                metadata["id_width"][0].as_py(),
                metadata["n_tokens"].to_numpy(),
            )
            entries = np.column_stack(
                [metadata["size"], token_counts * id_width, metadata["checksum"]]
            )
            out.write(seekable.build_trailer(metadata["doc_id"], id_width, entries))
        id_range = pc.min_max(metadata["doc_id"]).as_py()
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "file": [filename],
                "first_id": pa.array([id_range["min"]], pa.int64()),
                "last_id": pa.array([id_range["max"]], pa.int64()),
                "n_docs": [len(metadata)],
                "n_tokens": [token_counts.sum()],
            }
        )


def _read_shard(shard: dict, requested_ids: np.ndarray | None) -> Batches:
    if requested_ids is not None:
        if shard["first_id"] is None:
            return
        requested_ids = requested_ids[
            (requested_ids >= shard["first_id"]) & (requested_ids <= shard["last_id"])
        ]
        if not len(requested_ids):
            return
    with files.open_file(shard["path"]) as file:
        reader = seekable.ShardReader(file)
        lengths = np.diff(reader.token_offsets)
        positions = np.arange(len(lengths))
        if requested_ids is not None:
            positions = np.flatnonzero(
                pc.is_in(reader.doc_ids, pa.array(requested_ids))
            )
        for rows in row_slices(lengths_to_offsets(lengths[positions])):
            batch_positions = positions[rows]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids.take(batch_positions),
                    "start": shard["start"] + reader.token_offsets[batch_positions],
                    "n_tokens": lengths[batch_positions],
                    "ids": to_binary_array(
                        reader.read(batch_positions),
                        lengths_to_offsets(lengths[batch_positions]),
                    ),
                }
            )
