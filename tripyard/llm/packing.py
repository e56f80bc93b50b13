"""Pack documents into training sequences with balanced compute cost and little padding.

With attention masked at document boundaries, a piece of n tokens costs ``n + attention * n * n``.
Sequences of equal length can therefore vary widely in cost, and the most expensive one bottlenecks
a training step. Pieces are distributed evenly across pools. Each pool allocates the minimum number
of sequences and assigns its pieces, in descending cost order, to the lowest-cost sequence they fit.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    row_indices,
    row_slices,
)
from tripyard.llm.tokenizing import broadcast_encoder, unpack_ids
from tripyard.llm.workers import Batches, select_id_and_text, map_batches, split_batches
from tripyard.session import get_parallelism

# Per layer of width d, n tokens cost about 24 * d^2 * n + 4 * d * n^2 FLOPs. Assumes d = 1024.
ATTENTION_COST_FACTOR = 1 / (6 * 1024)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary"
)


class Placement(NamedTuple):
    """Maps tokens ``[skipped, skipped + length)`` of ``piece`` to ``offset`` in ``sequence``."""

    sequence: int
    offset: int
    piece: int
    skipped: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    capacity: int = 2048,
    attention: float = ATTENTION_COST_FACTOR,
    pool_pieces: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (contiguous from 0), ``cost`` and the
    packed ``ids``. Each pool of ``pool_pieces`` pieces needs less than one sequence of padding.

    Every row is a document terminated by ``end_id``, even with a null or duplicate id. A null or
    empty text yields only ``end_id``. A long text fills whole sequences and its remainder is packed.
    Cost ties are broken deterministically. Empty input returns no rows. Other columns are ignored.
    """
    if capacity < 1 or pool_pieces < 1 or attention < 0:
        raise ValueError(
            "capacity and pool_pieces must be positive, and attention not negative"
        )
    docs = select_id_and_text(docs, id_column, text_column)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    id_dtype = encoder().narrow_type(end_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=4 << 20):
            ids, offsets = encoder().encode(batch["text"], end_id)
            doc_piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = row_indices(doc_piece_offsets)
            start = (
                np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
            ) * capacity
            bounds = np.append(offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "ids": to_binary_array(ids.astype(id_dtype), bounds),
                }
            )

    def pack_partition(batches: Batches) -> Batches:
        base_sequence_id = TaskContext.get().partitionId() << 33
        for pool in _pool_batches(batches, pool_pieces):
            data, offsets = flatten_bytes(pool["ids"])
            ids, offsets = data.view(id_dtype), offsets // id_dtype.itemsize
            placements = np.array(
                pack_balanced(np.diff(offsets).tolist(), capacity, attention)
            )
            for rows in row_slices(lengths_to_offsets(placements[:, -1])):
                sequence, offset, piece, piece_offset, length = placements[rows].T
                token_slices = [
                    ids[pos : pos + n]
                    for pos, n in zip(offsets[piece] + piece_offset, length)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pool["doc_id"].take(piece),
                        "start": pool["start"].to_numpy()[piece] + piece_offset,
                        "length": length,
                        "doc_tokens": pool["doc_tokens"].take(piece),
                        "sequence_id": base_sequence_id + sequence,
                        "offset": offset,
                        "cost": piece_cost(length, float(attention)),
                        "ids": to_binary_array(
                            np.concatenate(token_slices, dtype="<u4"),
                            lengths_to_offsets(length),
                        ),
                    }
                )
            base_sequence_id += placements[-1, 0] + 1

    # Round-robin partitioning avoids key skew. The sort mixes each pool and is reproducible.
    num_partitions = min(
        get_parallelism(docs.sparkSession),
        math.ceil(2 * docs.count() / pool_pieces) or 1,
    )
    shuffled_pieces = (
        map_batches(
            docs,
            tokenize_and_split,
            "doc_id long, start long, doc_tokens long, ids binary",
        )
        .repartition(num_partitions)
        .sortWithinPartitions(
            F.xxhash64("doc_id", "start"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_batches(shuffled_pieces, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return ``ids`` and piece ``lengths`` (for the attention mask) for each ``sequence_id``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = (
        pieces.withColumn("ids", unpack_ids("ids"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").cast("int").alias("used"))
    )
    pad_length = F.when(F.bit_count("used") == 1, 0).otherwise(capacity - F.col("used"))
    return sequences.select(
        "sequence_id",
        F.concat(
            F.flatten("parts.ids"), F.array_repeat(F.lit(pad_id), pad_length)
        ).alias("ids"),
        F.col("parts.length").alias("lengths"),
    )


def piece_cost(length: int | np.ndarray, attention: float) -> float | np.ndarray:
    """Estimate a piece's compute cost, in units of one token's pass through the linear layers."""
    return length + attention * length * length


def pack_balanced(
    lengths: list[int], capacity: int, attention: float
) -> list[Placement]:
    """Pack pieces of at most ``capacity`` tokens into the fewest sequences, balancing their cost.

    A piece that fits nowhere is split to fill the emptiest sequence, and its remainder is requeued.
    """
    num_sequences = math.ceil(sum(lengths) / capacity)
    free_space = np.full(num_sequences, capacity)
    costs = np.zeros(num_sequences)
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    placements = []
    while pending:
        _, piece, piece_offset = heapq.heappop(pending)
        length = lengths[piece] - piece_offset
        sequence = int(np.where(free_space >= length, costs, np.inf).argmin())
        if free_space[sequence] < length:
            sequence = int(free_space.argmax())
            remainder, length = length - int(free_space[sequence]), int(
                free_space[sequence]
            )
            heapq.heappush(pending, (-remainder, piece, piece_offset + length))
        placements.append(
            Placement(
                sequence,
                capacity - int(free_space[sequence]),
                piece,
                piece_offset,
                length,
            )
        )
        free_space[sequence] -= length
        costs[sequence] += piece_cost(length, attention)
    return sorted(placements)


def _pool_batches(batches: Batches, pool_size: int) -> Batches:
    buffered, num_rows = [], 0
    for batch in batches:
        while num_rows + len(batch) >= pool_size:
            yield pa.concat_batches([*buffered, batch[: pool_size - num_rows]])
            batch = batch[pool_size - num_rows :]
            buffered = []
            num_rows = 0
        buffered.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield pa.concat_batches(buffered)
