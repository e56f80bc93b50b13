"""Distributed lookup that joins blocks of texts with corpus-wide data on their words or shingles.

Exploding to one row per word would shuffle many times the corpus size. Instead, texts are
compressed and shuffled once into *blocks*. Each block hash-partitions its distinct keys into
*ranges* and sends one packed request row per range. A range receives every request for its keys and
responds in request order. A key that appears in every text therefore costs only one entry per
block, which avoids hot-key skew.

Blocks are determined by row content, so a retried task has the same requests and responses.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.ragged import as_list
from tripyard.llm.workers import ship_package
from tripyard.session import get_parallelism

BLOCK_BYTES = 8 << 20

_MESSAGE_SCHEMA = "block long, range long, message binary"


class DistributedLookup(Protocol):
    """The three lookup phases. Requests must not depend on a block's arbitrary row order."""

    def ask(self, block: pa.Table) -> Iterable[tuple[int, bytes]]:
        """Return a ``(range_id, request)`` pair for each hash range the block has keys in."""

    def answer(self, requests: list[bytes]) -> list[bytes]:
        """Return one response per request for a single hash range."""

    def finish(self, block: pa.Table, responses: list[bytes]) -> pa.Table:
        """Build the block's result from its responses, which are sorted by ascending range id."""


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the block count for about ``block_bytes`` of ``text`` each and full parallelism."""
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    return max(get_parallelism(docs.sparkSession), math.ceil(total_bytes / block_bytes))


def range_slices(range_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct id in the sorted ``range_ids`` with the slice it occupies."""
    bounds = [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(range_ids)]
    return (
        (int(range_ids[start]), slice(start, end)) for start, end in pairwise(bounds)
    )


def run_lookup(
    df: DataFrame, block_id: Column, lookup: DistributedLookup, schema: str
) -> DataFrame:
    """Run the lookup for all blocks. ``ask`` and ``finish`` reuse the same shuffle of ``df``."""
    ship_package(df.sparkSession)

    def build_requests(group: pa.Table) -> pa.Table:
        requests = dict(lookup.ask(group))
        return pa.table(
            {
                "block": pa.repeat(group["block"][0], len(requests)),
                "range": pa.array(requests.keys(), pa.int64()),
                "message": pa.array(requests.values(), pa.binary()),
            }
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        responses = pa.array(lookup.answer(as_list(requests["message"])), pa.binary())
        return requests.drop_columns("message").append_column("message", responses)

    def build_result(group: pa.Table, responses: pa.Table) -> pa.Table:
        return lookup.finish(group, as_list(responses.sort_by("range")["message"]))

    blocks = df.withColumn("block", block_id.cast("bigint")).groupBy("block")
    responses_df = (
        blocks.applyInArrow(build_requests, _MESSAGE_SCHEMA)
        .groupBy("range")
        .applyInArrow(build_responses, _MESSAGE_SCHEMA)
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        build_result, schema
    )
