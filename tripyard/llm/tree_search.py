"""Distributed set similarity self-join using signature trees.

Sets that share a prefix token go to the same *bucket* (column ``home``), identified by their
minimum node ID. If that node has most of its own prefix in a bucket with a smaller ID, the two
buckets are merged, so near-duplicates are compared once rather than once per token. The sets in a
bucket form the leaves of one tree, which is traversed against itself.

A bucket too large for one task is split into *chunks*. The tree levels above the chunks are stored
as DataFrames and traversed with joins. Each chunk pair that survives pruning is a *tile*, which a
single task processes with ``signature_tree``.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.ragged import flatten_bytes
from tripyard.llm.signature_tree import Traversal, build_tree, make_leaves
from tripyard.llm.workers import Batches, map_batches, group_sorted_batches
from tripyard.operators.materialize import materialize
from tripyard.session import get_parallelism

_FAN_OUT = 16
_BITMAP_WORDS = 512

# A set's weight is its shingle count. This minimum also bounds the number of leaves per chunk.
_MIN_WEIGHT = 512


class TreeSearch:
    """Similarity search over ``sets_df``, which has one row per set.

    Expects the columns ``node``, ``size``, ``shingles`` (those also found in other sets),
    ``shared`` (their count) and ``prefix``, which must overlap the prefix of any similar set.
    """

    def __init__(
        self, threshold: Fraction, chunk_weight: int, sets_df: DataFrame, folder: str
    ) -> None:
        self._threshold = threshold
        self._chunk_weight = chunk_weight
        self._folder = folder
        self._tasks = get_parallelism(sets_df.sparkSession)
        self._shingles = sets_df.filter("shingles IS NOT NULL").select(
            "node", "shingles"
        )
        members = materialize(_residents(sets_df, folder), folder)
        num_chunks = F.ceil(
            F.sum(F.least("weight", F.lit(chunk_weight // 4))) / chunk_weight
        )
        chunk_counts = materialize(
            members.groupBy("home").agg(num_chunks.alias("chunks")), folder
        )
        self._residents = members.join(chunk_counts, "home")
        self._has_large_homes = chunk_counts.filter("chunks > 1").count() > 0

    def all_links(self) -> DataFrame:
        """Return every similar pair as an edge from ``node`` to the smaller ID ``lesser``."""
        members = self._residents.withColumn("label", F.col("node"))
        small_tiles = members.filter("chunks = 1").selectExpr(
            "*", "0 AS a", "0 AS b", "0 AS chunk"
        )
        edges = self._traverse(small_tiles.join(self._shingles, "node"), spanning=False)
        if self._has_large_homes:
            edges = edges.union(self._traverse_large(members, spanning=False))
        return edges.distinct()

    def components(self) -> DataFrame:
        """Return each linked ``node`` with its connected component's minimum ID as ``lesser``.

        Large buckets are first split into random chunks twice, which connects almost all
        near-duplicates. The full tree traversal can then skip pairs that are already connected.
        """
        salts = "array(pmod(xxhash64(node, 1), chunks), chunks + pmod(xxhash64(node, 2), chunks))"
        tiles = (
            self._residents.join(self._shingles, "node")
            .withColumn("chunk", F.expr(f"explode(if(chunks = 1, array(0L), {salts}))"))
            .selectExpr("*", "chunk AS a", "chunk AS b", "node AS label")
        )
        roots = connected_components(self._traverse(tiles, spanning=True), self._folder)
        if not self._has_large_homes:
            return roots
        labelled = self._residents.join(roots, "node", "left").withColumn(
            "label", F.coalesce("lesser", "node")
        )
        new_edges = materialize(
            self._traverse_large(labelled, spanning=True), self._folder
        )
        if not new_edges.count():
            return roots
        return connected_components(roots.union(new_edges), self._folder)

    def _traverse_large(self, members: DataFrame, spanning: bool) -> DataFrame:
        chunked = self._place_in_chunks(members.filter("chunks > 1"))
        chunked = materialize(chunked.join(self._shingles, "node"), self._folder)
        summaries = chunked.groupBy("home", "chunk").applyInArrow(
            _summarize, _SUMMARY_SCHEMA
        )
        levels = [materialize(summaries, self._folder)]
        max_chunk_id = levels[0].agg(F.max("place")).first()[0]
        while max_chunk_id >= _FAN_OUT ** len(levels):
            levels.append(materialize(_build_parent_level(levels[-1]), self._folder))
        pairs = levels[-1].selectExpr("home", "0L AS a", "0L AS b").distinct()
        for level in reversed(levels):
            pairs = materialize(
                _expand_candidate_pairs(pairs, level, self._threshold), self._folder
            )
        tile_chunks = pairs.withColumn(
            "chunk", F.explode(F.array_distinct(F.array("a", "b")))
        )
        return self._traverse(tile_chunks.join(chunked, ["home", "chunk"]), spanning)

    def _place_in_chunks(self, members: DataFrame) -> DataFrame:
        """Split each bucket into chunks by weight, ordered by large component and then ``kind``."""
        columns = ["home", "node", "label", "size", "kind", "weight"]
        members = materialize(members.select(columns), self._folder)
        component_weights = members.groupBy("home", "label").agg(
            F.sum("weight").alias("total")
        )
        large = component_weights.filter(F.col("total") >= self._chunk_weight // 2)
        large = materialize(
            large.selectExpr("home", "label", "label AS section"), self._folder
        )
        members = members.join(large, ["home", "label"], "left").fillna(-1, "section")
        cumulative_window = Window.partitionBy("home").orderBy("section", "kind")
        weight_ranges = materialize(
            members.groupBy("home", "section", "kind")
            .agg(F.sum("weight").alias("span"))
            .withColumn(
                "before", F.sum("span").over(cumulative_window) - F.col("span")
            ),
            self._folder,
        )
        chunk = F.expr(
            f"(before + pmod(xxhash64(node), span)) div {self._chunk_weight} AS chunk"
        )
        return members.join(weight_ranges, ["home", "section", "kind"]).select(
            *columns[:-1], chunk
        )

    def _traverse(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Find edges in each tile (``home``, ``a``, ``b``), whose rows have ``chunk`` a or b."""
        threshold = self._threshold

        def traverse_tiles(batches: Batches) -> Batches:
            for _, tile_batches in group_sorted_batches(batches, "home", "a", "b"):
                tile = pa.concat_batches(list(tile_batches))
                data, offsets = flatten_bytes(tile["shingles"])
                sizes, labels = (
                    tile[name].to_numpy().tolist() for name in ("size", "label")
                )
                leaves = make_leaves(data.view(np.uint64), offsets // 8, sizes, labels)
                chunk_ids = tile["chunk"].to_numpy()
                traversal = Traversal(threshold, spanning)
                if split := int(np.searchsorted(chunk_ids, chunk_ids[-1])):
                    traversal.between(
                        build_tree(leaves[:split]), build_tree(leaves[split:])
                    )
                else:
                    traversal.within(build_tree(leaves))
                if edges := list(traversal.links()):
                    yield pa.record_batch(list(np.array(edges).T), ["node", "lesser"])

        keys = ["home", "a", "b", "chunk", "kind", "label"]
        tiles = tiles.select(*keys, "size", "shingles").repartition(
            self._tasks, "home", "a", "b"
        )
        return map_batches(
            tiles.sortWithinPartitions(keys), traverse_tiles, "node long, lesser long"
        )


def _residents(sets_df: DataFrame, folder: str) -> DataFrame:
    """Assign sets to buckets, returning one row per membership with ``weight`` and ``kind``.

    Sets of the same ``kind`` have a similar size and the same number of unshared shingles, which
    keeps the pruning bounds tight.
    """
    postings = sets_df.selectExpr(
        *("node", "size", f"greatest(shared, {_MIN_WEIGHT}) AS weight"),
        "shiftleft(floor(4 * log2(size)), 32) + size - shared AS kind",
        *("size(prefix) AS tokens", "explode(prefix) AS token"),
    )
    buckets = postings.groupBy("token").agg(
        F.min("node").alias("home"), F.expr("count(*) AS sets")
    )
    buckets = materialize(buckets.filter("sets > 1").drop("sets"), folder)
    members = postings.join(buckets, "token").drop("token")
    members = materialize(members.groupBy(*members.columns).count(), folder)
    bucket_merges = members.filter("2 * count > tokens AND home < node")
    return (
        members.join(
            bucket_merges.selectExpr("node AS home", "home AS target"), "home", "left"
        )
        .selectExpr("coalesce(target, home) AS home", "node", "size", "weight", "kind")
        .distinct()
    )


# A tree node at chunk level or above. Tokens can collide in its bitmap, and `slack` is the maximum
# number of tokens that any member set loses to collisions.
_SUMMARY_SCHEMA = (
    "home long, place long, label long, least_size long, most_shared long, least_own long,"
    " slack long, bitmap array<long>"
)


def _summarize(chunk: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(chunk["shingles"].combine_chunks())
    bit_indices = (data.view(np.uint64) % (64 * _BITMAP_WORDS)).astype(np.int64)
    is_set = np.bincount(bit_indices, minlength=64 * _BITMAP_WORDS) > 0
    member_bits = np.split(bit_indices, offsets[1:-1] // 8)
    labels = pc.unique(chunk["label"])
    return pa.table(
        {
            "home": chunk["home"][:1],
            "place": chunk["chunk"][:1],
            "label": labels if len(labels) == 1 else pa.nulls(1, pa.int64()),
            "least_size": [pc.min(chunk["size"]).as_py()],
            "most_shared": [max(map(len, member_bits))],
            "least_own": [(chunk["size"].to_numpy() - np.diff(offsets) // 8).min()],
            "slack": [
                max(
                    np.count_nonzero(np.diff(np.sort(bits)) == 0)
                    for bits in member_bits
                )
            ],
            "bitmap": [np.packbits(is_set).view(np.int64)],
        }
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    empty_bitmap = F.array_repeat(F.lit(0).cast("bigint"), _BITMAP_WORDS)
    has_single_label = (F.count("label") == F.count("*")) & (
        F.min("label") == F.max("label")
    )
    return level.groupBy("home", F.expr(f"place div {_FAN_OUT}").alias("place")).agg(
        F.when(has_single_label, F.min("label")).alias("label"),
        F.min("least_size").alias("least_size"),
        F.max("most_shared").alias("most_shared"),
        F.min("least_own").alias("least_own"),
        F.max("slack").alias("slack"),
        F.aggregate(
            F.collect_list("bitmap"),
            empty_bitmap,
            lambda acc, bitmap: F.zip_with(acc, bitmap, lambda x, y: x.bitwiseOR(y)),
        ).alias("bitmap"),
    )


def _expand_candidate_pairs(
    pairs: DataFrame, level: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run one dual-tree traversal step, returning the child pairs that could still yield edges."""

    def select_children(key: str, alias: str) -> DataFrame:
        return level.selectExpr(
            "home", f"place div {_FAN_OUT} AS {key}", f"struct(*) AS {alias}"
        )

    intersection = "zip_with(x.bitmap, y.bitmap, (p, q) -> p & q)"
    common_bits = f"aggregate({intersection}, 0, (n, word) -> n + bit_count(word))"
    max_overlap = (
        f"least({common_bits} + least(x.slack, y.slack), x.most_shared, y.most_shared)"
    )
    min_diff = " + ".join(
        f"greatest({n}.least_size - overlap, {n}.least_own)" for n in "xy"
    )
    return (
        pairs.join(select_children("a", "x"), ["home", "a"])
        .join(select_children("b", "y"), ["home", "b"])
        .filter("x.place <= y.place AND (x.label = y.label) IS NOT TRUE")
        .withColumn("overlap", F.expr(max_overlap))
        .filter(
            f"overlap * {threshold.denominator} >= (overlap + {min_diff}) * {threshold.numerator}"
        )
        .selectExpr("home", "x.place AS a", "y.place AS b")
    )
