"""Exact Jaccard similarity join on document word shingles, using signature trees.

1. Deduplicate texts into shingle sets and count each shingle's global frequency (see ``inquiry``).
2. Group candidates by prefix filtering: similar sets must share one of their rarest shingles.
3. Search each group with a signature tree (see ``tree_search`` and ``signature_tree``).

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.llm.inquiry import BLOCK_BYTES, count_blocks, range_slices, run_lookup
from tripyard.llm.ragged import (
    dictionary_encode,
    lengths_to_offsets,
    row_sums,
    text_slices,
)
from tripyard.llm.tree_search import TreeSearch
from tripyard.llm.words import EncodedWords
from tripyard.llm.workers import (
    Batches,
    compress_texts,
    decompress_texts,
    select_id_and_text,
    map_batches,
    split_batches,
)
from tripyard.operators.materialize import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Matching is ASCII case-insensitive and texts are never truncated. A text shorter than ``width``
    words forms a single shingle. A null text or one without words has no shingles and never
    matches. Every row is a document, even with a null or duplicate id, and repeated rows are exact
    duplicates. Empty input returns no rows. Other columns do not affect matching.
    ``block_bytes`` and ``chunk_shingles`` control task size and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text_column: str = "text"
    block_bytes: int = BLOCK_BYTES
    chunk_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        members = self._members(docs)
        # Materialize, because Spark splits a skewed join only if no aggregate shares its shuffle.
        min_ids = materialize(
            members.groupBy("root").agg(F.min("doc_id").alias("least"))
        )
        component_id = F.when(F.col("size") > 0, F.col("least")).otherwise(
            F.col("doc_id")
        )
        return members.join(min_ids, "root").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, choosing the lowest id and retaining all columns."""
        sort_key = F.struct(
            F.isnull("doc_id"), F.struct("doc_id", "digest").alias("key")
        )
        representatives = (
            self._members(docs)
            .filter("size > 0")
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"))
        )
        text = F.coalesce(self.text_column, F.lit(""))
        join_key = F.struct(
            F.col(self.id_column).cast("bigint").alias("doc_id"), _digest(text)
        )
        has_words = text.rlike(r"[^\x20\x09-\x0D]")
        deduplicated = (
            docs.select(join_key.alias("key"), F.struct("*").alias("row"))
            .join(representatives.select("first.key"), "key", "left_semi")
            .dropDuplicates(["key"])
        )
        return deduplicated.select("row.*").union(docs.filter(~has_words))

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts by minimum id, as ``doc_id`` and ``other_id``.

        An exact duplicate links only to the minimum id of its text, with ``same_text`` set. A group
        of n near-duplicates has up to n * n / 2 links; ``components`` avoids enumerating them.
        """
        folder = storage.create_scratch_folder(docs.sparkSession, "jaccard")
        shingle_sets = self._sets(docs, folder)
        doc_nodes = self._rows(docs).join(shingle_sets.filter("size > 0"), "digest")
        doc_nodes = materialize(doc_nodes.select("doc_id", "node"), folder)
        min_ids = materialize(
            doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first")), folder
        )
        pairs = TreeSearch(
            self._ratio, self.chunk_shingles, shingle_sets, folder
        ).all_links()
        near_duplicates = pairs.join(min_ids, "node").join(
            min_ids.toDF("lesser", "second"), "lesser"
        )
        exact_duplicates = doc_nodes.join(min_ids, "node").filter("doc_id <> first")
        return near_duplicates.selectExpr(
            "least(first, second) AS doc_id",
            "greatest(first, second) AS other_id",
            "false AS same_text",
        ).union(exact_duplicates.selectExpr("first", "doc_id", "true"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _rows(self, docs: DataFrame) -> DataFrame:
        rows = select_id_and_text(docs, self.id_column, self.text_column)
        return rows.select("doc_id", "text", _digest(F.col("text")))

    def _sets(self, docs: DataFrame, folder: str) -> DataFrame:
        """Build a shingle set and ``node`` id per distinct text. Only candidates get a ``prefix``."""
        texts = self._rows(docs).drop("doc_id")
        num_blocks = count_blocks(texts, self.block_bytes)
        shingle_sets = run_lookup(
            map_batches(texts, _deduplicate_and_compress, "text binary, digest binary"),
            F.pmod(F.xxhash64("digest"), F.lit(num_blocks)),
            _ShingleFrequencyLookup(self.width, self._ratio, num_blocks),
            "digest binary, size long, shared long, shingles binary, prefix array<long>",
        )
        return materialize(
            shingle_sets.withColumn("node", F.monotonically_increasing_id()), folder
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``digest``, ``size`` and component ``root``."""
        with storage.temporary_folder(docs.sparkSession, "jaccard") as folder:
            shingle_sets = self._sets(docs, folder)
            roots = TreeSearch(
                self._ratio, self.chunk_shingles, shingle_sets, folder
            ).components()
            labelled = shingle_sets.join(roots, "node", "left").select(
                "digest", "size", F.coalesce("lesser", "node").alias("root")
            )
            return materialize(self._rows(docs).drop("text").join(labelled, "digest"))


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def _deduplicate_by_digest(
    rows: pa.RecordBatch | pa.Table,
) -> pa.RecordBatch | pa.Table:
    return rows.take(pc.index_in(pc.unique(rows["digest"]), rows["digest"]))


def _deduplicate_and_compress(batches: Batches) -> Batches:
    for batch in split_batches(map(_deduplicate_by_digest, batches)):
        yield batch.set_column(0, "text", compress_texts(batch["text"]))


@dataclass(frozen=True)
class _ShingleFrequencyLookup:
    """Looks up how many sets contain each shingle, as a log-scale bucket (0 for a single set)."""

    width: int
    threshold: Fraction
    ranges: int

    def ask(self, block: pa.Table) -> Iterator[tuple[int, bytes]]:
        hashes, counts = np.unique(
            self._shingles(_deduplicate_by_digest(block))[0], return_counts=True
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        # 32 bits of the hash are enough: collisions only overestimate a shingle's frequency.
        keys = hashes.astype("<u4")
        counts = counts.astype("<u4")
        for range_id, rows in range_slices(
            ((hashes >> 32) * self.ranges >> 32).astype(np.int64)
        ):
            size_header = (rows.stop - rows.start).to_bytes(4)
            yield range_id, size_header + keys[rows].tobytes() + compress(
                counts[rows].tobytes()
            )

    def answer(self, requests: list[bytes]) -> list[bytes]:
        decompress = zstandard.ZstdDecompressor().decompress
        sizes = [int.from_bytes(req[:4]) for req in requests]
        keys = b"".join(req[4 : 4 + 4 * size] for req, size in zip(requests, sizes))
        counts = b"".join(
            decompress(req[4 + 4 * size :]) for req, size in zip(requests, sizes)
        )
        codes, _ = dictionary_encode(np.frombuffer(keys, "<u4"))
        frequencies = np.bincount(codes, np.frombuffer(counts, "<u4"))
        buckets = np.round(4 * np.log2(frequencies)).astype(np.uint8)[codes]
        compress = zstandard.ZstdCompressor(level=1).compress
        return [
            compress(part.tobytes())
            for part in np.split(buckets, np.cumsum(sizes)[:-1])
        ]

    def finish(self, block: pa.Table, responses: list[bytes]) -> pa.Table:
        block = _deduplicate_by_digest(block)
        hashes, offsets = self._shingles(block)
        payload = b"".join(map(zstandard.ZstdDecompressor().decompress, responses))
        buckets = np.frombuffer(payload, np.uint8)[
            np.unique(hashes, return_inverse=True)[1]
        ]
        sizes = np.diff(offsets)
        shared_counts = row_sums(buckets > 0, offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        shingles = [None] * len(block)
        prefixes = [None] * len(block)
        for row in np.flatnonzero((shared_counts >= min_overlap) & (sizes > 0)):
            row_hashes, row_buckets = (
                column[offsets[row] : offsets[row + 1]] for column in (hashes, buckets)
            )
            rarest_first = row_hashes[np.argsort(row_buckets, kind="stable")][
                -shared_counts[row] :
            ]
            shingles[row] = rarest_first.tobytes()
            prefixes[row] = rarest_first[
                : shared_counts[row] - min_overlap[row] + 1
            ].view(np.int64)
        return pa.table(
            {
                "digest": block["digest"],
                "size": sizes,
                "shared": shared_counts,
                "shingles": pa.array(shingles, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = decompress_texts(block["text"])
        words = (
            EncodedWords(texts[rows], fold_case=True) for rows in text_slices(texts)
        )
        chunks = [chunk.shingle_sets(self.width) for chunk in words]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
        return np.concatenate([hashes for hashes, _ in chunks]), lengths_to_offsets(
            sizes
        )
