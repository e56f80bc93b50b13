"""Byte-level BPE tokenization that encodes each distinct word in the corpus exactly once.

Texts are exploded into pre-tokens with their positions. Only distinct pre-tokens are shuffled (see
``inquiry``); their token ids are joined back and reassembled in position order. Decoding explodes
the ids and joins them to a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tripyard.llm.inquiry import BLOCK_BYTES, count_blocks, range_slices, run_lookup
from tripyard.llm.ragged import (
    as_list,
    to_binary_array,
    dictionary_encode,
    expand_codes,
    flatten_bytes,
    lengths_to_offsets,
    pack_lists,
    row_sums,
    text_slices,
)
from tripyard.llm.tokenizing import split_at_words
from tripyard.llm.words import hash_values
from tripyard.llm.workers import (
    Batches,
    arrow_column,
    compress_texts,
    decompress_texts,
    select_id_and_text,
    map_batches,
    split_batches,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so files above this size (millions of tokens) are rejected.
_MAX_RANKS_BYTES = 64 << 20

# Smallest UTF-8 lead byte for code points U+0500 and above.
_FIRST_LEAD_BYTE_AFTER_CYRILLIC = 0xD4

# Fast path: most chunks are one word with optional trailing punctuation and need no regex split.
_MARKS = b".,;:!?"
_PLAIN_CHUNK = rf"^ ?\p{{L}}+[{_MARKS.decode()}]?$"


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    *,
    round_trip: bool = False,
    pattern: str = PATTERN,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document's full text and return its ``doc_id`` and packed token ``ids``.

    ``round_trip`` adds the same ``decoded`` column as ``decode_documents`` without needing a second
    Python worker per task.

    No special tokens are used. Null or empty text yields no token ids. Rows with null or duplicate
    document ids and duplicate rows are preserved. Empty input returns no rows. Other columns are
    ignored.
    """
    docs = select_id_and_text(docs, id_column, text_column)
    num_blocks = count_blocks(docs, block_bytes)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    token_table = (
        _broadcast_token_table(docs.sparkSession, ranks_file) if round_trip else None
    )

    def compress_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield batch.set_column(1, "text", compress_texts(batch["text"]))

    return run_lookup(
        map_batches(docs, compress_batches, "doc_id long, text binary"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)),
        _TokenIdLookup(ranks, token_table, pattern, num_blocks),
        (
            "doc_id long, ids binary, decoded binary"
            if round_trip
            else "doc_id long, ids binary"
        ),
    )


def decode_documents(
    encoded_df: DataFrame, ranks_file: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode packed token ids into a binary ``decoded`` column, replacing it if it exists.

    Null or empty ids decode to empty bytes, and an unknown id raises an error. This is a broadcast
    join with no shuffle: each task explodes its ids, joins them to the token table and concatenates
    the bytes in position order.
    """
    token_table = _broadcast_token_table(encoded_df.sparkSession, ranks_file)
    decoded = arrow_column(
        lambda ids: _join_token_bytes(ids, token_table.value), "binary", ids_column
    )
    return encoded_df.withColumn("decoded", decoded)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a vocabulary with one base64 token and rank per line. The rank is also the token id."""
    if os.path.getsize(ranks_file) > _MAX_RANKS_BYTES:
        raise ValueError(f"{ranks_file} is too large to broadcast")
    with open(ranks_file, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    A heap over a linked list keeps this O(n log n) in the word length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_end[start]
        if not middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := ranks.get(word[start : token_end[end]])) is not None:
            heapq.heappush(heap, (rank, start, token_end[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : token_end[start]]])
        start = token_end[start]
    return ids


def _broadcast_token_table(spark: SparkSession, ranks_file: str) -> Broadcast:
    ranks = read_ranks(ranks_file)
    columns = {
        "token": pa.array(ranks.values(), pa.uint32()),
        "bytes": pa.array(ranks.keys()),
    }
    return spark.sparkContext.broadcast(pa.record_batch(columns))


def _join_token_bytes(packed_ids: pa.Array, token_table: pa.RecordBatch) -> pa.Array:
    decoded = []
    for rows in text_slices(packed_ids):
        data, offsets = flatten_bytes(packed_ids[rows])
        ids = pa.array(data.view("<u4"))
        token_indices = pc.index_in(ids, token_table["token"])
        if token_indices.null_count:
            raise ValueError(
                f"no token has the id {ids.filter(token_indices.is_null())[0]}"
            )
        data, token_offsets = flatten_bytes(token_table["bytes"].take(token_indices))
        decoded.append(to_binary_array(data, token_offsets[offsets // 4]))
    return pa.concat_arrays(decoded)


@dataclass(frozen=True)
class _TokenIdLookup:
    """Distributed lookup of token ids for each block's distinct pre-tokens."""

    ranks: Broadcast
    tokens: Broadcast | None
    pattern: str
    ranges: int

    def ask(self, block: pa.Table) -> Iterator[tuple[int, bytes]]:
        words, range_ids, _, _ = self._explode(block)
        return (
            (range_id, _compress_values(words[rows]))
            for range_id, rows in range_slices(range_ids)
        )

    def answer(self, requests: list[bytes]) -> list[bytes]:
        requested_words = [_decompress_values(request) for request in requests]
        codes, words = dictionary_encode(pa.concat_arrays(requested_words))
        ranks = self.ranks.value
        ids = pack_lists([merge_bytes(word, ranks) for word in as_list(words)])
        bounds = np.cumsum([len(part) for part in requested_words])[:-1]
        return [_compress_values(ids.take(part)) for part in np.split(codes, bounds)]

    def finish(self, block: pa.Table, responses: list[bytes]) -> pa.Table:
        _, _, word_codes, offsets = self._explode(block)
        word_ids = pa.concat_arrays(
            [pack_lists([]), *map(_decompress_values, responses)]
        )
        ids = to_binary_array(*expand_codes(word_ids, word_codes, offsets))
        decoded = (
            {"decoded": _join_token_bytes(ids, self.tokens.value)}
            if self.tokens
            else {}
        )
        return pa.table({"doc_id": block["doc_id"], "ids": ids, **decoded})

    def _explode(
        self, block: pa.Table
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens sorted by hash range and value, their range ids, the
        dictionary code at each position, and each text's offset into those codes.
        """
        texts = decompress_texts(block["text"])
        if self.pattern == PATTERN:
            chunks, text_offsets = split_at_words(texts)
            chunk_codes, chunks = dictionary_encode(chunks)
            matches = _split_chunks(chunks)
        else:
            chunk_codes = np.arange(len(texts))
            text_offsets = np.arange(len(texts) + 1)
            matches = _find_all(texts, self.pattern)
        codes, words = dictionary_encode(matches.flatten())
        range_ids = (hash_values(words) % self.ranges).astype(np.int64)
        order = pc.sort_indices(
            pa.table({"range": range_ids, "word": words}),
            [("range", "ascending"), ("word", "ascending")],
        ).to_numpy()
        words_by_chunk = to_binary_array(
            np.argsort(order).astype("<u4")[codes], matches.offsets.to_numpy()
        )
        return (
            words.take(order),
            range_ids[order],
            *expand_codes(words_by_chunk, chunk_codes, text_offsets),
        )


def _split_chunks(chunks: pa.Array) -> pa.ListArray:
    """Return the matches of ``PATTERN`` in each chunk."""
    is_plain = np.asarray(
        pc.match_substring_regex(chunks.view(pa.string()), _PLAIN_CHUNK)
    )
    data, offsets = flatten_bytes(chunks.filter(is_plain))
    has_punctuation = np.isin(data[offsets[1:] - 1], list(_MARKS))
    match_offsets = np.sort(np.concatenate([offsets, offsets[1:][has_punctuation] - 1]))
    chunk_offsets = pa.array(lengths_to_offsets(1 + has_punctuation), pa.int32())
    plain_matches = pa.ListArray.from_arrays(
        chunk_offsets, to_binary_array(data, match_offsets)
    )
    indices = (
        np.where(
            is_plain, np.cumsum(is_plain), len(plain_matches) + np.cumsum(~is_plain)
        )
        - 1
    )
    return pa.concat_arrays(
        [plain_matches, _find_all(chunks.filter(~is_plain), PATTERN)]
    ).take(indices)


def _find_all(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of ``pattern`` in each text.

    ``regex`` is fast, but uses a newer Unicode version than the tokenizer libraries. It therefore
    only handles text below U+0500, where the letter classes are stable. All other text goes through
    the ``tokenizers`` regex engine.
    """
    fast_findall = regex.compile(pattern).findall
    fallback_split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    list_type, results = pa.list_(pa.binary()), []
    for batch in (texts[rows] for rows in text_slices(texts, 1 << 14)):
        data, offsets = flatten_bytes(batch)
        decoded = (text.decode(errors="replace") for text in as_list(batch))
        matches = [
            (
                [match for match, _ in fallback_split(text)]
                if use_fallback
                else fast_findall(text)
            )
            for text, use_fallback in zip(
                decoded,
                row_sums(data >= _FIRST_LEAD_BYTE_AFTER_CYRILLIC, offsets).tolist(),
            )
        ]
        results.append(pa.array(matches, list_type))
    return pa.concat_arrays([pa.array([], list_type), *results])


def _compress_values(values: pa.Array) -> bytes:
    data, offsets = flatten_bytes(values)
    lengths = zstandard.compress(np.diff(offsets).astype("<u4").tobytes(), 1)
    return len(lengths).to_bytes(4) + lengths + zstandard.compress(data.tobytes(), 1)


def _decompress_values(message: bytes) -> pa.Array:
    data_start = 4 + int.from_bytes(message[:4])
    lengths = np.frombuffer(zstandard.decompress(message[4:data_start]), "<u4")
    data = np.frombuffer(zstandard.decompress(message[data_start:]), np.uint8)
    return to_binary_array(data, lengths_to_offsets(lengths))
