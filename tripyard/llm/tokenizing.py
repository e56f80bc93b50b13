"""Tokenize text with a ``tokenizers`` file, caching each distinct word's token ids per worker.

Throughout this package, *packed ids* are a binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tripyard.llm.ragged import (
    as_list,
    to_binary_array,
    dictionary_encode,
    expand_codes,
    flatten_bytes,
    pack_lists,
)
from tripyard.llm.workers import arrow_column, cached_in_worker

# UTF-8 lead bytes of visible characters. Excludes C2 and E1-E3, which can start Unicode whitespace.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:] = True

# Split pattern and normalizers of end-of-word vocabularies. None uses context across a space.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

# Per-worker word cache limit. When exceeded, the newer (and therefore rarer) half is evicted.
_MEMO_BYTES = 48 << 20

# Batch size for tokenizer calls, whose results take about a kilobyte per word.
_WORDS_PER_CALL = 2048


def split_at_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable *chunks*, returned with their per-text offsets.

    A chunk starts at a space before a visible character. A line feed there becomes its own chunk.
    """
    data, offsets = flatten_bytes(texts)
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    separators = separators[_VISIBLE[data[separators + 1]]]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[separators] = is_start[separators[data[separators] == 0x0A] + 1] = (
        is_start[offsets]
    ) = True
    bounds = np.flatnonzero(is_start)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


class TextEncoder:
    """Caching encoder that matches ``tokenizers`` on whole texts, with no special tokens added.

    Special token strings in the input are treated as ordinary text. Falls back to encoding whole
    texts if the tokenizer is not known to support per-word encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._known = self._known_ids = pa.array([], pa.binary())
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and their per-text offsets."""
        if self._by_word:
            chunks, text_offsets = split_at_words(texts)
        else:
            chunks = to_binary_array(*flatten_bytes(texts))
            text_offsets = np.arange(len(texts) + 1)
        codes, distinct_chunks = dictionary_encode(chunks)
        token_ids, offsets = expand_codes(
            self._packed_ids(distinct_chunks), codes, text_offsets
        )
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def narrow_type(self, end_id: int) -> np.dtype:
        """Return uint16 if it can hold every token id, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        while self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        chunk_indices = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = np.flatnonzero(
            chunk_indices.is_valid()
        )
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._tokenize, batches)]
        )
        self._known = pa.concat_arrays([self._known, uncached])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        texts = [chunk.decode(errors="replace") for chunk in as_list(chunks)]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pack_lists([encoding.ids for encoding in encodings])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a function that gets the worker's cached encoder.

    The file only needs to exist on the driver.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: cached_in_worker(_build_encoder, tokenizer_broadcast.value)


def unpack_ids(packed: Column | str) -> Column:
    """Convert packed ids to an integer array. Null becomes an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return pa.ListArray.from_arrays(
            pa.array(offsets // 4, pa.int32()), data.view("<i4")
        )

    return arrow_column(unpack, "array<int>", packed)


def _build_encoder(tokenizer_json: str) -> TextEncoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def _supports_per_word_encoding(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    if not pre_tokenizer or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return False
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN and all(
                n in _WORD_NORMALIZERS for n in normalizers
            )
    return False
