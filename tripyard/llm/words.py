"""Tokenize batches of texts on ASCII whitespace and dictionary-encode the words."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tripyard.llm.ragged import (
    as_list,
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    lengths_to_offsets,
    row_indices,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(values)), np.uint64, len(values)
    )


class EncodedWords:
    """Dictionary-encoded words for a batch of texts, with null texts treated as empty.

    Word ``i`` is ``vocabulary[codes[i]]``, and ``offsets`` marks the text boundaries.
    """

    def __init__(self, texts: pa.Array, *, fold_case: bool = False) -> None:
        data, text_offsets = flatten_bytes(texts)
        if fold_case:
            data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        follows_boundary = np.concatenate(([True], ~in_word))
        follows_boundary[text_offsets] = True
        is_word_start = in_word & follows_boundary[:-1]
        word_bytes = data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        self.offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        self.codes, self.vocabulary = dictionary_encode(
            to_binary_array(word_bytes, word_offsets)
        )

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return row_indices(self.offsets)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``width``-word shingle hashes, plus per-text offsets.

        A text shorter than ``width`` words yields a single shingle; one without words yields none.
        """
        lengths = np.diff(self.offsets)
        padding = width - 1
        padded = np.zeros(len(self.codes) + padding * (len(lengths) + 1), np.uint64)
        positions = np.arange(len(self.codes)) + padding * self.text_numbers
        padded[positions] = hash_values(self.vocabulary)[self.codes]
        hashes = padded[: len(padded) - padding]
        for shift in range(1, width):
            hashes = mix64(hashes) + padded[shift : shift + len(hashes)]
        starts = self.offsets[:-1] + padding * np.arange(len(lengths))
        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = [
            np.sort(hashes[i : i + n]) for i, n in zip(starts.tolist(), counts.tolist())
        ]
        hashes, offsets = np.concatenate([hashes[:0], *shingles]), lengths_to_offsets(
            counts
        )
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
