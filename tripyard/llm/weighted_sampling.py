"""Document fingerprinting with consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of words weighted by term frequency. Each sample selects a word and a quantized
weight level, using gamma variates determined by the word rather than the text. The probability that
two texts match on a sample equals their weighted Jaccard similarity: the sum of minimum weights
divided by the sum of maximum weights. Rows are processed independently, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.ragged import dictionary_encode, lengths_to_offsets, text_slices
from tripyard.llm.words import EncodedWords, hash_values, mix64
from tripyard.llm.workers import arrow_column

NUM_SAMPLES = 96

_HEX_DIGITS = 8


def with_fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the ``fingerprint`` column; see ``compute_fingerprints``."""
    return docs.withColumn(
        "fingerprint", compute_fingerprints(text_column, samples=samples, seed=seed)[0]
    )


def compute_fingerprints(
    *texts: Column | str, samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Return an array column with a fingerprint of each full text, eight hex digits per sample.

    ASCII letters are lowercased. A fingerprint depends only on its text, so duplicate rows, IDs and
    other columns have no effect. Null texts and texts without words get an all-zero fingerprint.
    Ties within a sample are broken by the smaller hash. Duplicate texts in a batch are hashed once.
    """
    if samples < 1:
        raise ValueError("samples must be positive")

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        # Texts in the same row tend to be similar, so interleave the columns to reuse variates.
        indices = np.arange(sum(map(len, columns))).reshape(len(columns), -1).T.ravel()
        codes, distinct = dictionary_encode(
            pa.concat_arrays(columns).take(indices).fill_null("")
        )
        fingerprints = [
            signature.tobytes().hex()
            for row_slice in text_slices(distinct, 2 << 20)
            for signature in compute_weighted_minhash(
                distinct[row_slice], samples, seed
            ).astype(">u4")
        ]
        offsets = pa.array(np.arange(0, len(codes) + 1, len(columns)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(fingerprints, pa.string()).take(codes)
        )

    return arrow_column(fingerprint_batch, "array<string>", *texts)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    Both must use the same seed. If their lengths differ, the extra samples are ignored.
    """
    a, b = (
        F.regexp_extract_all(value, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
        for value in (left, right)
    )
    matches = F.array_remove(
        F.array_compact(F.zip_with(a, b, lambda x, y: x == y)), False
    )
    num_compared = F.least(F.octet_length(left), F.octet_length(right)) / _HEX_DIGITS
    return F.array_size(matches) / num_compared


def compute_weighted_minhash(texts: pa.Array, samples: int, seed: int) -> np.ndarray:
    """Return one signature row per text, with a 32-bit hash of each sample's word and level."""
    words = EncodedWords(texts, fold_case=True)
    signatures = np.zeros((samples, len(texts)), np.uint32)
    if not len(words.codes):
        return signatures.T
    postings, counts = np.unique(
        words.text_numbers << 32 | words.codes, return_counts=True
    )
    terms_per_text = np.bincount(postings >> 32, minlength=len(texts))
    nonempty = np.flatnonzero(terms_per_text)
    starts = lengths_to_offsets(terms_per_text)[nonempty]

    # Most (word, weight) pairs repeat across texts, so draw variates once per distinct pair.
    codes, pairs = dictionary_encode(counts << 32 | postings & 0xFFFFFFFF)
    pairs = pairs.to_numpy()
    hashes = hash_values(words.vocabulary)[pairs & 0xFFFFFFFF]
    log_weights = np.log(pairs >> 32).astype(np.float32)
    word_ids, *word_seeds = (mix64(hashes + n).astype(np.uint32) for n in range(6))
    counters = np.arange(1, 5 * samples + 1, dtype=np.uint64) + (seed << 32)
    multipliers = mix64(counters).astype(np.uint32).reshape(samples, 5) | 1

    # Viewed as a uint64, each key sorts by its high 32 bits: the bit pattern of a positive float.
    sort_keys = np.empty((len(pairs), 2), "<u4")
    for sample, sample_multipliers in enumerate(multipliers):
        u1, u2, u3, u4, beta = map(_uniform, word_seeds, sample_multipliers)
        rate, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights / rate + beta)
        sort_keys[:, 1] = (scale * np.exp(rate * (beta - level - 1))).view(np.uint32)
        sort_keys[:, 0] = word_ids ^ level.view(np.uint32)
        signatures[sample, nonempty] = np.minimum.reduceat(
            sort_keys.view("<u8").take(codes), starts
        )
    return signatures.T


def _uniform(seeds: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Generate uniform variates in the open interval (0, 1) by multiply-shift hashing each seed."""
    odd_hashes = (seeds * multiplier) >> 8 | 1
    return odd_hashes.view(np.int32).astype(np.float32) * np.float32(2.0**-24)
