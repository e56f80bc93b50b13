"""Document-level text statistics for quality rules and classifiers.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.ragged import (
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    row_indices,
    row_sums,
    text_slices,
)
from tripyard.llm.words import EncodedWords
from tripyard.llm.workers import (
    Batches,
    arrow_column,
    select_id_and_text,
    map_batches,
    split_batches,
)

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a 3-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_short_words": "words of at most three bytes",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_pauses": "characters of .,;:",
    "n_exclamations": "characters of !?",
}
SCHEMA = f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>"

Counts = Mapping[str, np.ndarray]

_BYTES_BY_STATISTIC = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_pauses": b".,;:",
    "n_exclamations": b"!?",
}


def compute_statistics(text: Column | str) -> Column:
    """Return a struct of the exact ``COUNTS``. All fields are 0 for a null or empty text."""

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_batch_statistics(texts[rows]) for rows in text_slices(texts)]
        )

    return arrow_column(compute_in_slices, SCHEMA, text)


def build_statistics_table(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return a compact table of ``doc_id`` and ``statistics`` per row, suitable for persisting."""

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield batch.set_column(
                1, "statistics", compute_batch_statistics(batch["text"])
            )

    text_df = select_id_and_text(docs, id_column, text_column)
    return map_batches(text_df, process_batches, f"doc_id long, statistics {SCHEMA}")


def join_labels(
    statistics_df: DataFrame, labels: DataFrame, label_column: str = "quality"
) -> DataFrame:
    """Inner join statistics with their 0/1 labels, added as the boolean column ``good``.

    Multiple labels for a document are resolved by majority vote. Tied documents are dropped.
    """
    votes = labels.select("doc_id", F.col(label_column).cast("int").alias("vote"))
    vote_shares = (
        votes.filter("vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("vote").alias("share"))
    )
    majority_labels = vote_shares.filter("share <> 0.5").selectExpr(
        "doc_id", "share > 0.5 AS good"
    )
    return statistics_df.select("doc_id", "statistics").join(majority_labels, "doc_id")


def as_counts(values: pa.StructArray) -> Counts:
    """Convert a batch of statistics to one NumPy array per count."""
    return {
        name: field.to_numpy()
        for name, field in zip(COUNTS, values.flatten(), strict=True)
    }


def score_column(
    score_fn: Callable[[Counts], np.ndarray], counts: Column | str
) -> Column:
    """Apply a model's scoring function to a statistics column."""
    return arrow_column(
        lambda values: pa.array(score_fn(as_counts(values))), "double", counts
    )


def count_ratio(counts: Counts, numerator: str, denominator: str) -> np.ndarray:
    """Return the ratio of two counts, or 0 where both are 0."""
    return counts[numerator] / np.maximum(counts[denominator], 1)


def compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics for a batch of texts."""
    words = EncodedWords(texts)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    per_word_counts = {
        name: row_sums(
            np.isin(np.arange(256), list(byte_values))[vocab_bytes], vocab_offsets
        )
        for name, byte_values in _BYTES_BY_STATISTIC.items()
    } | {"n_short_words": np.diff(vocab_offsets) <= 3}
    counts = {
        name: row_sums(values[words.codes], words.offsets)
        for name, values in per_word_counts.items()
    }
    counts |= (
        {"n_words": np.diff(words.offsets)}
        | _count_repetitions(words)
        | _count_lines(texts)
    )
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], list(COUNTS))


def _count_repetitions(words: EncodedWords) -> Counts:
    text_indices = words.text_numbers
    num_texts = len(words.offsets) - 1
    # Encode (text, word) pairs so that identical trigrams in different texts get different keys.
    pair_codes, pairs = dictionary_encode(text_indices << 32 | words.codes)
    pair_text_indices = pairs.to_numpy() >> 32
    pair_counts = np.bincount(pair_codes)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, pair_text_indices, pair_counts)

    is_repeated = (pair_counts > 1)[pair_codes]
    starts = np.flatnonzero(
        (text_indices[:-2] == text_indices[2:])
        & is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
    )
    ngram_codes = pair_codes[starts]
    for step in (1, 2):
        ngram_codes, _ = dictionary_encode(
            ngram_codes << 32 | pair_codes[starts + step]
        )
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    repeat_mask = np.zeros(len(pair_codes), bool)
    repeat_mask[repeat_starts] = repeat_mask[repeat_starts + 1] = repeat_mask[
        repeat_starts + 2
    ] = True
    return {
        "n_repeat_words": row_sums(repeat_mask, words.offsets),
        "n_distinct_words": np.bincount(pair_text_indices, minlength=num_texts),
        "n_top_word": top_word_counts,
    }


def _count_lines(texts: pa.Array) -> Counts:
    lines_by_text = pc.split_pattern(to_binary_array(*flatten_bytes(texts)), b"\n")
    lines = lines_by_text.flatten()
    text_indices = row_indices(lines_by_text.offsets.to_numpy())
    is_nonblank = np.asarray(pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]"))
    codes, _ = dictionary_encode(lines)
    total = np.bincount(text_indices[is_nonblank], minlength=len(texts))
    distinct = np.bincount(
        np.unique((text_indices << 32 | codes)[is_nonblank]) >> 32, minlength=len(texts)
    )
    return {"n_lines": total, "n_dup_lines": total - distinct}
