"""Quality filtering with two fixed rules and an isolation forest over text statistics.

The forest is trained only on good documents, so it also rejects kinds of low-quality text that have
never been labelled. Its threshold is calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.llm.isolation_forest import IsolationForest
from tripyard.llm.text_statistics import (
    COUNTS,
    Counts,
    as_counts,
    score_column,
    count_ratio,
    compute_statistics,
    join_labels,
)
from tripyard.llm.workers import arrow_column
from tripyard.operators.materialize import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_dup_lines", "n_lines"),
)

# Ratios that differ by less than this are treated as equal.
_RESOLUTION = 0.01

# Number of steps in the threshold grid search over [0, 1].
_THRESHOLD_STEPS = 1000


def base_failed(counts: Column | Counts) -> Column | np.ndarray:
    """Return whether a text is too short or most of its words are in repeated n-grams."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def extract_rule_features(counts: Counts) -> np.ndarray:
    """Build the forest's feature matrix. All features are ratios, so length alone is no anomaly."""
    words_per_char = count_ratio(counts, "n_words", "word_chars")
    return np.column_stack(
        [words_per_char, *(count_ratio(counts, *pair) for pair in _RATIO_FEATURES)]
    )


@dataclass(frozen=True)
class QualityRules:
    """Keeps texts that pass the fixed rules and have an anomaly score of at most ``threshold``."""

    forest: IsolationForest | None
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        *,
        label_column: str = "quality",
        trees: int = 100,
        tree_rows: int = 256,
        seed: int = 0,
    ) -> QualityRules:
        """Fit on the labelled rows from ``build_statistics_table`` that pass the fixed rules.

        The forest is trained on a hash-based sample of at most ``trees * tree_rows`` distinct good
        rows, so duplicates count once. The threshold minimizes misclassifications over all the
        labelled rows. If there are no good rows, no forest is trained and only the fixed rules apply.
        """
        passing = stats_df.filter(~base_failed(F.col("statistics")))
        labelled = materialize(join_labels(passing, labels, label_column))
        good_stats = labelled.filter("good").select("statistics.*").distinct()
        if not (sample := _sample_rows(good_stats, trees * tree_rows, seed)):
            return cls(None, 1.0)
        features = extract_rule_features(dict(zip(COUNTS, np.array(sample).T)))
        forest = IsolationForest.grow(features, _RESOLUTION, trees, tree_rows, seed)
        score_bin = F.ceil(
            cls(forest, 1.0).anomaly("statistics") * _THRESHOLD_STEPS
        ).alias("step")
        histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
        for row in (
            labelled.select("good", score_bin).groupBy("good", "step").count().collect()
        ):
            histogram[int(row["good"]), row["step"]] = row["count"]
        return cls(forest, find_best_threshold_step(*histogram) / _THRESHOLD_STEPS)

    def anomaly(self, counts: Column | str) -> Column:
        """Return the anomaly score, from 0 to 1, for a statistics column."""
        return score_column(self._anomaly, counts)

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` to a DataFrame with ``statistics``."""
        failed = base_failed(F.col("statistics"))
        scored = stats_df.withColumns(
            {"base_failed": failed, "anomaly": self.anomaly("statistics")}
        )
        return scored.withColumn("kept", ~failed & (F.col("anomaly") <= self.threshold))

    def keep(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows whose full text passes the quality filter, unchanged.

        Null or empty texts are rejected as too short. Rows are evaluated independently, so
        duplicates, null ids, extra columns and empty input need no special handling.
        """

        def passes_filter(stats: pa.StructArray) -> pa.Array:
            counts = as_counts(stats)
            return pa.array(
                ~base_failed(counts) & (self._anomaly(counts) <= self.threshold)
            )

        return docs.filter(
            arrow_column(passes_filter, "boolean", compute_statistics(text_column))
        )

    def _anomaly(self, counts: Counts) -> np.ndarray:
        features = extract_rule_features(counts)
        return self.forest.anomaly(features) if self.forest else np.zeros(len(features))


def find_best_threshold_step(bad: np.ndarray, good: np.ndarray) -> int:
    """Return the highest bin to accept, given anomaly score histograms of bad and good rows.

    If several bins tie for the fewest misclassifications, the middle one is chosen to leave a
    margin on both sides.
    """
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])


def _sample_rows(df: DataFrame, size: int, seed: int) -> list[Row]:
    """Sample up to ``size`` rows by hash. A plain top-k would fetch that many per partition."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *df.columns), F.lit(max(df.count(), 1))
    )
    return (
        df.filter(hash_bucket < size)
        .orderBy(hash_bucket, *df.columns)
        .limit(size)
        .collect()
    )
