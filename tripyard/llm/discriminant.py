"""Quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is a Gaussian with its own covariance, which suits the task: good text clusters tightly,
while low-quality text varies in many directions. Fitting only needs per-class sums and sums of
products. These are aggregated within tasks, so every labelled row is used without being collected.
Out-of-distribution text may be assigned to either class; ``quality_rules`` covers those cases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.text_statistics import (
    COUNTS,
    Counts,
    as_counts,
    score_column,
    count_ratio,
    compute_statistics,
    join_labels,
)
from tripyard.llm.workers import Batches, map_batches
from tripyard.operators.materialize import materialize

_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_pauses", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)


def extract_features(counts: Counts) -> np.ndarray:
    """Return log-transformed lengths and arcsine-square-root ratios, which are closer to normal."""
    lengths = [
        np.log1p(counts["n_words"]),
        np.log1p(count_ratio(counts, "word_chars", "n_words")),
    ]
    ratios = [
        np.arcsin(np.sqrt(count_ratio(counts, num, denom)))
        for num, denom in _RATIO_FEATURES
    ]
    return np.column_stack([*lengths, *ratios])


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior. ``whitener`` is its inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        """Factor the covariance once, so that scoring a batch is one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant, using the squared Mahalanobis distance."""
        return (
            self.log_scale
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that scores each text using only its own statistics."""

    bad: ClassDensity
    good: ClassDensity

    @classmethod
    def fit(
        cls,
        statistics_df: DataFrame,
        labels_df: DataFrame,
        *,
        label_column: str = "quality",
        pooling: float = 0.25,
        shrinkage: float = 0.02,
    ) -> QualityClassifier:
        """Fit on all labelled rows from ``build_statistics_table``; see ``join_labels``.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk
        towards the overall feature variances by ``shrinkage``, which keeps it invertible.

        If either class has no rows, every text scores the smoothed fraction of good rows, or 0.5
        when there are no labels. Duplicate rows are counted each time they occur.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        moments = _class_moments(join_labels(statistics_df, labels_df, label_column))
        class_counts = moments[:, 0, 0]
        priors = (class_counts + 1) / (class_counts.sum() + 2)
        if not class_counts.all():
            identity = np.eye(moments.shape[1] - 1)
            return cls(
                *(ClassDensity.of(0 * identity[0], identity, prior) for prior in priors)
            )
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=class_counts)
        target = np.diag(
            np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
        )
        shrunk_covs = (
            (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
            + shrinkage * target
            for cov in covariances
        )
        return cls(*map(ClassDensity.of, means, shrunk_covs, priors))

    def probability(self, counts: Counts) -> np.ndarray:
        """Return the probability of label 1 from the difference of the class log densities."""
        features = extract_features(counts)
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, counts: Column | str) -> Column:
        """Return the probability of label 1 for a column of text statistics."""
        return score_column(self.probability, counts)

    def keep(
        self, docs: DataFrame, text_column: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose full text scores at least ``min_score``, leaving them unchanged.

        Null text is scored as empty text. Rows are scored independently, so duplicate rows, null
        ids, extra columns and empty input need no special handling.
        """
        return docs.filter(self.score(compute_statistics(text_column)) >= min_score)


def _class_moments(labelled_df: DataFrame) -> np.ndarray:
    """Return the Gram matrix of ``[1, *features]`` for each class, ordered bad then good."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            features = np.insert(
                extract_features(as_counts(batch["statistics"])), 0, 1, axis=1
            )
            is_good = np.asarray(batch["good"])
            sums = np.ravel([x.T @ x for x in (features[~is_good], features[is_good])])
            yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})

    dim = 1 + extract_features(dict.fromkeys(COUNTS, np.zeros(1))).shape[1]
    moments = np.zeros((2, dim, dim))
    # Materialize first, or a task that also computes the statistics needs a second Python worker.
    partial_sums = map_batches(
        materialize(labelled_df.drop("doc_id")),
        compute_partial_sums,
        "cell long, part double",
    )
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("part")).collect():
        moments.flat[cell] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
