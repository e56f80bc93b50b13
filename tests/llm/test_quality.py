"""Tests that text statistics are exact and both quality filters reject low-quality text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_prose,
    split_words,
)
from tripyard.llm.discriminant import QualityClassifier, extract_features
from tripyard.llm.isolation_forest import IsolationForest
from tripyard.llm.quality_rules import QualityRules, find_best_threshold_step
from tripyard.llm.text_statistics import (
    as_counts,
    compute_batch_statistics,
    build_statistics_table,
    join_labels,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def make_synthetic_text(seed: int) -> str:
    """Generate prose, deliberately corrupting it when ``seed`` is a multiple of 5."""
    text = generate_prose(seed, 60 + seed)
    if seed % 5:
        return text
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", "!! ")


@pytest.fixture
def table(frame):
    rows = ((n, make_synthetic_text(n)) for n in range(300))
    return build_statistics_table(
        frame("doc_id long, text string", *rows).repartition(3)
    )


@pytest.fixture
def labels(frame):
    return frame(LABELS_SCHEMA, *((n, int(n % 5 > 0)) for n in range(200)))


@settings(max_examples=300, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_statistics_match_reference_counts(texts):
    for text, actual in zip(
        texts, compute_batch_statistics(pa.array(texts, pa.string())).to_pylist()
    ):
        assert reference_counts(text).items() <= actual.items()


def test_join_labels_handles_null_duplicate_and_conflicting_labels(frame, table):
    votes = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 7),
    ]
    labelled = join_labels(table, frame(LABELS_SCHEMA, *votes)).collect()
    assert sorted((row.doc_id, row.good) for row in labelled) == [(1, True), (4, False)]


def test_log_density_matches_gaussian_discriminant_formula(table, labels):
    counts = as_counts(
        compute_batch_statistics(pa.array([make_synthetic_text(n) for n in range(200)]))
    )
    features = extract_features(counts)
    is_good = np.arange(200) % 5 > 0
    model = QualityClassifier.fit(table, labels, pooling=0, shrinkage=0.5)
    shrinkage_target = np.diag(np.maximum(features.var(axis=0), 1e-4))
    for density, samples in (
        (model.good, features[is_good]),
        (model.bad, features[~is_good]),
    ):
        covariance = (np.cov(samples.T, bias=True) + shrinkage_target) / 2
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        expected = (
            np.log((len(samples) + 1) / 202)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert density.log_density(features) == pytest.approx(expected, rel=1e-6)


def test_both_filters_classify_unlabelled_documents(table, labels):
    score = QualityClassifier.fit(table, labels).score("statistics")
    predictions_df = (
        QualityRules.fit(table, labels).judge(table).withColumn("score", score)
    )
    for row in predictions_df.filter("doc_id >= 200").collect():
        assert row.kept == (row.score >= 0.5) == (row.doc_id % 5 > 0)


def test_classifier_scores_edge_cases_independently_and_preserves_columns(
    table, labels, odd_docs
):
    model = QualityClassifier.fit(table, labels)
    rows = odd_docs.collect()
    scores = [
        model.probability(as_counts(compute_batch_statistics(pa.array([r.text or ""]))))
        for r in rows
    ]
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = model.keep(odd_docs)
    assert Counter(filtered_df.collect()) == Counter(
        r for r, score in zip(rows, scores) if score >= 0.5
    )
    assert filtered_df.columns == odd_docs.columns


def test_rules_reject_edge_case_texts_and_keep_null_or_duplicate_ids(
    table, labels, odd_docs
):
    valid_df = odd_docs.filter("doc_id = 5 OR doc_id IS NULL").replace(
        {text: generate_prose(1000, 200) for _, text in EDGE_CASE_DOCUMENTS[4:8]}
    )
    docs = odd_docs.filter("doc_id IN (1, 2, 3, 9, 10)").union(valid_df)
    filtered_df = QualityRules.fit(table, labels).keep(docs)
    assert (
        Counter(filtered_df.collect()) == Counter(valid_df.collect())
        and filtered_df.columns == odd_docs.columns
    )


@pytest.mark.parametrize("votes, expected", [([], 0.5), ([(4, 1), (8, 1)], 0.75)])
def test_classifier_falls_back_to_prior_when_a_class_is_missing(
    frame, odd_docs, votes, expected
):
    stats_df = build_statistics_table(odd_docs)
    scores = stats_df.select(
        QualityClassifier.fit(stats_df, frame(LABELS_SCHEMA, *votes)).score(
            "statistics"
        )
    )
    assert [s for (s,) in scores.collect()] == pytest.approx(
        [expected] * len(EDGE_CASE_DOCUMENTS)
    )


def test_rules_apply_inclusive_fixed_thresholds_without_labels(frame):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["x"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
    docs = frame("doc_id long, text string", *enumerate(texts))
    rules = QualityRules.fit(build_statistics_table(docs), frame(LABELS_SCHEMA))
    assert sorted(row.doc_id for row in rules.keep(docs).collect()) == [1, 2]


def test_both_filters_can_be_fitted_on_empty_input(no_docs, labels):
    for filter_cls in (QualityClassifier, QualityRules):
        assert (
            filter_cls.fit(build_statistics_table(no_docs), labels)
            .keep(no_docs)
            .collect()
            == []
        )


def test_isolation_forest_scores_outliers_higher_than_inliers():
    samples = np.column_stack(
        [np.random.default_rng(0).normal(size=(1000, 2)), np.zeros(1000)]
    )
    forest = IsolationForest.grow(
        samples, resolution=0.01, trees=100, tree_rows=256, seed=0
    )
    points = np.array([[0, 0, 0], [3, 0, 0], [30, 0, 0], [0, 0, 1]])
    inlier_score, tail_score, outlier_score, unseen_value_score = forest.anomaly(points)
    assert inlier_score < 0.5 < tail_score < min(outlier_score, unseen_value_score)


def test_threshold_is_midpoint_of_tied_best_steps():
    assert (
        find_best_threshold_step(
            bad=np.array([1, 0, 0, 0, 0, 4]), good=np.array([5, 3, 2, 0, 0, 1])
        )
        == 3
    )
