"""Test that weighted MinHash collision rates approximate weighted Jaccard similarity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    lower_ascii,
    generate_prose,
    split_words,
)
from tripyard.llm.weighted_sampling import (
    NUM_SAMPLES,
    fingerprint_similarity,
    compute_weighted_minhash,
    with_fingerprint,
)


def weighted_jaccard(first: str, second: str) -> float:
    a, b = (Counter(split_words(lower_ascii(text))) for text in (first, second))
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize(
    "first, second",
    [
        ("a", "a a a a"),
        ("a a a b", "a b b b"),
        ("x " * 90 + "y " * 10, "x " * 30 + "y " * 10 + "z " * 20),
        ("left side", "right hand"),
        ("Same WORDS here", "here same words"),
        (generate_prose(1, 300), generate_prose(1, 200) + " " + generate_prose(2, 100)),
        (generate_prose(3, 2000), generate_prose(4, 2000)),
    ],
    ids=range(7),
)
def test_collision_rate_approximates_weighted_jaccard(first, second):
    signature_a, signature_b = compute_weighted_minhash(
        pa.array([first, second]), samples=4000, seed=0
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weighted_jaccard(first, second), abs=0.03
    )


def test_estimator_mean_and_variance_match_independent_sampling():
    pairs = [(f"a{n} b{n} b{n} c{n}", f"a{n} b{n} d{n}") for n in range(2000)]
    signatures = compute_weighted_minhash(
        pa.array([text for pair in pairs for text in pair]), NUM_SAMPLES, seed=0
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.4, abs=0.005)
    assert estimates.var() == pytest.approx(0.4 * 0.6 / NUM_SAMPLES, rel=0.15)


def test_fingerprint_depends_only_on_text(odd_docs):
    rows = with_fingerprint(odd_docs).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*row, "kept") for row in EDGE_CASE_DOCUMENTS
    )
    for row in rows:
        [signature] = compute_weighted_minhash(
            pa.array([row.text], pa.string()), NUM_SAMPLES, seed=0
        )
        assert row.fingerprint == "".join(f"{sample:08x}" for sample in signature)
        assert (set(row.fingerprint) == {"0"}) == (not split_words(row.text))


def test_fingerprint_similarity_compares_whole_samples(frame):
    rows = [("a" * 32, "a" * 32), ("a" * 32, "a" * 31 + "b"), ("a" * 32, None)]
    similarities = (
        frame("a string, b string", *rows)
        .select(fingerprint_similarity("a", "b"))
        .collect()
    )
    assert [similarity for (similarity,) in similarities] == [1.0, 0.75, None]


def test_empty_input_returns_no_rows(no_docs):
    assert with_fingerprint(no_docs).collect() == []
