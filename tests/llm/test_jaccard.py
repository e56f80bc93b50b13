"""Tests that the signature-tree join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_prose,
    split_words,
)
from tripyard.llm.components import connected_components
from tripyard.llm.jaccard import JaccardJoin
from tripyard.llm.ragged import lengths_to_offsets
from tripyard.llm.signature_tree import Traversal, build_tree, make_leaves
from tripyard.llm.words import EncodedWords


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(sets: list[set], threshold: float) -> list[tuple[int, int]]:
    percent = round(100 * threshold)
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and b and percent * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_clusters(docs: list[tuple], width: int, threshold: float) -> Counter:
    sets = [shingles(text, width) for _, text in docs]
    clusters = [{n} for n in range(len(docs))]
    for i, j in all_links(sets, threshold):
        if clusters[i] is not clusters[j]:
            clusters[i] |= clusters[j]
            for member in clusters[j]:
                clusters[member] = clusters[i]
    member_ids = [
        [docs[n][0] for n in cluster if docs[n][0] is not None] for cluster in clusters
    ]
    return Counter(
        (d[0], len(s), min(ids, default=None))
        for d, s, ids in zip(docs, sets, member_ids)
    )


def make_near_duplicates(count: int) -> list[tuple[int, str]]:
    """Generate near-duplicates by chaining small edits, so many pairs fall near any threshold.

    The result also includes exact duplicates and unrelated documents.
    """
    rng = random.Random(5)
    texts = [generate_prose(seed, 70).split() for seed in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts[:3] if rng.random() < 0.7 else texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["new"], [f"w{len(texts)}"]]
            )
        texts.append(words)
    texts += [generate_prose(seed, 70).split() for seed in range(10, 30)]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@settings(max_examples=200, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_hashed_shingle_counts_match_reference(texts):
    hashes, offsets = EncodedWords(
        pa.array(texts, pa.string()), fold_case=True
    ).shingle_sets(3)
    actual = np.split(hashes, offsets[1:-1])
    expected = [shingles(text, 3) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


@pytest.mark.parametrize(
    "width, threshold, chunk",
    [(3, 0.9, 1 << 18), (3, 0.9, 1024), (5, 0.8, 2048), (1, 1.0, 1024)],
)
def test_components_match_brute_force_across_chunk_sizes(
    frame, width, threshold, chunk
):
    docs = make_near_duplicates(400)
    join = JaccardJoin(width, threshold, chunk_shingles=chunk)
    actual = join.components(frame("doc_id long, text string", *docs)).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(docs, width, threshold)


def test_links_include_all_similar_pairs_of_distinct_texts(frame):
    docs = sorted(make_near_duplicates(300))
    min_id_by_text = {text: doc_id for doc_id, text in reversed(docs)}
    ids = list(min_id_by_text.values())
    pairs = all_links([shingles(text, 3) for text in min_id_by_text], 0.85)
    expected = [(*sorted((ids[i], ids[j])), False) for i, j in pairs]
    expected += [
        (min_id_by_text[text], doc_id, True)
        for doc_id, text in docs
        if min_id_by_text[text] != doc_id
    ]
    join = JaccardJoin(3, 0.85, chunk_shingles=1024)
    actual = join.links(frame("doc_id long, text string", *docs))
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_similarity_threshold_is_inclusive(frame):
    texts = [
        "a b c d e f g h i j",
        "A B C D E F G H I",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    actual = JaccardJoin(1, 0.9).components(
        frame("doc_id long, text string", *enumerate(texts))
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 9, 2),
        (3, 8, 3),
    ]


def test_components_match_brute_force_for_edge_cases(odd_docs):
    actual = JaccardJoin(3, 0.9).components(odd_docs).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        EDGE_CASE_DOCUMENTS, 3, 0.9
    )


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    duplicates_df = odd_docs.filter("doc_id IN (2, 4)").withColumn(
        "doc_id", odd_docs.doc_id + 100
    )
    deduplicated_df = JaccardJoin().deduplicate(odd_docs.union(duplicates_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        (*row, "kept") for row in {*EDGE_CASE_DOCUMENTS, (102, "")}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert JaccardJoin().components(no_docs).collect() == []


@pytest.mark.parametrize("own_tokens, links", [(2, 499), (8, 0)])
def test_comparison_count_is_linear_for_large_groups(own_tokens, links):
    class CountingTraversal(Traversal):
        comparisons = 0

        def between(self, a, b):
            self.comparisons += 1
            super().between(a, b)

    sets = [
        [*range(100), *range(1000 * n, 1000 * n + own_tokens)] for n in range(1, 501)
    ]
    sizes = list(map(len, sets))
    traversal = CountingTraversal(Fraction(9, 10), spanning=True)
    traversal.within(
        build_tree(
            make_leaves(np.ravel(sets), lengths_to_offsets(sizes), sizes, range(500))
        )
    )
    assert len(list(traversal.links())) == links
    assert traversal.comparisons < 10 * len(sets)


def test_connected_components_handles_long_chain_and_star_graph(frame, tmp_path):
    chain = random.Random(2).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(1000, leaf) for leaf in range(500, 600)]
    actual = connected_components(
        frame("node long, lesser long", *edges), str(tmp_path)
    ).collect()
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 500) for n in [*range(501, 600), 1000]),
    ]
    assert sorted(map(tuple, actual)) == expected
