"""Tests that sequence packing preserves every token, minimizes padding and balances cost."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings, strategies

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    generate_prose,
    unpack_token_ids,
)
from tripyard.llm.corpus import vocabulary_file
from tripyard.llm.packing import (
    assemble_sequences,
    pack_balanced,
    pack_documents,
    piece_cost,
)

VOCABULARY = "word_bpe_49k.json"


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    # Given [6] and [4, 3], the second sequence has more tokens but a lower cost, so it gets the 2.
    placements = pack_balanced([2, 3, 6, 4], capacity=10, attention=1)
    assert [(p.sequence, p.offset, p.length) for p in placements] == [
        (0, 0, 6),
        (1, 0, 4),
        (1, 4, 3),
        (1, 7, 2),
    ]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(1, 16), min_size=1, max_size=40))
def test_packs_every_token_once_into_fewest_sequences(lengths):
    placements = pack_balanced(lengths, capacity=16, attention=0.1)
    tokens = [(p.piece, p.skipped + n) for p in placements for n in range(p.length)]
    slots = {(p.sequence, p.offset + n) for p in placements for n in range(p.length)}
    assert sorted(tokens) == [
        (piece, n) for piece, size in enumerate(lengths) for n in range(size)
    ]
    assert len(slots) == sum(lengths) and all(offset < 16 for _, offset in slots)
    assert len({p.sequence for p in placements}) == math.ceil(sum(lengths) / 16)


def test_balances_cost_better_than_first_fit_decreasing():
    rng = random.Random(1)
    lengths = [min(2048, 1 + int(rng.expovariate(1 / 300))) for _ in range(2000)]
    placements = np.array(pack_balanced(lengths, 2048, attention=1 / 512))
    balanced_costs = np.bincount(
        placements[:, 0], piece_cost(placements[:, -1], 1 / 512)
    )
    remaining_capacity = np.full(len(lengths), 2048)
    first_fit_costs = np.zeros(len(lengths))
    for length in sorted(lengths, reverse=True):
        sequence = np.argmax(remaining_capacity >= length)
        remaining_capacity[sequence] -= length
        first_fit_costs[sequence] += piece_cost(length, 1 / 512)
    assert balanced_costs.std() < 0.7 * first_fit_costs[first_fit_costs > 0].std()


def test_packs_edge_cases_without_losing_tokens(odd_docs):
    pieces = pack_documents(
        odd_docs, vocabulary_file(VOCABULARY), 1, capacity=100, pool_pieces=64
    )
    rows = pieces.collect()
    expected = [
        (doc_id, [*reference_token_ids(VOCABULARY, text), 1])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (row.doc_id, row.doc_tokens, pos, token)
        for row in rows
        for pos, token in enumerate(unpack_token_ids(row.ids), row.start)
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total_length = accumulate(
            (row.length for row in sequence_rows), initial=0
        )
        assert [row.offset for row in sequence_rows] == offsets and total_length <= 100


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame):
    def build_sequence(text: str) -> list[int]:
        docs = frame("doc_id long, text string", (1, text))
        pieces = pack_documents(docs, vocabulary_file(VOCABULARY), 1, capacity=8)
        return assemble_sequences(pieces, pad_id=0, capacity=8).first().ids

    assert build_sequence("a b") == [
        *reference_token_ids(VOCABULARY, "a b"),
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert build_sequence("a b c") == [*reference_token_ids(VOCABULARY, "a b c"), 1]


def test_duplicate_rows_do_not_cause_partition_skew(frame):
    docs = frame("doc_id long, text string", *[(1, generate_prose(1, 20))] * 400)
    pieces = pack_documents(docs, vocabulary_file(VOCABULARY), 1, pool_pieces=100)
    partition_counts = (
        pieces.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) >= 8
        and max(row["count"] for row in partition_counts) < 100
    )


def test_empty_input_returns_no_rows(no_docs):
    assert pack_documents(no_docs, vocabulary_file(VOCABULARY), 1).collect() == []
