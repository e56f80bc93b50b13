"""Tests that byte-level BPE matches tiktoken and decodes back to the original text."""

from __future__ import annotations

from collections import Counter
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from tests.llm.texts import EDGE_CASE_DOCUMENTS, unpack_token_ids
from tripyard.llm.byte_bpe import (
    PATTERN,
    decode_documents,
    encode_documents,
    merge_bytes,
    read_ranks,
)
from tripyard.llm.corpus import vocabulary_file

VOCABULARY = "byte_bpe_50k.tiktoken"


@cache
def ranks_of(vocabulary: str) -> dict[bytes, int]:
    return read_ranks(vocabulary_file(vocabulary))


@cache
def library(vocabulary: str = VOCABULARY, pattern: str = PATTERN) -> tiktoken.Encoding:
    ranks = ranks_of(vocabulary)
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(strategies.text("aeinrst =-é日", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(word):
    expected = library(pattern=r"[\s\S]+").encode_ordinary(word)
    assert merge_bytes(word.encode(), ranks_of(VOCABULARY)) == expected


@pytest.mark.parametrize(
    "vocabulary, pattern",
    [(VOCABULARY, PATTERN), ("byte_bpe_multi_50k.tiktoken", r"\S+ ?|\s")],
)
def test_edge_cases_match_tiktoken_and_round_trip(odd_docs, vocabulary, pattern):
    encoded = encode_documents(odd_docs, vocabulary_file(vocabulary), pattern=pattern)
    rows = decode_documents(encoded, vocabulary_file(vocabulary)).collect()
    encode = library(vocabulary, pattern).encode_ordinary
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids)), row.decoded.decode())
        for row in rows
    ) == Counter(
        (doc_id, tuple(encode(text or "")), text or "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_pretokenization_matches_tiktoken_across_code_points(frame):
    code_points = [
        n
        for n in range(0x33500)
        if not 0xD800 <= n < 0xE000 and (n < 0x3100 or n % 7 == 0)
    ]
    texts = [
        "".join(f"a{chr(n)}'s1{chr(n)}'t  {chr(n)}" for n in code_points[k::16])
        for k in range(16)
    ]
    docs = frame("doc_id long, text string", *enumerate(texts))
    rows = sorted(encode_documents(docs, vocabulary_file(VOCABULARY)).collect())
    matches = [
        unpack_token_ids(r.ids) == library().encode_ordinary(t)
        for r, t in zip(rows, texts)
    ]
    assert all(matches)


def test_decode_preserves_other_columns_and_handles_null_and_long_rows(spark):
    encoded = spark.range(0, 5, 1, 1).selectExpr(
        "'kept' AS token",
        "'replaced' AS decoded",
        "if(id = 3, NULL, unhex(repeat('40000000', int(id * 150000)))) AS ids",
    )
    rows = decode_documents(encoded, vocabulary_file(VOCABULARY)).drop("ids").collect()
    assert rows == [("kept", b"a" * size) for size in (0, 150_000, 300_000, 0, 600_000)]


def test_decode_raises_on_unknown_token_id(frame):
    encoded = frame("ids binary", ((999_999).to_bytes(4, "little"),))
    with pytest.raises(Exception, match="no token has the id 999999"):
        decode_documents(encoded, vocabulary_file(VOCABULARY)).collect()


def test_empty_input_returns_no_rows(no_docs):
    encoded = encode_documents(no_docs, vocabulary_file(VOCABULARY))
    assert decode_documents(encoded, vocabulary_file(VOCABULARY)).collect() == []
