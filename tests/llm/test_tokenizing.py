"""Test that per-word encoding matches full-text encoding by the tokenizers library."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, reference_token_ids, generate_prose
from tripyard.llm import tokenizing
from tripyard.llm.corpus import vocabulary_file
from tripyard.llm.tokenizing import TextEncoder


@cache
def encoder_of(vocabulary: str) -> TextEncoder:
    return TextEncoder(Path(vocabulary_file(vocabulary)).read_text())


def encode(encoder: TextEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_encoding_matches_reference_on_whitespace_and_unicode(vocabulary, texts):
    expected = [[*reference_token_ids(vocabulary, text), 7] for text in texts]
    assert encode(encoder_of(vocabulary), texts) == expected


def test_word_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    for text in (generate_prose(seed, 300) for seed in range(5)):
        expected = reference_token_ids("byte_bpe_50k.json", text)
        assert encode(encoder_of("byte_bpe_50k.json"), [text]) == [[*expected, 7]]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(vocabulary_file("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one\ntwo three"
    expected = Tokenizer.from_str(config_json).encode(text).ids
    assert encode(TextEncoder(config_json), [text]) == [[*expected, 7]]
