"""Test secret scanning against reference regex and entropy checks. All credentials are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_DOCUMENTS
from tripyard.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp2LxV9mKc4RtY8bNw3HsD"


def shaped_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[int, str, int]]:
    spans = [
        (match.start(0 if whole_matches else group), kind, match.end(group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def scan(frame, texts: list[str | None], **options) -> list[list[tuple]]:
    rows = scan_secrets(
        frame("n int, text string", *enumerate(texts)), **options
    ).collect()
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_pattern_scan_matches_reference_on_random_text(frame):
    fragments = [
        *(
            "token",
            "Api_Key",
            "PASSWD",
            "ſecret",
            "=",
            ":",
            " ",
            "'",
            '"',
            "\n",
            "🙂",
            "é",
            "AKIA",
        ),
        *("0123abcd", "ffffffff", "ABCDEF7", "x.y/z", "secret=", "token = "),
    ]
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 40, 300]))) for _ in range(300)
    ]
    expected = list(map(shaped_spans, texts))
    assert {kind for spans in expected for _, kind, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan(frame, texts, classes=()) == expected
    expected_whole_matches = [shaped_spans(text, whole_matches=True) for text in texts]
    assert scan(frame, texts, classes=(), whole_matches=True) == expected_whole_matches


def test_thousands_of_secrets_in_one_text(frame):
    text = "".join(f"🙂 {n:016x} and token='{n:012d}'\n" for n in range(3000))
    assert scan(frame, [text], classes=()) == [shaped_spans(text)]
    redacted = redact_secrets(frame("text string", (text,)), marker="#").first().text
    assert redacted == "🙂 # and token='#'\n" * 3000


def test_max_window_entropy_matches_brute_force(frame):
    def entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdef"[: 1 + n % 6], k=8 + n)) for n in range(40)]
    df = frame("text string", *zip(texts))
    for text, max_entropy in df.select(
        "text", max_window_entropy(F.col("text"), "abcdef", 8)
    ).collect():
        windows = (text[start : start + 8] for start in range(len(text) - 7))
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-6)


def test_entropy_detects_secrets_without_known_pattern(frame):
    padded_key = "A" * 60 + RANDOM_KEY + "A" * 60
    uppercase_hex = "9233A8ECF7C5B09FE5949719B6B82BC4"
    assert scan(frame, [f"é {RANDOM_KEY}.", padded_key, uppercase_hex]) == [
        [(2, "entropy_base64", 26)],
        [(0, "entropy_base64", 144)],
        [(0, "entropy_hex", 32)],
    ]


def test_detects_random_keys_with_high_recall(frame):
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(map(bool, scan(frame, keys))) >= 294


def test_allow_list_suppresses_only_entropy_findings(frame):
    false_positives = [
        "Unkopierschutzverwaltungsamt",
        "getQuickBrownFoxJumpsVeryLazily2",
        "src/main/python/JSON_reader-v2/quickly",
        "1f3e4c67-089b-42d5-a456-42661417fc0d",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert scan(frame, false_positives) == [[]] * 5
    assert all(scan(frame, false_positives, allow_list=()))
    assert scan(frame, ["token: EXAMPLE-EXAMPLE"]) == [[(7, "assign", 22)]]


def test_overlapping_spans_are_redacted_once(frame):
    texts = [f'🙂 token = "{"ab12" * 8}" and {RANDOM_KEY}', f"{RANDOM_KEY} starts it"]
    rows = redact_secrets(frame("n int, text string", *enumerate(texts))).collect()
    assert [text for _, text in sorted(rows)] == [
        '🙂 token = "[SECRET]" and [SECRET]',
        "[SECRET] starts it",
    ]


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs, no_docs):
    assert Counter(redact_secrets(odd_docs).collect()) == Counter(odd_docs.collect())
    assert [row.secrets for row in scan_secrets(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert scan_secrets(no_docs).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, datasets, capsys):
    redact_secrets(
        spark.read.parquet(f"{datasets['sf0.001']}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
