"""Test the queries and the corpus pipeline against reference implementations on sample data."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_byte_bpe import library
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import RANDOM_KEY, shaped_spans
from tests.llm.test_warc import sha1
from tests.llm.texts import reference_token_ids
from tripyard.llm import queries
from tripyard.llm.corpus import TABLES, read_corpus
from tripyard.operators.materialize import materialize


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture
def run(spark, datasets):
    return lambda query: sorted(query(spark, datasets["sf0.01"]).collect())


def test_token_shard_index(run, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*reference_token_ids("byte_bpe_50k.json", text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert run(queries.token_shard_index) == expected


def test_archived_pages(run):
    pages = run(lambda spark, data_dir: read_corpus(spark, data_dir, "pages"))
    assert run(queries.archived_pages) == [
        (page_id, len(page.encode()), sha1(page), "response", None)
        for page_id, _, page in pages
    ]


def test_secret_findings(run, sample_texts):
    rows = run(queries.secret_findings)
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = shaped_spans(sample_texts[row.doc_id], whole_matches=True)
        formatted_spans = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        kind_counts = Counter(kind for _, kind, _ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode())
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_secret_findings_assignment_spans_include_key_name(spark, frame, tmp_path):
    # These credentials are fake.
    texts = [
        '🙂 Api_Key" : "xxxxxxxxxxxx"',
        "password = xxxxxxxxxxx",
        f"token={'ab12' * 4} secret:AKIA{'Z' * 14}",
        f"passwd: {RANDOM_KEY}",
        None,
    ]
    docs = frame("doc_id long, text string", *enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    nested_spans = "assign:0:22,hex:6:22,assign:23:48,access:30:48"
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (0, 1, 0, 0, sha256(b"assign:2:26"), "assign:2:26"),
        (1, 0, 0, 0, sha256(b""), ""),
        (2, 2, 1, 1, sha256(nested_spans.encode()), nested_spans),
        (3, 1, 0, 0, sha256(b"assign:0:32"), "assign:0:32,entropy_base64:8:32"),
        (4, 0, 0, 0, sha256(b""), ""),
    ]


def test_page_texts(run):
    expected = []
    for page_id, url, page in run(
        lambda spark, data_dir: read_corpus(spark, data_dir, "pages")
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert [row[:4] for row in run(queries.page_texts)] == expected


def test_byte_bpe_round_trip(run, sample_texts):
    ids = {
        doc_id: library().encode_ordinary(text) for doc_id, text in sample_texts.items()
    }
    assert run(queries.byte_bpe_round_trip) == [
        (doc_id, len(ids[doc_id]), sha256(pack_ids(ids[doc_id])), sha256(text.encode()))
        for doc_id, text in sorted(sample_texts.items())
    ]


def test_quality_scores_on_held_out_labels(run, sample_texts, sample_labels):
    rows = run(queries.quality_scores)
    assert [row.doc_id for row in rows] == sorted(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    assert (
        np.mean([row.predicted == sample_labels[row.doc_id] for row in eval_rows])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_scores(spark, datasets, run, tmp_path):
    read_corpus(spark, datasets["sf0.01"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_corpus(spark, datasets["sf0.01"], "labels").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    flipped_rows = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    expected = [row.score for row in run(queries.quality_scores)]
    assert [row.score for row in flipped_rows] == pytest.approx(expected, abs=1e-6)


def test_near_duplicate_components(run, sample_texts):
    actual = Counter(map(tuple, run(queries.near_duplicate_components)))
    assert actual == brute_force_clusters(list(sample_texts.items()), 3, 0.9)


def test_quality_verdicts(run, sample_texts, sample_labels):
    rows = run(queries.quality_verdicts)
    assert [row[:6] for row in rows] == [
        (doc_id, *reference_counts(text).values())[:6]
        for doc_id, text in sorted(sample_texts.items())
    ]
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [
        row for row in rows if not row.base_failed and row.doc_id in sample_labels
    ]
    assert np.mean([row.kept == sample_labels[row.doc_id] for row in eval_rows]) >= 0.98


def test_packed_pieces(run, sample_texts):
    rows = run(queries.packed_pieces)
    token_counts = Counter()
    ids = {
        doc_id: [*reference_token_ids("word_bpe_49k.json", text), 1]
        for doc_id, text in sample_texts.items()
    }
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            token_counts[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(ids[row.doc_id][row.start :][: row.length])
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert token_counts.total() > 0.995 * 2048 * len({row.sequence_id for row in rows})


def test_pipeline_stages_produce_expected_output(spark, datasets, sample_labels):
    docs, stage_outputs = read_corpus(spark, datasets["sf0.01"]), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, datasets["sf0.01"]))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    classified, filtered, deduplicated, redacted = stage_outputs
    assert (
        np.mean(
            [(doc_id in classified) == label for doc_id, label in sample_labels.items()]
        )
        >= 0.98
    )
    assert filtered.keys() < classified.keys() and len(filtered) > 0.9 * len(classified)
    assert deduplicated.keys() == {
        min_id for _, _, min_id in brute_force_clusters(list(filtered.items()), 5, 0.8)
    }
    for doc_id, text in deduplicated.items():
        assert (redacted[doc_id] != text) == bool(shaped_spans(text))
        assert not shaped_spans(redacted[doc_id])
    token_counts = (
        corpus_pipeline.run(spark, datasets["sf0.01"]).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts.collect()) == {
        doc_id: 1 + len(reference_token_ids("word_bpe_49k.json", text))
        for doc_id, text in redacted.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages_handle_edge_cases_and_empty_input(
    spark, datasets, frame, odd_docs, name, stage
):
    docs = odd_docs.selectExpr(
        "*", "string(NULL) lang", "string(NULL) source", "0L n_chars"
    )
    result = stage(spark, docs, datasets["sf0.001"])
    assert result.count() > 0 and (name == "packing" or result.dtypes == docs.dtypes)
    assert stage(spark, frame(TABLES["documents"]), datasets["sf0.001"]).collect() == []
