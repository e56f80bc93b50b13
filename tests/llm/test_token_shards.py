"""Test that token shards round-trip in order and that reads skip unrequested frames."""

from __future__ import annotations

import io
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    generate_prose,
    unpack_token_ids,
)
from tripyard.llm.corpus import vocabulary_file
from tripyard.llm.token_shards import read_token_shards, write_token_shards

VOCABULARY = "byte_bpe_50k.json"
TEXTS = {doc_id: generate_prose(doc_id, 40) for doc_id in range(0, 600, 3)}


@pytest.fixture
def shards(frame, tmp_path):
    shard_dir = tmp_path / "100% of the #tokens"
    docs = frame("doc_id long, text string", *TEXTS.items()).repartition(4)
    write_token_shards(docs, str(shard_dir), vocabulary_file(VOCABULARY), end_id=2)
    return shard_dir


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tmp_path, end_id):
    write_token_shards(odd_docs, str(tmp_path), vocabulary_file(VOCABULARY), end_id)
    rows = sorted(
        read_token_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, (*reference_token_ids(VOCABULARY, text), end_id))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in rows
    ) == Counter(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_standard_zstd_reader_returns_only_token_ids(shards):
    compressed = b"".join(path.read_bytes() for path in sorted(shards.glob("*.zst")))
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(compressed), read_across_frames=True
    )
    expected = [
        token_id
        for text in TEXTS.values()
        for token_id in [*reference_token_ids(VOCABULARY, text), 2]
    ]
    assert np.frombuffer(reader.read(), "<u2").tolist() == expected
    assert struct.unpack("<BI", compressed[-5:]) == (0x80, 0x8F92EAB1)


def test_corruption_is_detected_only_in_requested_frames(spark, shards):
    rows_by_id = {
        row.doc_id: row for row in read_token_shards(spark, str(shards)).collect()
    }
    first_shard = min(shards.glob("*.zst"))
    content = bytearray(first_shard.read_bytes())
    content[40] ^= 1
    first_shard.write_bytes(content)
    selected_rows = read_token_shards(
        spark, str(shards), [3, 6, 12, 300, 301, 10**9]
    ).collect()
    assert sorted(selected_rows) == [rows_by_id[doc_id] for doc_id in (3, 6, 12, 300)]
    with pytest.raises(PythonException, match="DamagedShard"):
        read_token_shards(spark, str(shards), [0]).collect()


def test_skewed_doc_id_is_distributed_across_shards(spark, tmp_path):
    docs = spark.range(800).selectExpr("7 AS doc_id", "string(id) AS text")
    write_token_shards(docs, str(tmp_path), vocabulary_file(VOCABULARY), 2)
    shard_sizes = [
        row.n_docs for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ]
    assert sum(shard_sizes) == 800 and max(shard_sizes) < 200


def test_truncated_shard_is_rejected(spark, shards):
    first_shard = min(shards.glob("*.zst"))
    first_shard.write_bytes(first_shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="does not end with a seek table"):
        read_token_shards(spark, str(shards)).collect()


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, no_docs, tmp_path):
    write_token_shards(no_docs, str(tmp_path), vocabulary_file(VOCABULARY), 2)
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(no_docs, str(tmp_path), vocabulary_file(VOCABULARY), 2)
