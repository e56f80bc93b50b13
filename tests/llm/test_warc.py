"""Test that WARC archives deduplicate payloads, follow the spec and round-trip every page."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
from collections import Counter

import pytest

from tripyard.llm import warc
from tripyard.llm.warc_records import CorruptArchiveError, encode_record, read_records

SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including a payload that mimics a WARC record and a URL with header injection.
PAGES = [
    (5, "http://a.example/5", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (3, "http://a.example/3", None),
    (4, "http://a.example/4", ""),
    (6, "http://a.example/x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\né🙂"),
    (7, "http://a.example/long", "long " * 400_000),
    (8, "http://a.example/twice", "twice"),
    (8, "http://a.example/twice", "twice"),
]
REVISITS = {5: 2, 9: 2, None: 2, 4: 3}


def sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_archive(pages, archive_dir, **options):
    fetched_at = datetime.datetime(2025, 1, 2, 3, 4, 5, tzinfo=datetime.UTC)
    warc.write_archives(
        warc.pages_to_captures(pages, fetched_at), str(archive_dir), **options
    )
    return warc.read_archives(pages.sparkSession, str(archive_dir))


def test_duplicate_payloads_resolve_to_min_page_id(frame, tmp_path):
    pages = frame(SCHEMA, *PAGES).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS original"
    )
    resolved = warc.resolve_revisits(round_trip_archive(pages.repartition(3), tmp_path))
    result = resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    record_types = {True: "revisit", False: "response"}
    assert Counter(map(tuple, result.collect())) == Counter(
        (
            page_id,
            len((html or "").encode()),
            sha1(html),
            record_types[page_id in REVISITS],
            REVISITS.get(page_id),
        )
        for page_id, _, html in PAGES
    )


def test_revisit_references_response_and_omits_payload(frame, tmp_path):
    round_trip_archive(frame(SCHEMA, *PAGES[:2]).coalesce(1), tmp_path, file_bytes=1)
    paths = sorted(tmp_path.glob("*.warc.gz"))
    compressed = b"".join(path.read_bytes() for path in paths)
    headers_by_type = {
        headers["warc-type"]: headers
        for headers, _ in read_records(io.BytesIO(compressed))
    }
    assert len(paths) == 2 and gzip.decompress(compressed).count(b"<p>same</p>") == 1
    assert headers_by_type.keys() == {"warcinfo", "response", "revisit"}
    assert (
        headers_by_type["revisit"]["warc-refers-to"]
        == headers_by_type["response"]["warc-record-id"]
    )
    assert (
        headers_by_type["revisit"]["warc-refers-to-target-uri"] == "http://a.example/2"
    )
    assert headers_by_type["revisit"]["warc-refers-to-date"] == "2025-01-02T03:04:05Z"
    assert (
        headers_by_type["revisit"]["warc-payload-digest"]
        == f"sha1:{sha1('<p>same</p>')}"
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(frame, tmp_path):
    records = round_trip_archive(
        frame(SCHEMA, *PAGES[:6]), tmp_path, min_revisit_bytes=1
    )
    revisits = records.filter("record_type = 'revisit'").collect()
    assert {row.page_id for row in revisits} == {5, 9, None}


def test_merging_crawls_deduplicates_and_assigns_new_record_ids(spark, frame, tmp_path):
    first_crawl = round_trip_archive(frame(SCHEMA, PAGES[0], PAGES[2]), tmp_path / "a")
    both_crawls = first_crawl.union(
        round_trip_archive(frame(SCHEMA, PAGES[1], *PAGES[4:6]), tmp_path / "b")
    )
    warc.write_archives(warc.restore_captures(both_crawls), str(tmp_path / "merged"))
    merged = warc.read_archives(spark, str(tmp_path / "merged"))
    payloads = {
        row.page_id: row.payload for row in warc.restore_captures(merged).collect()
    }
    assert payloads == {
        2: b"<p>same</p>",
        5: b"<p>same</p>",
        9: b"<p>same</p>",
        3: b"",
        4: b"",
    }
    assert {
        row.page_id for row in merged.filter("record_type = 'response'").collect()
    } == {2, 3}
    assert merged.join(both_crawls, "record_id").isEmpty()


def test_corrupt_archives_are_rejected():
    gzip_member = encode_record({"WARC-Type": "response"}, b"content", level=1)
    raw_record = gzip.decompress(gzip_member)
    assert [block for _, block in read_records(io.BytesIO(raw_record))] == [b"content"]
    for corrupted in (
        gzip_member[:-12],
        raw_record[:-6],
        raw_record.replace(b"content", b"changed"),
        b"<html>",
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(corrupted)))


def test_empty_input_returns_no_records(frame, tmp_path):
    assert (
        warc.resolve_revisits(round_trip_archive(frame(SCHEMA), tmp_path)).collect()
        == []
    )
