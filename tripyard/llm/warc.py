"""Read and write WARC archives, deduplicating payloads with *revisit* records.

A *capture* is a row of ``page_id``, ``url``, ``date`` (ISO 8601 string), ``http_head`` and
``payload``. Only headers are grouped by payload digest, and they are partially aggregated before
the shuffle, so even a payload shared by a third of the crawl costs one row per task. The lookup
side of each digest join is materialized first, which lets Spark split skewed join partitions.
"""

from __future__ import annotations

import base64
import datetime
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard import __version__
from tripyard.llm import files, warc_records
from tripyard.llm.workers import Batches, map_batches, split_batches
from tripyard.operators.materialize import materialize
from tripyard.session import get_parallelism

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string,"
    " payload_digest string, http_head binary, payload binary"
)


def pages_to_captures(
    pages: DataFrame,
    fetched_at: datetime.datetime | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert pages to captures dated ``fetched_at`` (default: now).

    Null HTML becomes an empty payload.
    """
    capture_time = (fetched_at or datetime.datetime.now()).astimezone(datetime.UTC)
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    http_head = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length(payload).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.lit(capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
    level: int = 4,
) -> None:
    """Write one record per capture, with new WARC headers, to files of about ``file_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the lowest
    ``page_id`` is written as the response and the rest as revisits. Captures tied on that ID are
    all responses; null IDs sort last. Payloads are never truncated, and empty and null payloads are
    treated as equal. A null URL becomes ``about:blank``. Empty input produces no archive files.
    Extra columns are ignored.
    """
    folder = files.prepare_output_folder(captures.sparkSession, folder)
    payload = F.coalesce("payload", F.lit(b""))
    captures = captures.select(
        *("page_id", "url", "date", "http_head"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    header = F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "url", "date")
    originals = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .select("digest", header.alias("header"))
        .groupBy("digest")
        .agg(F.min("header").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records = captures.join(originals, "digest", "left").withColumn(
        "original", F.when(~is_original, F.col("original"))
    )
    writer = _ArchiveWriter(folder, file_bytes, level)
    files.commit_manifest(map_batches(records, writer.write, _MANIFEST_SCHEMA), folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that ``write_archives`` wrote to a folder; see ``read_archive_files``."""
    return read_archive_files(files.read_manifest(spark, folder, _MANIFEST_SCHEMA))


def read_archive_files(paths: DataFrame) -> DataFrame:
    """Read response and revisit records from arbitrary WARC files listed in the ``path`` column.

    Returns the capture columns plus ``record_id``, ``record_type`` and ``payload_digest``. Revisits
    have a null payload. Each file is streamed by a single task, and a corrupt file fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_file_records(path):
                rows.append(row)
                buffered_bytes += 512 + len(row["payload"] or b"")
                if buffered_bytes >= 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    partitioned_paths = paths.select("path").repartition(
        get_parallelism(paths.sparkSession)
    )
    return map_batches(partitioned_paths, read_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers, joining each revisit to its response on the payload digest.

    Adds ``payload_bytes``, the full payload length, and ``refers_to``, the lowest ``page_id`` among
    the matching responses. Both are null for a revisit with no matching response in ``records``.
    """
    headers = materialize(
        records.select(
            *("record_id", "record_type", "page_id", "url", "date", "payload_digest"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
        )
    )
    responses = headers.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = headers.where("record_type = 'revisit'").drop("payload_bytes")
    return responses.unionByName(
        revisits.join(materialize(originals), "payload_digest", "left"),
        allowMissingColumns=True,
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert records back to captures, filling in each revisit's payload from its response.

    A revisit with no matching response fails the job. To merge several crawls, pass their records
    through this function and then ``write_archives``.
    """
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    matched = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = materialize(
        matched.groupBy("payload_digest").agg(F.expr("first(payload) payload"))
    )
    error = F.raise_error(
        F.concat_ws(" ", F.lit("no response holds the payload of"), "record_id")
    )
    restored = revisits.join(payloads, "payload_digest", "left").withColumn(
        "payload", F.coalesce("payload", error)
    )
    return responses.unionByName(restored).select(
        "page_id", "url", "date", "http_head", "payload"
    )


class _ArchiveWriter:
    """Streams a task's records to WARC files. Record IDs are derived from the run ID and the
    capture, so a revisit can reference its response without a lookup.
    """

    def __init__(self, folder: str, file_bytes: int, level: int) -> None:
        self._folder = folder
        self._file_bytes = file_bytes
        self._level = level
        self._run = uuid.uuid4()
        self._now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Batches) -> Batches:
        rows = chain.from_iterable(
            b.to_pylist() for b in split_batches(batches, "payload")
        )
        records = map(self._record, rows)
        task = TaskContext.get()
        for file_index, first_record in enumerate(records):
            # Row order can differ between task attempts, so file names must be unique per attempt.
            name = f"pages-{task.partitionId():06d}-{file_index:03d}-{task.taskAttemptId()}.warc.gz"
            with files.new_file(self._folder, name) as out:
                n_bytes, n_records = out.write(self._warcinfo(name)), 0
                for record in chain([first_record], records):
                    n_bytes, n_records = n_bytes + out.write(record), n_records + 1
                    if n_bytes >= self._file_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    def _record(self, capture: dict) -> bytes:
        original = capture["original"]
        http_head = capture["http_head"] or b""
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._capture_id(capture),
            "WARC-Date": capture["date"] or self._now,
            "WARC-Target-URI": warc_records.sanitize_header_uri(capture["url"]),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
            "Content-Type": (
                "application/http; msgtype=response" if http_head else "text/plain"
            ),
        }
        if capture["page_id"] is not None:
            fields["Page-ID"] = capture["page_id"]
        if not original:
            return warc_records.encode_record(
                fields, http_head + capture["payload"], self._level
            )
        fields |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._capture_id(original),
            "WARC-Refers-To-Target-URI": warc_records.sanitize_header_uri(
                original["url"]
            ),
            "WARC-Refers-To-Date": original["date"] or self._now,
        }
        return warc_records.encode_record(fields, http_head, self._level)

    def _warcinfo(self, filename: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid5(self._run, filename).urn}>",
            "WARC-Date": self._now,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        block = f"software: tripyard/{__version__}\r\nformat: WARC File Format 1.1\r\n"
        return warc_records.encode_record(fields, block.encode(), self._level)

    def _capture_id(self, capture: dict) -> str:
        capture_key = repr((capture["page_id"], capture["url"], capture["date"]))
        return f"<{uuid.uuid5(self._run, capture_key).urn}>"


def _read_file_records(path: str) -> Iterator[dict]:
    with files.open_file(path) as file:
        for fields, block in warc_records.read_records(file):
            kind = fields.get("warc-type")
            if kind not in ("response", "revisit"):
                continue
            http_head, payload = warc_records.split_http(block)
            declared = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": kind,
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "payload_digest": (
                    warc_records.digest(payload) if kind == "response" else declared
                ),
                "http_head": http_head,
                "payload": payload if kind == "response" else None,
            }
