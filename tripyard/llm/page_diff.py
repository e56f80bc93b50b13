"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages on a host that are adjacent in path order nearly always share a template. Their lines are
aligned by longest common subsequence (LCS), and shared lines are removed. Boilerplate the diff
misses, such as comments, is then removed based on markup (see ``furniture``).

Pages are paired using only URLs and line hashes. Range partitions can split a host, so no host has
to fit in a single task. The HTML itself is compressed and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import isqrt
from operator import attrgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.furniture import remove_boilerplate, key_with_most_text
from tripyard.llm.html_lines import Line, parse_lines
from tripyard.llm.ragged import as_list
from tripyard.llm.workers import (
    Batches,
    compress_texts,
    decompress_texts,
    map_batches,
    split_batches,
)
from tripyard.operators.materialize import materialize
from tripyard.session import get_parallelism

_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars``, and the number of lines
    removed by the diff (``n_shared_lines``) and by markup rules (``n_marked_lines``).

    Null or empty pages yield empty text, and long pages are not truncated. A page with no URL or
    no neighbour on its host is not diffed. Pages with the same URL, including duplicate rows, are
    never diffed against each other, and each keeps its row. Ties between neighbours go to the
    preceding one. Empty input returns no rows. Other columns are ignored.
    """
    url = F.col(url_column).cast("string")
    pages = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        url.alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
        *_host_and_path(url),
    )

    def compress_html(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            yield batch.set_column(2, "html", compress_texts(batch["html"]))

    compressed_schema = (
        "page_id long, url string, html binary, host string, path string"
    )
    paired = map_batches(pages, compress_html, compressed_schema).join(
        _find_neighbour_pages(pages), ["host", "path"], "left"
    )
    text_schema = "page_id long, url string, text string, n_shared_lines long, n_marked_lines long"
    return map_batches(paired, _extract_text_batches, text_schema).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) n_chars",
        "n_shared_lines",
        "n_marked_lines",
    )


def lcs_mask(source: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return a mask of the ``source`` elements in a longest common subsequence with ``reference``.

    Uses bit-parallel LCS (Hyyrö, 2004), storing each DP row as one integer. Rows are checkpointed
    about every sqrt(n) and recomputed during backtracking, so very long pages need little memory.
    """
    candidates = np.flatnonzero(np.isin(source, reference))
    keys, reference = source[candidates], reference[np.isin(reference, source)]
    full_mask = (1 << len(reference)) - 1

    def compute_dp_rows(row: int, block_keys: np.ndarray) -> list[int]:
        rows = [row]
        for match_bits in np.packbits(
            block_keys[:, None] == reference, axis=1, bitorder="little"
        ):
            matched = rows[-1] & int.from_bytes(match_bits.tobytes(), "little")
            rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & full_mask)
        return rows

    stride = max(64, isqrt(len(keys)))
    starts = range(0, len(keys), stride)
    checkpoints = [full_mask]
    for start in starts[:-1]:
        checkpoints.append(
            compute_dp_rows(checkpoints[-1], keys[start : start + stride])[-1]
        )

    # A 0 bit marks a column where the LCS length increases. A key matches the last such column
    # still available if, over the available columns, its row has a longer LCS than the previous row.
    in_lcs = np.zeros(len(source), bool)
    available_mask = full_mask
    for start, row in reversed(list(zip(starts, checkpoints))):
        rows = compute_dp_rows(row, keys[start : start + stride])
        for index in reversed(range(len(rows) - 1)):
            increments = ~rows[index + 1] & available_mask
            if increments.bit_count() > (~rows[index] & available_mask).bit_count():
                in_lcs[candidates[start + index]] = True
                available_mask = (1 << increments.bit_length() - 1) - 1
    return in_lcs


def hash_lines(lines: Sequence[Line]) -> np.ndarray:
    """Hash each line's tag and text into a comparison key."""
    encoded = (f"{line.tag} {line.text}".encode() for line in lines)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), "<u8", len(lines))


def extract_main_lines(
    lines: list[Line], neighbours: Iterable[np.ndarray]
) -> tuple[list[Line], int]:
    """Return the main content lines and the number of shared lines removed.

    The page is diffed against the first neighbour that does not duplicate its content.
    """
    line_hashes = hash_lines(lines)
    for neighbour_hashes in neighbours:
        if content := _remove_template_lines(
            lines, lcs_mask(line_hashes, neighbour_hashes).tolist()
        ):
            return remove_boilerplate(content, differenced=True), len(lines) - len(
                content
            )
    return remove_boilerplate(lines, differenced=False), 0


def _remove_template_lines(lines: list[Line], shared_mask: list[bool]) -> list[Line]:
    """Return the non-template lines, or an empty list if the page has no unique content.

    Two articles can share a sentence or a title, so when the markup puts the page's content in its
    own container, shared lines inside that container are kept.
    """
    flagged = list(zip(lines, shared_mask))
    if not (
        content := remove_boilerplate(
            [line for line, is_shared in flagged if not is_shared], differenced=True
        )
    ):
        return []
    main_container = key_with_most_text(content, attrgetter("box"))
    articles = {line.article for line in content} - {0}
    has_container = articles or not lines[0].box == main_container == lines[-1].box
    containers = (
        {main_container, *(line.box for line in content if line.article)}
        if has_container
        else set()
    )
    return [
        line
        for line, is_shared in flagged
        if not is_shared
        or line.box in containers
        or (line.tag == "h1" and line.article in articles)
    ]


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, raw_path = (
        F.regexp_extract(F.coalesce(F.trim(url), F.lit("")), _URL_PATTERN, n)
        for n in (1, 2)
    )
    path = F.rtrim(F.regexp_replace(raw_path, _TRACKING_PARAMETER, ""), F.lit("/?&"))
    return F.lower(host).alias("host"), path.alias("path")


def _find_neighbour_pages(pages: DataFrame) -> DataFrame:
    """Return the path and line hashes of the pages ``before`` and ``after`` each host and path."""

    def hash_pages(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            parsed = map(_parse_page, as_list(batch["html"].cast(pa.binary())))
            line_hashes = pa.array(
                [hash_lines(lines).tobytes() for lines in parsed], pa.binary()
            )
            yield batch.set_column(2, "keys", line_hashes)

    pages_with_host = pages.filter("host <> ''").select("host", "path", "html")
    page_hashes = materialize(
        map_batches(
            pages_with_host, hash_pages, "host string, path string, keys binary"
        )
        .filter("length(keys) > 0")
        .groupBy("host", "path")
        .agg(F.min("keys").alias("keys"))
        .repartitionByRange(get_parallelism(pages.sparkSession), "host", "path")
        .withColumn("part", F.spark_partition_id())
    )

    def fill_neighbours(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy("path")
        page = F.struct("path", "keys")
        return df.withColumns(
            {
                "before": F.coalesce("before", F.lag(page).over(window)),
                "after": F.coalesce("after", F.lead(page).over(window)),
            }
        )

    # Pair within partitions, then fill missing neighbours in a second pass over boundary rows only.
    unpaired = page_hashes.withColumns({"before": F.lit(None), "after": F.lit(None)})
    local_pairs = fill_neighbours(unpaired, "part", "host")
    is_boundary = F.expr("before IS NULL OR after IS NULL")
    paired = local_pairs.filter(~is_boundary).union(
        fill_neighbours(local_pairs.filter(is_boundary), "host")
    )
    return paired.select("host", "path", "before", "after")


def _parse_page(html: bytes) -> list[Line]:
    return parse_lines(html.decode("utf-8-sig", errors="replace"))


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", 1 << 18):
        neighbour_columns = (
            zip(*map(as_list, batch[name].flatten())) for name in ("before", "after")
        )
        pages = as_list(decompress_texts(batch["html"]))
        texts = []
        shared_counts = []
        boilerplate_counts = []
        for page, path, *neighbours in zip(
            pages, as_list(batch["path"]), *neighbour_columns
        ):
            neighbours.sort(
                key=lambda neighbour: -len(commonprefix([path, neighbour[0] or ""]))
            )
            lines = _parse_page(page)
            main_lines, n_shared = extract_main_lines(
                lines,
                (np.frombuffer(hashes, "<u8") for _, hashes in neighbours if hashes),
            )
            texts.append("\n".join(line.text for line in main_lines))
            shared_counts.append(n_shared)
            boilerplate_counts.append(len(lines) - n_shared - len(main_lines))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_shared_lines": shared_counts,
                "n_marked_lines": boilerplate_counts,
            }
        )
