"""Detect and redact credentials using regex patterns and Shannon entropy.

All logic is built from native Spark column expressions. Each row is scanned in its input partition,
so there is no Python on the executors, no shuffle and therefore no key skew.

A *span* is a struct of ``start``, ``kind`` and ``end``. Positions are zero-based code point
offsets, and ``end`` is exclusive.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex rule. Capture group ``group`` holds the secret and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: flag a run of ``alphabet`` if any ``window`` reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two to three standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_=-", 20, 3.75
    ),
)

# Harmless high-entropy strings. Candidates that match any of these patterns are ignored.
ALLOW_LIST = (
    # Words, and identifiers or paths made of words and short numbers.
    r"^(?:[A-Za-z][a-z]{2,}+|(?<![A-Za-z0-9])(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]{0,8}+(?![A-Za-z0-9])"
    r"(?<=[A-Za-z0-9])|[+/_=-])++[0-9]{0,4}$",
    r"^[0-9]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i:example|placeholder|changeme|abcdefgh|0123456789)",
)

# Match arrays and long texts are processed in chunks of this size to keep the runtime linear.
_CHUNK_SIZE = 256

_NO_SPANS = "cast(array() AS array<struct<start: bigint, rank: int, end: bigint>>)"


def find_secrets(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return all secret spans in a text, sorted by start and then rule order. Spans may overlap.

    The allow-list applies only to entropy rules; pattern matches are always reported. A null or
    empty text has no spans.

    A pattern's span covers the secret, or the full match if ``whole_matches`` is set (for example,
    both the key and value of an assignment). ``min_length`` always applies to the secret alone.
    """
    rules = [*patterns, *classes]
    kinds = F.lit([rule.kind for rule in rules])
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def scan(full_text: Column) -> Column:
        span_arrays = [
            _find_pattern_spans(full_text, rule, rank, whole_matches)
            for rank, rule in enumerate(patterns)
        ]
        if classes:
            entropy_spans = (
                _find_high_entropy_spans(full_text, c, rank, allow_regex)
                for rank, c in enumerate(classes, len(patterns))
            )
            candidate_regex = _run(
                "".join(c.alphabet for c in classes), min(c.window for c in classes)
            )
            span_arrays.append(
                _spans_if_matched(full_text, candidate_regex, F.concat(*entropy_spans))
            )
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                span["start"].alias("start"),
                kinds[span["rank"]].alias("kind"),
                span["end"].alias("end"),
            ),
        )

    return _let(text, scan)


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """Replace each group of overlapping or adjacent spans with a single marker."""

    def replace_spans(sorted_spans: Column, pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            starts_group = (index == 0) | (span["start"] > max_ends[index])
            prefix = _paged_substring(pages, max_ends[index], span["start"])
            return F.when(starts_group, F.concat(prefix, F.lit(marker)))

        tail = _paged_substring(pages, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        running_max_ends = _prefix_scan(sorted_spans["end"], F.greatest)
        redacted = _let(
            text_pages,
            lambda pages: _let(
                running_max_ends,
                lambda max_ends: replace_spans(sorted_spans, pages, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return _let(spans, redact_if_needed)


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    whole_matches: bool = False,
    **rules: Sequence,
) -> DataFrame:
    """Add or replace the ``secrets`` column with the spans from ``find_secrets``.

    Rows are scanned independently, so duplicates, null ids and empty tables need no special case.
    """
    spans = find_secrets(F.col(text_column), whole_matches=whole_matches, **rules)
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    marker: str = "[SECRET]",
    **rules: Sequence,
) -> DataFrame:
    """Redact secrets in the text column, keeping all rows and columns. Null text stays null."""
    text = F.col(text_column)
    return docs.withColumn(
        text_column, redact(text, find_secrets(text, **rules), marker)
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return a string's maximum Shannon entropy, in bits per character, over a sliding window.

    With character counts c, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``.
    Each step updates the counts of the incoming and outgoing characters, changing two terms of the
    sum. Terms are integers scaled by 1e9, so rounding error does not accumulate over long strings.
    """
    scale = 1e9
    terms = F.lit([round(c * math.log2(c or 1) * scale) for c in range(window + 2)])
    encoded = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char)
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(symbols: Column) -> Column:
        def update_state(acc: Column, index: Column) -> Column:
            # The window is initially padded with symbol 0, a sentinel that is evicted first.
            incoming = symbols[index]
            outgoing = F.when(index >= window, symbols[index - window]).otherwise(0)
            counts = acc["counts"]
            increase = terms[counts[incoming] + 1] - terms[counts[incoming]]
            decrease = terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            total = acc["total"] + F.when(
                incoming != outgoing, increase - decrease
            ).otherwise(0)
            new_counts = F.transform(
                counts,
                lambda n, s: n
                + (s == incoming).cast("int")
                - (s == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                total,
                F.least(acc["least"], F.when(index >= window - 1, total)),
            )

        initial_total = terms[window].cast("bigint")
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1),
            make_state(
                F.lit([window] + [0] * len(alphabet)), initial_total, initial_total
            ),
            update_state,
            lambda acc: math.log2(window) - acc["least"] / (scale * window),
        )

    return _let(encoded, scan_windows)


def _find_pattern_spans(
    text: Column, rule: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.length(secret)

    matches = _find_matches(text, rule.pattern)
    valid_matches = F.filter(
        matches, lambda match: secret_length(match["text"]) >= rule.min_length
    )
    length_fn = F.length if whole_matches else secret_length
    spans = F.transform(
        valid_matches,
        lambda match: _make_span(match["end"], length_fn(match["text"]), rank),
    )
    return _spans_if_matched(text, rule.pattern, spans)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_regex: str
) -> Column:
    def is_secret(match: Column) -> Column:
        entropy = max_window_entropy(
            match["text"], char_class.alphabet, char_class.window
        )
        return ~match["text"].rlike(allow_regex) & (entropy >= char_class.min_bits)

    matches = F.filter(
        _find_matches(text, _run(char_class.alphabet, char_class.window)), is_secret
    )
    return F.transform(
        matches, lambda match: _make_span(match["end"], F.length(match["text"]), rank)
    )


def _run(alphabet: str, min_length: int) -> str:
    """Build a regex for maximal runs. The lookbehind avoids retrying short words at each offset."""
    chars = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{chars}){chars}{{{min_length},}}+"


def _spans_if_matched(text: Column, pattern: str, spans: Column) -> Column:
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(_NO_SPANS))


def _make_span(end: Column, length: Column, rank: int) -> Column:
    return F.struct(
        (end - length).alias("start"), F.lit(rank).alias("rank"), end.alias("end")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``text`` and ``end`` (the cumulative length of gaps and matches)."""

    def add_end_offsets(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return _let(
            _prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda ends: F.transform(
                matches,
                lambda match, i: F.struct(
                    match.alias("text"), ends[i + 1].alias("end")
                ),
            ),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: _let(
            F.split(text, pattern), lambda gaps: add_end_offsets(matches, gaps)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of non-negative numbers, with a leading 0.

    Appending copies the array, so the scan runs within chunks first and then over the chunk totals.
    """
    zero = F.array(F.lit(0).cast("bigint"))

    def scan_array(numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            zero,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_chunks(numbers: Column) -> Column:
        def scan_chunk(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _CHUNK_SIZE, F.size(numbers)) - 1
            )
            return F.slice(
                scan_array(F.transform(indices, lambda i: numbers[i])), 2, _CHUNK_SIZE
            )

        starts = F.sequence(F.lit(0), F.size(numbers), F.lit(_CHUNK_SIZE))
        return F.transform(
            F.filter(starts, lambda start: start < F.size(numbers)), scan_chunk
        )

    def merge_chunks(chunks: Column) -> Column:
        def apply_prefixes(prefixes: Column) -> Column:
            return F.transform(
                chunks,
                lambda chunk, i: F.transform(chunk, lambda x: combine(prefixes[i], x)),
            )

        totals = F.transform(chunks, lambda chunk: F.element_at(chunk, -1))
        return F.concat(zero, F.flatten(_let(scan_array(totals), apply_prefixes)))

    return _let(_let(values, scan_chunks), merge_chunks)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Slice a text stored as fixed-size pages. Plain ``substring`` would scan from the start."""
    first_page, last_page = (
        F.floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
    )
    page_text = F.array_join(
        F.transform(F.sequence(first_page, last_page), lambda i: F.get(pages, i)), ""
    )
    return F.substring(
        page_text, (start % _CHUNK_SIZE + 1).cast("int"), (end - start).cast("int")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
