"""Tests that page diffing removes boilerplate without markup hints and preserves the article."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tripyard.llm.html_lines import parse_lines
from tripyard.llm.page_diff import (
    lcs_mask,
    extract_main_text,
    hash_lines,
    extract_main_lines,
)

SCHEMA = "page_id long, url string, html string"
KEYS = strategies.lists(strategies.integers(0, 5), max_size=150)


def make_plain_page(template: str, *paragraphs: str) -> str:
    lines = [f"{template} welcome", *paragraphs, f"{template} imprint"]
    return "<body>" + "".join(f"<p>{line}</p>" for line in lines)


def main_text(page: str, *reference_pages: str) -> list[str]:
    lines, _ = extract_main_lines(
        parse_lines(page), [hash_lines(parse_lines(other)) for other in reference_pages]
    )
    return [line.text for line in lines]


@settings(max_examples=200, deadline=None, database=None)
@given(KEYS, KEYS, strategies.integers(1, 6))
def test_lcs_mask_selects_a_longest_common_subsequence(left, right, repeats):
    left, row = left * repeats, [0] * (len(right) + 1)
    for key in left:
        prev_row = row[:]
        for i, candidate in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1 if key == candidate else max(row[i], prev_row[i + 1])
            )
    subsequence = np.array(left, int)[
        lcs_mask(np.array(left, int), np.array(right, int))
    ]
    right_iter = iter(right)
    assert len(subsequence) == row[-1] and all(key in right_iter for key in subsequence)


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<title>t</title><p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d", "e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;x &#0000065;", ["<b> &amp; éé x A"]),
        ('<script>x="</p><p>no"</script><style>p{}</style>a<!-- <p>no -->b', ["ab"]),
        ("<p title=\"a > b\" data-x='>'>1 < 2</P><DIV hidden>no</DIV>", ["1 < 2"]),
        ("<p>a <svg><title>no</title><path d=1/><text>no</text></svg>b", ["a b"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<!-- open",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_parse_lines_extracts_visible_text(page, lines):
    assert [line.text for line in parse_lines(page)] == lines


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<div>x", "</b>", "&#1", "1", "<nav>"]
)
def test_malformed_html_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    main_text("&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_removes_boilerplate_by_markup_without_reference_page():
    page = """<form id=page><header><h1><a href=/>Site</a></h1></header>
        <div class=cookie-bar>Ok?</div>
        <main class="has-sidebar"><article><header><h1>Title</h1><p>By someone</p></header>
        <p>First <a href=/x>link</a> and a good deal of running text.</p>
        <div class="adSlot">Buy</div>
        <h2>Part</h2><ul><li>Item<li><a href=/more>More like this</a></ul>
        <section id=comments><article><p>Nice!</p></article></section></article>
        <article><p>Teaser</p></article></main><aside>Side</aside><footer>Foot</footer></form>"""
    paragraph = "First link and a good deal of running text."
    assert main_text(page) == ["Title", paragraph, "Part", "Item"]


@pytest.mark.parametrize("box", ["article", "div class=x7"])
def test_preserves_sentence_shared_by_two_articles(box):
    def make_page(unique_text: str) -> str:
        inner_html = f"<h1>News</h1><p>{unique_text}</p><div class=k2>Join us</div><p>Common saying</p>"
        return f"<div>Hello</div><{box}>{inner_html}</{box.split()[0]}><div>Bye</div>"

    assert main_text(make_page("One"), make_page("Two")) == [
        "News",
        "One",
        "Common saying",
    ]


def test_removes_user_comments_with_opaque_class_names():
    def make_page(n: int) -> str:
        return f"""<div class=q1><h1>Site</h1></div><div class=q2><div class=post-header>
            <h1>Title {n}</h1></div><div class=q3><p>First of {n}</p><p>Second of {n}</p>
            </div></div><div class=q4><h3>Opinions</h3>
            <div class=q5><p>Reader {n} has a lot to say</p></div></div>"""

    assert main_text(make_page(1), make_page(2)) == [
        "Title 1",
        "First of 1",
        "Second of 1",
    ]


def test_skips_identical_reference_page():
    page = make_plain_page("site", "own")
    assert main_text(page, page, make_plain_page("site", "other")) == ["own"]


def test_pairs_pages_within_site_section_across_partitions(frame):
    sections = [("hot.example", f"s{n:02d}") for n in range(60)] + [
        ("b.example", "s00")
    ]
    rows = [
        (
            2 * n + k,
            f"https://{host}/{section}/{k}",
            make_plain_page(host + section, f"text {2 * n + k}"),
        )
        for n, (host, section) in enumerate(sections)
        for k in (0, 1)
    ]
    actual = extract_main_text(frame(SCHEMA, *rows).repartition(5)).collect()
    assert {(row.page_id, row.text, row.n_shared_lines) for row in actual} == {
        (n, f"text {n}", 2) for n in range(122)
    }


def test_extract_main_text_handles_edge_cases(frame):
    many_lines = [f"line {n % 50} 🙂" for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, make_plain_page("a", "no url"), "a welcome\nno url\na imprint"),
        (None, "http://A.example/3#top", make_plain_page("a", "no id"), "no id"),
        (5, "http://a.example/5", make_plain_page("a", "twice"), "twice"),
        (5, "http://a.example/5", make_plain_page("a", "twice"), "twice"),
        (
            6,
            "https://a.example/5/?utm_source=x",
            make_plain_page("a", "twice", "new"),
            "twice\nnew",
        ),
        (
            7,
            "http://a.example/7",
            make_plain_page("a", *many_lines),
            "\n".join(many_lines),
        ),
        (8, "not a url", "plain", "plain"),
    ]
    pages = frame(SCHEMA, *(case[:3] for case in cases))
    actual = extract_main_text(
        pages.selectExpr("*", "1 host", "2 text", "3 keys")
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame(SCHEMA)).collect() == []
