"""Separate article content from page boilerplate using only the markup.

This handles what page differencing misses: comments, adverts and links that vary between pages, and
the entire template of a page that has no other page to be compared with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from operator import attrgetter

from tripyard.llm.html_lines import Line

# Lines above this link density count as navigation, except for article paragraphs and headings.
_MAX_LINK_DENSITY = 0.8


def remove_boilerplate(lines: list[Line], differenced: bool) -> list[Line]:
    """Return only the lines that belong to the article.

    If the page was ``differenced``, its title is not site-wide and is kept even inside a header.
    """
    titles = (
        line
        for line in lines
        if line.tag == "h1" and line.link_share <= _MAX_LINK_DENSITY
    )
    title = min(
        titles, key=lambda line: (not line.article, len(line.furniture)), default=None
    )
    wrappers = _find_article_wrappers(lines, title)
    content = [
        line
        for line in lines
        if wrappers.issuperset(line.furniture)
        or (line is title and (differenced or line.article))
        if line.link_share <= _MAX_LINK_DENSITY
        or (line.article and line.tag.startswith(("p", "h")))
    ]
    return _select_declared_article(content, title) or _select_title_container(
        content, title
    )


def key_with_most_text(
    lines: Iterable[Line], key: Callable[[Line], Hashable]
) -> Hashable:
    """Group lines by ``key`` and return the key with the greatest total text length."""
    text_lengths = Counter()
    for line in lines:
        text_lengths[key(line)] += len(line.text)
    return max(text_lengths, key=text_lengths.get)


def _find_article_wrappers(lines: list[Line], title: Line | None) -> set[int]:
    """Find elements flagged as boilerplate that actually wrap the article, e.g. a page-wide form."""
    anchor = title or max(lines, key=lambda line: len(line.text), default=None)
    if anchor is None or not anchor.furniture:
        return set()
    others = [line for line in lines if line is not anchor]
    return {
        element_id
        for element_id in anchor.furniture
        if (title and element_id < title.article)
        or 2
        * _total_text_length(line for line in others if element_id in line.furniture)
        > _total_text_length(others)
    }


def _select_declared_article(lines: list[Line], title: Line | None) -> list[Line]:
    """Select the title's article element and any separately marked-up body, excluding teasers."""
    article_lines = [line for line in lines if line.article]
    if not article_lines:
        return []
    selected_ids, body_lines = set(), article_lines
    if title in article_lines:
        selected_ids, lines_from_title = {title.article}, article_lines[
            article_lines.index(title) :
        ]
        body_lines = [
            line
            for line in lines_from_title
            if (line.article, line.tag) == (title.article, "p")
        ]
        body_lines = body_lines or lines_from_title[1:] or lines_from_title
    selected_ids.add(key_with_most_text(body_lines, attrgetter("article")))
    return [line for line in article_lines if line.article in selected_ids]


def _select_title_container(lines: list[Line], title: Line | None) -> list[Line]:
    """Select the lines in the title's nearest ancestor that contains over half of the other text,
    or over a third if that text spans multiple lines. Fall back to all lines.
    """
    others = [line for line in lines if line is not title]
    for ancestor in reversed(title.holders if len(others) < len(lines) else ()):
        descendants = [line for line in others if ancestor in line.holders]
        if (3 if len(descendants) > 1 else 2) * _total_text_length(
            descendants
        ) > _total_text_length(others):
            return [line for line in lines if ancestor in line.holders]
    return lines


def _total_text_length(lines: Iterable[Line]) -> int:
    return sum(len(line.text) for line in lines)
