"""Parse HTML into lines of visible text, one per block, annotated with markup metadata."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML element categories: raw text (not parsed), void (no content) and inline (no line break).
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label"
    " mark nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
# Block elements for prose, as opposed to layout containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
# Elements whose end tag may be omitted before a sibling.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements with no visible text, then the tags and class/id/role keywords that indicate boilerplate.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog"
    " discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply respond search share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Limit on the ancestors recorded per line. Text is still extracted at any depth.
_MAX_ANCESTOR_DEPTH = 32

# Each branch either fails immediately or matches fully, so malformed HTML parses in linear time.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*")


class Line(NamedTuple):
    """A line of visible text and its markup context.

    ``box`` identifies the container of the line's block, and ``article`` the innermost article
    element (0 if none). ``holders`` lists the block ancestors, outermost first, and ``furniture``
    those flagged as boilerplate. Elements are identified by their character offset in the page.
    """

    text: str
    tag: str
    box: int | str
    article: int
    furniture: tuple[int, ...]
    holders: tuple[int, ...]
    link_share: float


class _OpenElement(NamedTuple):
    name: str
    block: str
    box: int | str
    article: int
    furniture: tuple[int, ...]
    holders: tuple[int, ...]
    linked: bool
    unseen: bool


def parse_lines(page: str) -> list[Line]:
    """Return the lines in document order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _LineParser(), 0
    while match := _MARKUP.search(page, position):
        parser.text(page[position : match.start()])
        closing, name, attributes = match.groups("")
        name, position = name.lower(), match.end()
        if closing:
            parser.close(name)
        elif name in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        elif name:
            parser.open(name, attributes, position)
    parser.text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [_OpenElement("", "", 0, 0, (), (), False, False)]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].unseen:
            if "&#" in raw:
                raw = _OVERLONG_REFERENCE.sub(
                    lambda m: f"&#{m[1]}" if m[1] else m[0][:3], raw
                )
            self._parts.append(html.unescape(raw))
            if self._stack[-1].linked:
                self._linked += len(self._parts[-1].strip())

    def open(self, name: str, attributes: str, position: int) -> None:
        if name not in _INLINE_TAGS:
            self.end_line()
        if name in _VOID_TAGS or name == "svg" and attributes.endswith("/"):
            return
        if name not in _INLINE_TAGS and not self._depths["svg"]:
            self._pop_through("p")
            while self._stack[-1].block in _IMPLIED_END_TAGS.get(name, ()):
                self._pop_through(self._stack[-1].block)
        _, block, container, article, boilerplate, ancestors, in_link, in_hidden = (
            self._stack[-1]
        )
        class_key, is_article, is_boilerplate, is_link, is_hidden = _classify_tag(
            name, attributes
        )
        if name not in _INLINE_TAGS:
            block = name
            container = class_key or (container if name in _PROSE_TAGS else position)
            # An article body nested in an <article> belongs to it and does not start a new one.
            is_article_part = name != "article" and self._depths["article"]
            article = position if is_article and not is_article_part else article
            boilerplate = (
                (*boilerplate[-_MAX_ANCESTOR_DEPTH:], position)
                if is_boilerplate
                else boilerplate
            )
            ancestors = (
                (*ancestors, position)
                if len(ancestors) < _MAX_ANCESTOR_DEPTH
                else ancestors
            )
        in_link = in_link or is_link
        in_hidden = in_hidden or is_hidden
        self._stack.append(
            _OpenElement(
                name,
                block,
                container,
                article,
                boilerplate,
                ancestors,
                in_link,
                in_hidden,
            )
        )
        self._depths[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE_TAGS and not self._depths["svg"]:
            self.end_line()
        self._pop_through(name)

    def end_line(self) -> None:
        if self._parts and not self._depths["svg"]:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(
                    Line(text, *self._stack[-1][1:6], self._linked / len(text))
                )
            self._parts, self._linked = [], 0

    def _pop_through(self, name: str) -> None:
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            if self._stack[-1].name not in _INLINE_TAGS:
                self.end_line()
            self._depths[self._stack.pop().name] -= 1


def _classify_tag(name: str, attributes: str) -> tuple[str, bool, bool, bool, bool]:
    is_cacheable = len(attributes) <= 256
    return (_classify_tag_cached if is_cacheable else _classify_tag_cached.__wrapped__)(
        name, attributes
    )


@lru_cache(maxsize=4096)
def _classify_tag_cached(
    name: str, attributes: str
) -> tuple[str, bool, bool, bool, bool]:
    """Return a start tag's ``tag.class`` key and its article, boilerplate, link and hidden flags."""
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = _STATE_CLASS.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(identifiers))
    )
    roles = {name, values.get("role"), values.get("itemprop")}
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return (
        values.get("class") and f"{name}.{values['class']}" or "",
        not roles.isdisjoint(("article", "main", "articleBody")),
        name in _BOILERPLATE_TAGS or has_keyword and name not in ("html", "body"),
        name == "a" and "href" in values,
        name in _HIDDEN_TAGS or is_hidden,
    )
