"""Tokenize an HTML page into block elements and text blocks.

Each token is hashed together with its host and ancestor path, so the same tag or text under a different path is a
different token. Malformed markup is repaired roughly as a browser would.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

TEXT, OTHER, PROSE, HEADLINE, CONTAINER, ARTICLE = range(6)

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_KIND_BY_TAG = {
    **dict.fromkeys("p h2 h3 h4 h5 h6 blockquote pre".split(), PROSE),
    **dict.fromkeys("div main center form table tbody tr td".split(), CONTAINER),
    "h1": HEADLINE,
    "article": ARTICLE,
}
_BLOCK_TAGS = set(_KIND_BY_TAG) | set(
    """section header footer nav aside dialog menu ul ol li dl dt dd thead tfoot th caption figure figcaption details
    summary fieldset address br hr""".split()
)
_BOILERPLATE_TAGS = set(
    "nav aside header footer form menu dialog button select label svg canvas template object".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords that mark a class, id or role as boilerplate, and qualifiers that indicate a layout or topic name instead.
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo copyright
    sidebar aside complementary widget related share social ad ads advert adverts advertisement sponsor sponsored promo
    cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login comment comments reply
    replies""".split()
)
_QUALIFIER_WORDS = set("has with without no and tag category".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LETTERS_PATTERN = re.compile("[a-z]+")


@dataclass(slots=True)
class Token:
    """A token's occurrence count, the range of text blocks it spans, and its weight in non-link text characters."""

    token: int
    parent: int
    kind: int
    count: int = 0
    weight: int = 0
    start: int = 0
    stop: int = 0


@dataclass(slots=True)
class _Element:
    """An open element on the parser stack. Inline elements share the token of their enclosing block."""

    name: str
    token: Token
    block_depth: int = 0
    furniture: str = ""
    in_link: bool = False
    in_article: bool = False
    is_bare: bool = False
    bare_children: int = 0


class PageOutline:
    """A page's distinct ``tokens`` in first-seen order (root first) and its non-boilerplate text ``blocks``."""

    def __init__(self, html: str, host: int) -> None:
        root = Token(_role(host, ""), 0, CONTAINER, count=1)
        self.tokens = {root.token: root}
        self.blocks: list[tuple[int, str, bool]] = []
        self._open = [_Element("", root)]
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["name"] or "html").lower()
            if tag in ("html", "head", "body"):
                continue
            if match["end"]:
                self._end(tag)
            else:
                self._start(tag, match["attributes"])
        self._add_text(html[position:])
        self._close_to(0)
        for token in reversed(list(self.tokens.values())[1:]):
            self.tokens[token.parent].weight += token.weight

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block().name, ()):
                self._close_to(self._block().block_depth)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        parent, block = self._open[-1], self._block()
        attributes = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
        }
        is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
        element = _Element(
            tag,
            parent.token,
            parent.block_depth,
            _get_boilerplate_reason(tag, attributes, parent),
        )
        element.in_link, element.in_article = (
            parent.in_link or "href" in attributes,
            parent.in_article or is_article,
        )
        if tag in _BLOCK_TAGS:
            label = _label(attributes) if attributes else ""
            kind = ARTICLE if is_article else _KIND_BY_TAG.get(tag, OTHER)
            element.is_bare = kind >= CONTAINER and not label
            block.bare_children += element.is_bare
            element.token = self._count(
                f"<{tag} {block.bare_children if element.is_bare else label}", kind
            )
            element.block_depth = len(self._open)
        self._open.append(element)
        self._open_names[tag, 0 if tag in _BLOCK_TAGS else element.block_depth] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags only match within the current block."""
        if self._open_names[
            tag, 0 if tag in _BLOCK_TAGS else self._open[-1].block_depth
        ]:
            self._close_to(
                next(
                    i
                    for i in reversed(range(len(self._open)))
                    if self._open[i].name == tag
                )
            )
        elif tag in ("p", "br"):
            self._end_block()

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            is_block = element is self._block()
            if is_block:
                self._end_block()
                element.token.stop = len(self.blocks)
                if (
                    element.is_bare
                    and element.name == "div"
                    and element.token.stop - element.token.start < 2
                ):
                    element.token.kind = OTHER
            self._open_names[element.name, 0 if is_block else element.block_depth] -= 1
            self._open.pop()

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].furniture:
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open[-1].in_link else 0
            )

    def _end_block(self) -> None:
        """Flush the buffered text block. Outside an article, blocks that are mostly links are dropped as navigation."""
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text and (self._open[-1].in_article or 2 * self._link_chars <= len(text)):
            token = self._count(f">{text}", TEXT)
            token.weight += max(len(text) - self._link_chars, 1)
            self.blocks.append(
                (token.token, text, self.tokens[token.parent].kind == HEADLINE)
            )
        self._pieces, self._link_chars = [], 0

    def _count(self, label: str, kind: int) -> Token:
        parent_hash = self._open[-1].token.token
        token_hash = _role(parent_hash, label)
        if token_hash not in self.tokens:
            self.tokens[token_hash] = Token(
                token_hash, parent_hash, kind, start=len(self.blocks)
            )
        self.tokens[token_hash].count += 1
        return self.tokens[token_hash]


def _label(attributes: dict[str, str]) -> str:
    """Return an element's first class, falling back to its id, with page-specific serial numbers removed."""
    classes = attributes.get("class", "").split()
    return (
        re.sub(r"\d{3,}", "", classes[0])
        if classes
        else re.sub(r"\d+", "", attributes.get("id", ""))
    )


def _get_boilerplate_reason(
    tag: str, attributes: dict[str, str], parent: _Element
) -> str:
    """Return the reason an element is boilerplate, or an empty string if it is not.

    An element inherits its parent's reason unless it marks the main content.
    """
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return "hidden"
    if tag == "main" or attributes.get("role") == "main":
        return ""
    if parent.furniture:
        is_headline = tag == "h1" and parent.in_article and parent.furniture == "header"
        return (
            ""
            if is_headline or (tag == "article" and parent.furniture == "form")
            else parent.furniture
        )
    if tag in _BOILERPLATE_TAGS:
        return tag
    for identifier in " ".join(
        attributes.get(key, "") for key in ("role", "class", "id")
    ).split():
        words = _LETTERS_PATTERN.findall(identifier)
        if _QUALIFIER_WORDS.isdisjoint(words) and not _BOILERPLATE_KEYWORDS.isdisjoint(
            words
        ):
            return min(_BOILERPLATE_KEYWORDS.intersection(words))
    return ""


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references.

    Numeric references too long for Python to parse are outside the Unicode range anyway, so they are replaced.
    """
    try:
        return unescape(raw_text)
    except ValueError:
        return unescape(re.sub(r"&#\d{100,};?", "�", raw_text))


def _role(parent_hash: int, label: str) -> int:
    return xxh64_intdigest(label.encode(), parent_hash % 2**64) >> 1
