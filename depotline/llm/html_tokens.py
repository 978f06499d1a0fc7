"""Tokenize an HTML page into a flat list of tags and text runs, each linked to its element.

Malformed markup is tolerated: unmatched end tags are ignored, and unclosed elements are closed
with their parent. Scripts, styles and comments produce no tokens; all other text does.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
      | \Z
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

# HTML tags, grouped by how they affect text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
_CLOSED_BY_SIBLING_TAGS = frozenset("dd dt li option td th tr".split())


@dataclass
class Element:
    """An HTML element. ``parent`` and ``block`` (the block containing its text) are element indices.

    ``prose`` counts the words of its direct text outside links, and ``linked`` those inside links.
    """

    name: str
    attributes: str
    parent: int
    block: int
    prose: int = 0
    linked: int = 0


class Token(NamedTuple):
    """A tag or a run of direct text of an ``element``. ``text`` is None at block boundaries."""

    element: int
    is_tag: bool
    size: int
    text: str | None


class Page:
    """A parsed page, with its ``tokens`` and ``elements`` (root first) in document order."""

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self.elements = [Element("body", "", 0, 0)]
        self._open = [0]
        self._open_names = Counter()
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._begin(match["name"].lower(), match["attributes"])
        self._add_text(html[position:])

    def _add_text(self, raw_text: str) -> None:
        text = unescape(raw_text)
        element = self.elements[self._open[-1]]
        word_count = len(text.split())
        if self._open_names["a"]:
            element.linked += word_count
        else:
            element.prose += word_count
        self.tokens.append(Token(self._open[-1], False, word_count, text))

    def _begin(self, tag_name: str, attributes: str) -> None:
        is_block = tag_name in BLOCK_TAGS and tag_name != "br"
        if is_block:
            self._end("p")
        if (
            tag_name in _CLOSED_BY_SIBLING_TAGS
            and self.elements[self._open[-1]].name == tag_name
        ):
            self._end(tag_name)
        index, parent = len(self.elements), self._open[-1]
        block = index if is_block else self.elements[parent].block
        self.elements.append(Element(tag_name, attributes, parent, block))
        self._add_tag(index, tag_name)
        if not (
            tag_name in VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            self._open.append(index)
            self._open_names[tag_name] += 1

    def _end(self, tag_name: str) -> None:
        closed_tag = None
        while self._open_names[tag_name] and closed_tag != tag_name:
            closed_tag = self.elements[self._open[-1]].name
            self._open_names[closed_tag] -= 1
            self._add_tag(self._open.pop(), closed_tag)

    def _add_tag(self, element_index: int, tag_name: str) -> None:
        self.tokens.append(
            Token(element_index, True, 1, None if tag_name in BLOCK_TAGS else "")
        )
