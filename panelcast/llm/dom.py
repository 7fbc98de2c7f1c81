"""Parse HTML into a tree of block elements, with runs of visible text as the leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
# Training label attribute: "1" if the element's text is main content, "0" otherwise.
ANNOTATION = "data-main-text"

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a tag name, class, id or role that hint at an element's purpose.
HINT_WORDS = {
    "article": "article",
    "content": "content entry main post prose story",
    "header": "header",
    "navigation": "breadcrumb breadcrumbs masthead menu nav navbar navigation pager pagination "
    "skip toolbar topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags trending widget",
    "advert": "ad ads advert advertisement advertising adverts banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses",
}
HINT_BITS = {hint: 1 << index for index, hint in enumerate(HINT_WORDS)}
BOILERPLATE_BITS = sum(HINT_BITS.values()) - sum(
    map(HINT_BITS.get, ("article", "content", "header"))
)

_WORD_TO_BIT = {
    word: HINT_BITS[hint] for hint in HINT_WORDS for word in HINT_WORDS[hint].split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Decimal character references too long to be valid; the longest exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


@dataclass(slots=True)
class Node:
    """A block element or a text run. Nodes are listed in document order, with the root at index 0.

    Attributes:
        hints: The :data:`HINT_BITS` of the element, or of inline elements enclosing the whole text.
        end: The index of the first node after this node's subtree.
        is_main: The label from the nearest annotation, if any.
    """

    parent: int
    tag: str
    hints: int = 0
    is_main: bool | None = None
    end: int = 0
    text: str = ""
    n_link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse any string, even malformed or deeply nested HTML, in one pass without recursion."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, holding the state that its text inherits.

    Attributes:
        is_sealed: Whether it is, or is inside, a control or embedded object, whose blocks are ignored.
        has_ended: Whether its end tag was seen while a block that started inside it is still open.
    """

    tag: str
    block: int
    inline_hints: int = 0
    is_unseen: bool = False
    is_link: bool = False
    is_main: bool | None = None
    is_sealed: bool = False
    has_ended: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, "html")]
        self._open = [_OpenElement("html", 0)]
        self._places_of_tag: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_non_content = self._open[-1].is_sealed or tag in _NON_CONTENT_TAGS
        is_block = tag in BLOCK_TAGS and not is_non_content
        if is_block:
            tags_to_close = ("p", *_CLOSED_BY.get(tag, ()))
            while (innermost := self.nodes[self._open[-1].block].tag) in tags_to_close:
                self.handle_endtag(innermost)
        parent = self._open[-1]
        if is_block or tag in ("br", "hr") and not parent.is_unseen:
            self._end_run()
        if tag in _VOID_TAGS or tag == "html":
            return

        hints = _WORD_TO_BIT.get(tag, 0)
        is_main = parent.is_main
        is_hidden = is_non_content or parent.is_unseen
        for name, value in attrs:
            if name in _HINT_ATTRIBUTES and value and tag != "body":
                for word in _NAME_PART.findall(value):
                    hints |= _WORD_TO_BIT.get(word.lower(), 0)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
            elif name == ANNOTATION:
                is_main = value == "1"
        block = parent.block
        hints = hints | parent.inline_hints
        if is_block:
            self.nodes.append(Node(block, tag, hints, is_main))
            block, hints = len(self.nodes) - 1, 0
        is_link = (
            parent.is_link or tag == "a" and any(name == "href" for name, _ in attrs)
        )
        self._places_of_tag[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, block, hints, is_hidden, is_link, is_main, is_non_content)
        )

    def handle_endtag(self, tag: str) -> None:
        positions = self._places_of_tag[tag]
        innermost = self._open[-1]
        if not positions:
            # Browsers treat an unmatched </p> as an empty paragraph and </br> as a line break.
            if tag in ("p", "br") and not innermost.is_unseen:
                self._end_run()
            return
        position = positions[-1]
        element = self._open[positions[-1]]
        if tag not in BLOCK_TAGS and element.block != innermost.block:
            self._open[positions.pop()] = element._replace(has_ended=True)
            return
        while len(self._open) > position or self._open[-1].has_ended:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._run.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![ ... >`` sections as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard an unterminated tag or comment: it is not text, and reparsing takes quadratic time.
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        super().close()
        self._end_run()
        while len(self._open) > 1:
            self._close_innermost()
        self.nodes[0].end = len(self.nodes)

    def _close_innermost(self) -> None:
        element = self._open.pop()
        if not element.has_ended:
            self._places_of_tag[element.tag].pop()
        if element.block != self._open[-1].block:
            self._end_run()
            self.nodes[element.block].end = len(self.nodes)

    def _end_run(self) -> None:
        if not self._run:
            return
        run, self._run = self._run, []
        if text := " ".join("".join([data for data, _ in run]).split()):
            hints, n_link_chars = -1, 0
            for data, element in run:
                if not data.isspace():
                    hints &= element.inline_hints
                    n_link_chars += len(data) * element.is_link
            content = len(self.nodes) + 1, text, min(n_link_chars, len(text))
            self.nodes.append(
                Node(element.block, TEXT, hints, element.is_main, *content)
            )
