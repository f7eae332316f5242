"""Parse the block structure of HTML pages into a flat table of nodes in document order.

A node is a page, a block element, or a text run: the visible text between two block boundaries.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Node flags and the tag names that set them.
TAG_FLAGS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset label",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table tr td th caption",
    "quote": "blockquote pre figure figcaption",
}
# Node flags and the common class, id and role keywords that set them.
ATTRIBUTE_FLAGS = {
    "named_content": "article body content entry main post prose story text",
    "named_menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination",
    "named_header": "banner brand head header logo masthead top topbar",
    "named_footer": "bottom colophon contentinfo copyright foot footer legal",
    "named_sidebar": "aside complementary rail side sidebar widget widgets",
    "named_notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "named_advert": "ad ads adv advert advertisement advertising adverts promo sponsor sponsored",
    "named_form": "form login newsletter search signup subscribe",
    "named_comment": "comment comments discussion replies reply respond responses thread",
    "named_extra": "byline meta more popular recommended related share social tags teaser",
}
NODE_FLAGS = [*TAG_FLAGS, *ATTRIBUTE_FLAGS]

# Element categories from the HTML standard: block, void, and not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Elements closed implicitly when their end tag is missing, by any block or by specific tags.
_TAGS_CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

_TAG_BITS, _ATTRIBUTE_BITS = (
    {
        word: 1 << NODE_FLAGS.index(flag)
        for flag, words in flags.items()
        for word in words.split()
    }
    for flags in (TAG_FLAGS, ATTRIBUTE_FLAGS)
)
# Matches a tag, comment or declaration, even if truncated by the end of the page. No match fails
# partway, so parsing takes linear time, which the standard library's parser does not guarantee.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*|'[^']*|\S*)["']?)?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
# Eight digits already exceed the Unicode range, and thousands would hit the ``int`` digit limit.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Nodes:
    """Columnar node table. A page is its own parent, and ``end`` is a subtree's exclusive end.

    ``marks`` is a bitmask over ``NODE_FLAGS``. ``annotated`` is true for text runs inside an
    element with the ``data-main`` attribute, which labels the main text of training pages, unless
    a nested element excludes them with ``data-main="no"``.
    """

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    annotated: list[bool] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse a page, tolerating malformed markup, and append its nodes."""
        _Parser(self).read(html.removeprefix("\N{BYTE ORDER MARK}"))

    def add(
        self,
        parent: int,
        flags: int,
        text: str = "",
        link_chars: int = 0,
        annotated: bool = False,
    ) -> int:
        """Append a node and return its index."""
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.marks.append(flags)
        self.text.append(text)
        self.link_chars.append(link_chars)
        self.annotated.append(annotated)
        return len(self.parent) - 1


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state inherited by its text."""

    tag: str
    block_tag: str
    block: int
    inline_marks: int = 0
    unseen: bool = False
    linked: bool = False
    annotated: bool = False


class _Parser:
    def __init__(self, nodes: Nodes):
        self._nodes = nodes
        self._open = [_OpenElement("", "", nodes.add(len(nodes.parent), 0))]
        self._n_open: dict[str, int] = {}
        self._run: list[str] = []
        self._run_marks = -1
        self._link_chars = 0
        self._annotated = False

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            is_end_tag, tag, attributes = markup.groups()
            pos, tag = markup.end(), tag and tag.lower()
            if is_end_tag:
                self._end_element(tag)
            elif tag and not (tag in _IGNORED_TAGS and attributes.endswith("/")):
                self._start_element(tag, attributes)
                if tag in _RAW_TEXT_END_PATTERNS:
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        while len(self._open) > 1:
            self._close_last()
        self._end_block()

    def _start_element(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_run()
        if tag in _BLOCK_TAGS and self._open[-1].tag not in _IGNORED_TAGS:
            to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                last := self._open[-1].block_tag
            ) in _TAGS_CLOSED_BY_BLOCKS or last in to_close:
                self._end_element(last)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        _, block_tag, block, inline_flags, hidden, in_link, annotated = self._open[-1]
        flags = _TAG_BITS.get(tag, 0)
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
            name, value = name.lower(), value.lstrip("\"'")
            if name in ("class", "id", "role", "itemprop"):
                flags |= _parse_attribute_flags(value)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                hidden = True
            elif name == "href":
                in_link = True
            elif name == "data-main":
                annotated = value != "no"
        if tag in _BLOCK_TAGS:
            block_tag = tag
            block = self._nodes.add(block, flags | inline_flags)
            flags = 0
        elif tag in _IGNORED_TAGS:
            block_tag, hidden = "", True
        else:
            flags |= inline_flags
        self._open.append(
            _OpenElement(tag, block_tag, block, flags, hidden, in_link, annotated)
        )
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _end_element(self, tag: str) -> None:
        if self._n_open.get(tag):
            while self._close_last() != tag:
                pass
        elif tag == "p" and not self._open[-1].unseen:
            self._end_run()

    def _add_text(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or not data:
            return
        data = unescape(
            _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", data) if "&#" in data else data
        )
        self._run.append(data)
        if not data.isspace():
            self._run_marks &= element.inline_marks
            self._link_chars += element.linked * len(data)
            self._annotated |= element.annotated

    def _close_last(self) -> str:
        tag = self._open[-1].tag
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._open[-1].unseen:
            self._end_run()
        self._nodes.end[self._open[-1].block] = len(self._nodes.end)

    def _end_run(self) -> None:
        """Flush the text run, which inherits the flags of inline elements that fully enclose it."""
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            block = self._open[-1].block
            link_chars = min(self._link_chars, len(text))
            self._nodes.add(block, self._run_marks, text, link_chars, self._annotated)
        self._run.clear()
        self._run_marks, self._link_chars, self._annotated = -1, 0, False


@lru_cache(maxsize=4096)
def _parse_attribute_flags(value: str) -> int:
    return sum(
        {
            _ATTRIBUTE_BITS.get(word.lower(), 0)
            for word in _NAME_WORD_PATTERN.findall(value)
        }
    )
