"""Lenient parsing of HTML, however malformed, into a tree of block elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Element categories, based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IGNORED_TAGS = frozenset("base body head html link meta".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that a start tag implicitly closes. Other block tags close only paragraphs and headings.
_PARAGRAPH_CLOSING_TAGS = frozenset({"p", *HEADING_TAGS})
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead", "tbody"},
}
_NON_BLOCK_TAGS = _INLINE_TAGS | _NON_CONTENT_TAGS | _IGNORED_TAGS | {""}
# Items and cells nested in these containers do not implicitly close outer ones.
_NESTING_TAGS = ("dl", "ol", "table", "ul")

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_NAMING_ATTRIBUTES = ("class", "role", "itemprop", "aria-label", "id")


@dataclass(slots=True)
class Node:
    """A block element, or a block of `text` if `tag` is empty.

    `names` holds the naming attribute values; a text block takes them from its leading inline
    element. The node's descendants follow it in the page's node list, up to `end` (exclusive).
    """

    tag: str
    parent: int
    end: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


class Page:
    """A parsed page: its `title` and its `nodes` in document order, starting with the root.

    Scripts, styles, comments, controls and hidden elements are skipped. Parsing takes linear time
    and uses no recursion.
    """

    def __init__(self, markup: str):
        self.title = ""
        self.nodes = [Node("body", 0, 0)]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._inline_names = ""
        self._link_depth = 0
        self._unread_tag = ""
        self._unread_tags = Counter()
        for text, closing_slash, tag, attributes in self._tokens(markup):
            if self._unread_tag:
                self._skip(closing_slash, tag, attributes)
                continue
            if text:
                self._add_text(text)
            if closing_slash:
                self._end_tag(tag)
            elif tag and tag not in _IGNORED_TAGS:
                self._start_tag(tag, attributes)
        self._end_block()
        while self._open:
            self._close()

    def _tokens(self, markup: str) -> Iterator[tuple[str, str, str, str]]:
        """Yield each tag with its preceding text, skipping the content of raw-text elements."""
        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            closing_slash, tag, attributes = match.groups("")
            text = markup[position : match.start()]
            tag = tag.lower()
            position = match.end()
            if tag in _RAW_TEXT_TAGS and not closing_slash:
                if not attributes.endswith("/"):
                    end_match = re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I).search(
                        markup, position
                    )
                    if tag == "title" and not self.title:
                        self.title = " ".join(
                            _unescape_html(markup[position : end_match.start()]).split()
                        )
                    position = end_match.end()
                tag = ""
            yield text, closing_slash, tag, attributes
        yield markup[position:], "", "", ""

    def _skip(self, closing_slash: str, tag: str, attributes: str) -> None:
        """Skip tags until the excluded element closes, explicitly or implicitly, or an ancestor does."""
        if not closing_slash and self._implies_unread_end(tag):
            self._unread_tag = ""
            self._start_tag(tag, attributes)
        elif not closing_slash:
            self._unread_tags[tag] += 1
        elif self._unread_tags[tag]:
            self._unread_tags[tag] -= 1
            if not self._unread_tags[self._unread_tag]:
                self._unread_tag = ""
        elif self._open_tags[tag]:
            self._unread_tag = ""
            self._end_tag(tag)

    def _implies_unread_end(self, tag: str) -> bool:
        closed_tags = _IMPLIED_END_TAGS.get(tag, _PARAGRAPH_CLOSING_TAGS)
        if tag in _NON_BLOCK_TAGS or self._unread_tag not in closed_tags:
            return False
        return not any(self._unread_tags[container] for container in _NESTING_TAGS)

    def _add_text(self, raw_text: str) -> None:
        if self._pieces or not raw_text.isspace():
            self._pieces.append(_unescape_html(raw_text))
            if self._link_depth:
                self._link_chars += len(self._pieces[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if is_hidden or tag in _NON_CONTENT_TAGS:
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._unread_tag, self._unread_tags = tag, Counter([tag])
        elif tag in _INLINE_TAGS:
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            elif tag == "br":
                self._add_text(" ")
            if names and not self._pieces:
                self._inline_names = names
        else:
            self._end_block()
            while self.nodes[self._open[-1]].tag in _IMPLIED_END_TAGS.get(
                tag, _PARAGRAPH_CLOSING_TAGS
            ):
                self._close()
            self.nodes.append(Node(tag, self._open[-1], len(self.nodes) + 1, names))
            if tag not in _VOID_TAGS:
                self._open.append(len(self.nodes) - 1)
                self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag] or tag == "p":
            self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            end = len(self.nodes) + 1
            self.nodes.append(
                Node("", self._open[-1], end, self._inline_names, text, link_chars)
            )
        self._pieces, self._link_chars, self._inline_names = [], 0, ""

    def _close(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return node.tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the space-separated naming attribute values and whether the element is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower())
    )
    return (
        " ".join(values[name] for name in _NAMING_ATTRIBUTES if name in values),
        is_hidden,
    )


def _unescape_html(raw_text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the
    Unicode range.
    """
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
