"""A lenient HTML tree builder that follows the main error recovery rules of the HTML standard.

It inserts omitted optional tags, ignores unmatched end tags, and moves misplaced content out of
tables (foster parenting). It runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape

MAX_DEPTH = 128


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories used by the standard's parsing and rendering rules.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
        figure footer form header hgroup hr li listing main nav p plaintext pre search section
        summary table xmp"""
    )
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")

# Scope boundaries: the search for an element to close stops at these, unless they are the target.
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("caption marquee object")
_PARAGRAPH_SCOPE = _DEFAULT_SCOPE | tag_set("button")
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - tag_set("address div p")
_BLOCK_CLOSING_TAGS = BLOCK_TAGS | tag_set(
    "a audio button canvas marquee math object svg video"
)

# Start tag -> (open elements it implicitly closes, scope to search for them).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _ITEM_SCOPE),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), _INLINE_SCOPE)),
    **dict.fromkeys(tag_set("optgroup option"), (tag_set("option"), _INLINE_SCOPE)),
    "a": (tag_set("a"), _INLINE_SCOPE),
}

_MARKUP_RE = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<name>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?+ )*+) (?P<complete>>?)
        | !--(?: -?> | .*?(?:--!?>|\Z) )
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERSIZED_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: its element tree, first title and style sheet sources."""

    root: Element = field(default_factory=lambda: Element("body"))
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse HTML the way a browser with scripting enabled would."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        closing, name, attributes, complete = markup.groups()
        if not complete:
            continue
        name = name.lower()
        if closing:
            builder.end(name)
        elif builder.start(name, attributes) and name in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
            builder.add_raw_text(html[position:end])
            position = end
    builder.add_text(_decode_entities(html[position:]))
    return builder.page


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE_RE.findall(source))
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


class _TreeBuilder:
    """Builds a page incrementally, using a stack of open elements."""

    def __init__(self) -> None:
        self.page = Page()
        self._stack = [self.page.root]
        self._n_open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if self._stack[-1].tag not in _TABLE_STRUCTURE_TAGS or text.strip():
            self._attach(text)

    def add_raw_text(self, text: str) -> None:
        element = self._stack[-1]
        element.children.append(
            _decode_entities(text) if element.tag in ("textarea", "title") else text
        )
        if (
            element.tag == "title"
            and self.page.title is None
            and not self._n_open["svg"]
        ):
            self.page.title = " ".join(element.children[0].split())
        if element.tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.page.style_sheets.append(text)

    def start(self, name: str, raw_attributes: str) -> bool:
        """Handle a start tag and return whether it opened an element."""
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        if name in ("html", "body"):
            self.page.root.attributes = attributes | self.page.root.attributes
        if name in ("html", "head", "body", "colgroup"):
            return False
        if name in _TABLE_PART_TAGS:
            if not self._n_open["table"]:
                return False
            self._make_room_in_table(name)
        elif name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in BLOCK_TAGS:
            self._close({"p"}, _PARAGRAPH_SCOPE)
            current_tag = self._stack[-1].tag
            if name in HEADING_TAGS and current_tag in HEADING_TAGS:
                self._pop()
            elif name == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
                self._close({"table"}, _TABLE_SCOPE)
        if name in _VOID_TAGS or (
            raw_attributes.endswith("/") and self._is_foreign(name)
        ):
            self._attach(Element(name, attributes))
            return False
        self._push(Element(name, attributes))
        return True

    def end(self, name: str) -> None:
        if name == "br" or (name == "p" and not self._close({"p"}, _PARAGRAPH_SCOPE)):
            self._attach(Element(name))
        elif name in HEADING_TAGS:
            self._close(HEADING_TAGS, _DEFAULT_SCOPE)
        elif name == "template":
            self._close({name}, frozenset())
        elif name in _TABLE_PART_TAGS or name == "table":
            self._close({name}, _TABLE_SCOPE)
        elif name != "p":
            self._close(
                {name}, _DEFAULT_SCOPE if name in _BLOCK_CLOSING_TAGS else _INLINE_SCOPE
            )

    def _is_foreign(self, name: str) -> bool:
        return any(name == root or self._n_open[root] for root in ("math", "svg"))

    def _make_room_in_table(self, name: str) -> None:
        """Close the open cell, row or row group as needed, and insert an implied row for a cell."""
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if name in CELL_TAGS
            else ROW_GROUP_TAGS if name == "tr" else frozenset()
        )
        while (
            self._stack[-1].tag not in parent_tags
            and self._stack[-1].tag not in _TABLE_SCOPE
        ):
            self._pop()
        if name in CELL_TAGS and self._stack[-1].tag != "tr":
            self._push(Element("tr"))

    def _attach(self, child: Element | str) -> None:
        """Append a child to the current element. Content invalid in a table is inserted before it."""
        parent = self._stack[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(child, str) or child.tag not in _TABLE_PART_TAGS
        ):
            foster_parent = next(
                e for e in reversed(self._stack) if e.tag not in _TABLE_STRUCTURE_TAGS
            )
            foster_parent.children.insert(-1, child)
        else:
            parent.children.append(child)

    def _push(self, element: Element) -> None:
        """Open an element. As in browsers, one that would exceed the depth limit becomes a sibling."""
        if len(self._stack) >= MAX_DEPTH:
            self._pop()
        self._attach(element)
        self._stack.append(element)
        self._n_open[element.tag] += 1

    def _pop(self) -> None:
        self._n_open[self._stack.pop().tag] -= 1

    def _close(self, names: Set[str], scope: Set[str]) -> bool:
        """Close the innermost open element in ``names`` and its descendants, if it is in scope."""
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self._stack[depth].tag
            if tag in names:
                while len(self._stack) > depth:
                    self._pop()
                return True
            if tag in scope:
                break
        return False
