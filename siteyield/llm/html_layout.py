"""Render a page's visible content as plain text, in the style of a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

from siteyield.llm.html_style import StyleResolver
from siteyield.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
    tag_set,
)

COLUMN_GAP = 2
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1_000
MAX_SPAN = 100

_HIDDEN_TAGS = tag_set(
    """audio canvas datalist iframe noembed noframes noscript object rp script style svg template
    title video"""
)
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAKING_TAGS = (
    BLOCK_TAGS
    | CELL_TAGS
    | ROW_GROUP_TAGS
    | tag_set("caption legend optgroup option tr")
)
_INDENTS = {"blockquote": "  ", "dd": "  "}

# Lookup tables for list markers: ``type`` attribute to list style, and Roman numeral to value.
_LIST_TYPES = {
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_WHITESPACE_RE = re.compile(r"[ \t\n\f\r]+")


def render(page: Page) -> str:
    """Return the visible text, with blank lines around paragraphs and other blocks on new lines."""
    buffer = _TextBuffer()
    _Layout(page).add(page.root, buffer, _InheritedStyle())
    return "\n".join(buffer.finish())


@dataclass(frozen=True)
class _InheritedStyle:
    """Style properties that an element's children inherit."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    list_style: str = "disc"


@dataclass(frozen=True)
class _Cell:
    column: int
    n_columns: int
    lines: list[str]
    align: str | None


class _TextBuffer:
    """Accumulates completed lines, the current line's fragments and pending line breaks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._due = 0

    def add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _WHITESPACE_RE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def end_line(self) -> None:
        line = "".join(self._pieces).replace("\xa0", " ").replace("\xad", "")
        self._pieces = []
        self.add_lines([line.rstrip()])

    def separate(self, line_breaks: int) -> None:
        """Add a block margin. Adjacent margins collapse to the larger of the two."""
        if line_breaks and self._pieces:
            self.end_line()
        self._due = max(self._due, line_breaks)

    def add_lines(self, lines: Iterable[str]) -> None:
        for line in lines:
            if self._due > 1 and line and self._lines and self._lines[-1]:
                self._lines.append("")
            if line or self._lines:
                self._lines.append(line)
            self._due = 0

    def finish(self) -> list[str]:
        self.separate(1)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Layout:
    def __init__(self, page: Page):
        self._styles = StyleResolver(page)

    def add(
        self,
        element: Element,
        buffer: _TextBuffer,
        parent_style: _InheritedStyle,
        ordinal: int = 1,
    ) -> bool:
        """Render an element into the buffer and return whether it participates in the layout."""
        css = self._styles.of(element)
        if (style := _resolve_style(element, css, parent_style)) is None:
            return False
        tag, display = element.tag, css.get("display", "")
        line_breaks = _count_line_breaks(tag, display, parent_style)
        buffer.separate(line_breaks)
        if tag == "br":
            buffer.end_line()
        elif tag == "table":
            buffer.add_lines(self._table(element, style))
        elif line_breaks and (tag == "li" or tag in _INDENTS):
            prefix = _INDENTS.get(tag) or _format_list_marker(ordinal, style.list_style)
            buffer.add_lines(_indent_lines(self._lines(element, style), prefix))
        else:
            self._add_content(element, buffer, style)
        buffer.separate(line_breaks)
        return True

    def _add_content(
        self, element: Element, buffer: _TextBuffer, style: _InheritedStyle
    ) -> None:
        ordinal, step = (
            self._numbering(element, style) if element.tag == "ol" else (1, 1)
        )
        for child in _visible_children(element):
            if isinstance(child, str):
                buffer.add_text(child if style.visible else " ", style.preformatted)
            elif child.tag == "li":
                ordinal = _parse_int_attribute(child, "value", ordinal)
                ordinal += step * self.add(child, buffer, style, ordinal)
            else:
                self.add(child, buffer, style)

    def _numbering(
        self, ordered_list: Element, style: _InheritedStyle
    ) -> tuple[int, int]:
        """Return the start value and step for an ordered list's numbering."""
        if "reversed" not in ordered_list.attributes:
            return _parse_int_attribute(ordered_list, "start", 1), 1
        n_items = sum(
            child.tag == "li" for child, *_ in self._parts(ordered_list, style)
        )
        return _parse_int_attribute(ordered_list, "start", n_items), -1

    def _lines(self, element: Element, style: _InheritedStyle) -> list[str]:
        buffer = _TextBuffer()
        self._add_content(element, buffer, style)
        return buffer.finish()

    def _parts(
        self, parent: Element, parent_style: _InheritedStyle
    ) -> Iterator[tuple[Element, _InheritedStyle, dict]]:
        for element in (
            child for child in parent.children if isinstance(child, Element)
        ):
            css = self._styles.of(element)
            if (style := _resolve_style(element, css, parent_style)) is not None:
                yield element, style, css

    def _table(self, table: Element, table_style: _InheritedStyle) -> list[str]:
        captions = []
        rows = {"thead": [], "tbody": [], "tfoot": []}
        for child, style, _ in self._parts(table, table_style):
            if child.tag == "tr":
                rows["tbody"].append((child, style))
            elif child.tag in ROW_GROUP_TAGS:
                rows[child.tag] += [
                    (row, row_style) for row, row_style, _ in self._parts(child, style)
                ]
            else:
                captions += self._lines(child, style)
        grid = [row for group in rows.values() for row in self._grid(group)]
        return captions + _format_table(grid)

    def _grid(
        self, rows: list[tuple[Element, _InheritedStyle]]
    ) -> Iterator[list[_Cell]]:
        """Yield each row's cells, placing each in the next column not occupied by a rowspan."""
        occupied_until: dict[int, int] = {}
        for row_idx, (row, row_style) in enumerate(rows):
            cells, column = [], 0
            children = (
                self._parts(row, row_style)
                if row.tag == "tr"
                else [(row, row_style, {})]
            )
            for cell, style, css in children:
                while (
                    column < MAX_TABLE_WIDTH and occupied_until.get(column, 0) > row_idx
                ):
                    column += 1
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_SPAN
                )
                if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                    occupied_until |= dict.fromkeys(
                        range(column, column + colspan), row_idx + rowspan
                    )
                align = css.get("text-align", cell.attributes.get("align"))
                cells.append(_Cell(column, colspan, self._lines(cell, style), align))
                column += colspan
            yield cells


def _resolve_style(
    element: Element, css: dict[str, str], parent_style: _InheritedStyle
) -> _InheritedStyle | None:
    """Return the style for an element's content, or None if the element is not rendered."""
    tag = element.tag
    attributes = element.attributes
    style = parent_style
    hidden_by_default = "hidden" in attributes or (
        tag == "dialog" and "open" not in attributes
    )
    if (
        tag in _HIDDEN_TAGS
        or css.get("display", "none" if hidden_by_default else "") == "none"
    ):
        return None
    if css.get("visibility") in ("visible", "hidden", "collapse"):
        style = replace(style, visible=css["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in css:
        style = replace(
            style, preformatted=css.get("white-space", "pre").startswith("pre")
        )
    if tag in LIST_TAGS:
        default_list_style = (
            _LIST_TYPES.get(attributes.get("type"), "decimal")
            if tag == "ol"
            else "disc"
        )
        style = replace(style, in_list=True, list_style=default_list_style)
    if "list-style-type" in css:
        style = replace(style, list_style=css["list-style-type"])
    return style


def _format_list_marker(ordinal: int, list_style: str) -> str:
    """Return a list item's marker, falling back to decimal outside the list style's range."""
    case, _, system = list_style.partition("-")
    if case not in ("decimal", "lower", "upper"):
        return "" if list_style == "none" else "* "
    marker = ""
    if system == "roman" and 0 < ordinal < 4_000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, ordinal = divmod(ordinal, value)
            marker += numeral * count
    while system in ("alpha", "latin") and ordinal > 0:
        ordinal, letter = divmod(ordinal - 1, 26)
        marker = chr(ord("a") + letter) + marker
    return f"{(marker.upper() if case == 'upper' else marker) or ordinal}. "


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child for child in children if getattr(child, "tag", None) == "summary"
        ][:1]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _count_line_breaks(tag: str, display: str, parent_style: _InheritedStyle) -> int:
    """Return the line breaks around an element: 2 for paragraphs, 1 for blocks, 0 for inline."""
    if display.startswith("inline") and tag != "table":
        return 0
    if tag in _PARAGRAPH_TAGS and not (tag in LIST_TAGS and parent_style.in_list):
        return 2
    return int(
        tag in _LINE_BREAKING_TAGS
        or display in ("block", "flex", "grid", "list-item", "table")
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _indent_lines(lines: list[str], prefix: str) -> list[str]:
    hanging_indent = " " * len(prefix)
    return [
        ((hanging_indent if i else prefix) + line).rstrip()
        for i, line in enumerate(lines)
    ]


def _display_width(text: str) -> int:
    """Return the width in columns, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _format_table(rows: list[list[_Cell]]) -> list[str]:
    """Format a table as aligned lines. Padding is capped, so wide text overflows to the right."""
    non_empty_cells = [cell for row in rows for cell in row if cell.lines]
    widths = [0] * max(
        (cell.column + cell.n_columns for cell in non_empty_cells), default=0
    )
    for cell in sorted(non_empty_cells, key=lambda cell: cell.n_columns):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        end = cell.column + cell.n_columns
        widths[end - 1] += max(required_width - sum(widths[cell.column : end]), 0)
    offsets = [min(offset, MAX_TABLE_WIDTH) for offset in accumulate(widths, initial=0)]

    lines = []
    for row in rows:
        fragments, line_widths = defaultdict(list), defaultdict(int)
        for cell in row:
            for line_idx, text in enumerate(cell.lines):
                left = offsets[cell.column]
                right = offsets[cell.column + cell.n_columns]
                slack = max(right - left - COLUMN_GAP - _display_width(text), 0)
                start = left + {"right": slack, "center": slack // 2}.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_idx],
                    COLUMN_GAP if fragments[line_idx] else 0,
                )
                fragments[line_idx].append(" " * padding + text)
                line_widths[line_idx] += padding + _display_width(text)
        lines += [
            "".join(fragments[line_idx]).rstrip() for line_idx in range(len(fragments))
        ]
    return lines
