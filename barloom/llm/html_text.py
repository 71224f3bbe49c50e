"""Extract all visible text from web pages, laid out as a text browser would show it.

Block elements start a new line and paragraphs are separated by a blank line. List items get a dash or their number,
nested content is indented, and table cells are padded into columns, left-aligned unless the page specifies otherwise.
No visible text is dropped, including navigation and button labels.

A null or empty page yields an empty string. Malformed, deeply nested or very long markup is rendered in full.
Pages are rendered independently and without a shuffle, so duplicate rows get the same text and an empty input yields
an empty output.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import text_or_empty
from barloom.llm.html_tree import (
    CELL_TAGS,
    LIST_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_visible_tree,
)

# Longer cells overflow their column, so that one paragraph in a layout table does not pad every other row.
MAX_COLUMN_WIDTH = 60
COLUMN_GAP = 2
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")

# Roman numerals, including the subtractive pairs.
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
# The fraction of a cell's padding that goes to the left of its text, by alignment.
_LEFT_PADDING_RATIO = {"center": 0.5, "right": 1.0, "end": 1.0}


@dataclass
class _ListCounter:
    """Numbering state of an ordered list: its ``type`` attribute, the next item's number, and the increment."""

    kind: str
    number: int
    step: int

    @classmethod
    def of(cls, ordered_list: Element) -> _ListCounter:
        kind = ordered_list.attributes.get("type", "1")
        if "reversed" not in ordered_list.attributes:
            return cls(kind, _parse_int_attribute(ordered_list, "start", 1), 1)
        num_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in ordered_list.children
        )
        return cls(kind, _parse_int_attribute(ordered_list, "start", num_items), -1)

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        formatter = (
            {"a": _to_alphabetic, "i": _to_roman}.get(self.kind.lower(), str)
            if 0 < number < 4000
            else str
        )
        return f"{formatter(number).upper() if self.kind.isupper() else formatter(number)}. "


def _to_alphabetic(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_to_alphabetic(quotient) if quotient else "") + chr(ord("a") + remainder)


def _to_roman(number: int) -> str:
    result = ""
    for numeral, value in _ROMAN.items():
        count, number = divmod(number, value)
        result += numeral * count
    return result


class _Cell(NamedTuple):
    """A table cell spanning columns ``first`` to ``end`` (exclusive), with its lines and their display widths."""

    first: int
    end: int
    lines: list[tuple[str, int]]
    leading_share: float


class _TextBuffer:
    """Buffers completed lines and the current line's inline text, and tracks whether a blank line is pending."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._inline.append(line)
                self.break_line(keep_empty=True)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            text = (
                text.lstrip(" ")
                if not self._inline or self._inline[-1].endswith(" ")
                else text
            )
        if text:
            self._inline.append(text)

    def break_line(self, margin: bool = False, keep_empty: bool = False) -> None:
        line, self._inline = "".join(self._inline).replace("\xa0", " ").rstrip(), []
        if line or (keep_empty and self.lines and not self._margin):
            self.add([line])
        self._margin |= margin

    def add(self, lines: list[str]) -> None:
        if lines:
            if self._margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self._margin = False


def _render_lines(
    element: Element, counter: _ListCounter | None = None, in_item: bool = False
) -> list[str]:
    """Render an element's content into a new buffer and return its lines."""
    buffer = _TextBuffer()
    _render_children(element, buffer, counter, in_item)
    buffer.break_line()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _render_children(
    parent: Element, buffer: _TextBuffer, counter: _ListCounter | None, in_item: bool
) -> None:
    """Render an element's children into ``buffer``. ``counter`` numbers the nearest enclosing list, if it is ordered."""
    for child in parent.children:
        if isinstance(child, str):
            buffer.write(child, parent.preformatted)
        elif child.tag == "br":
            buffer.break_line(keep_empty=True)
        elif child.display == "inline":
            _render_children(child, buffer, counter, in_item)
        else:
            margin = child.tag in SPACED_BLOCK_TAGS and not (
                in_item and child.tag in LIST_TAGS
            )
            buffer.break_line(margin)
            if child.tag == "table":
                buffer.add(_table(child))
            elif child.tag == "li":
                buffer.add(
                    _indent_lines(
                        _render_lines(child, in_item=True),
                        counter.marker(child) if counter else "- ",
                    )
                )
            elif child.tag in ("blockquote", "dd"):
                buffer.add(_indent_lines(_render_lines(child, counter), "  "))
            elif child.tag in LIST_TAGS:
                _render_children(
                    child,
                    buffer,
                    _ListCounter.of(child) if child.tag == "ol" else None,
                    in_item,
                )
            else:
                _render_children(child, buffer, counter, in_item)
            buffer.break_line(margin)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        ((" " * len(marker) if index else marker) + line).rstrip()
        for index, line in enumerate(lines)
    ]


def _width(text: str) -> int:
    """Return the terminal display width, counting wide characters as two columns and combining ones as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


def _iter_table_parts(
    parent: Element, tags: frozenset[str], extra_content: Element
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, descending into wrappers. Append anything else to ``extra_content``."""
    for child in parent.children:
        if isinstance(child, str) or child.tag == "table":
            extra_content.children.append(child)
        elif child.tag in tags:
            yield child
        else:
            extra_content.children.append(
                wrapper := Element(**vars(child) | {"children": []})
            )
            yield from _iter_table_parts(child, tags, wrapper)


def _table(table: Element) -> list[str]:
    """Render a table: the caption and any misplaced content first, then the rows with their cells aligned."""
    extra_content = Element("div")
    rows = list(_build_table_grid(table, extra_content))
    offsets = _compute_column_offsets([cell for cells in rows for cell in cells])
    result = _render_lines(extra_content)
    for cells in rows:
        for line_index in range(max((len(cell.lines) for cell in cells), default=0)):
            cells = [cell for cell in cells if line_index < len(cell.lines)]
            parts, line_width = [], 0
            for first, end, lines, left_padding_ratio in cells:
                text, width = lines[line_index]
                padding = max(offsets[end] - offsets[first] - COLUMN_GAP - width, 0)
                gap = max(
                    offsets[first] + int(padding * left_padding_ratio) - line_width,
                    COLUMN_GAP if line_width else 0,
                )
                parts.append(" " * gap + text)
                line_width += gap + width
            result.append("".join(parts).rstrip())
    return result


def _build_table_grid(table: Element, extra_content: Element) -> Iterator[list[_Cell]]:
    """Yield the cells of each row, skipping columns occupied by a ``rowspan`` from an earlier row."""
    # Maps a cell's first column to its end column and end row, both exclusive.
    occupied: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(
        _iter_table_parts(table, frozenset({"tr"}), extra_content)
    ):
        column, cells = 0, []
        for cell in _iter_table_parts(row, CELL_TAGS, extra_content):
            while column in occupied and occupied[column][1] > row_index:
                column = occupied[column][0]
            end = column + max(_parse_int_attribute(cell, "colspan", 1), 1)
            occupied[column] = end, row_index + _parse_int_attribute(cell, "rowspan", 1)
            lines = [(line, _width(line)) for line in _render_lines(cell)]
            cells.append(
                _Cell(column, end, lines, _LEFT_PADDING_RATIO.get(cell.align, 0.0))
            )
            column = end
        yield cells


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return the horizontal offset of each column where a cell starts or ends. Other columns are skipped entirely."""
    required_widths = defaultdict(set)
    for first, end, lines, _ in cells:
        required_widths[end].update(
            (first, min(width, MAX_COLUMN_WIDTH) + COLUMN_GAP) for _, width in lines
        )
    offsets, offset = {}, 0
    for column in sorted({*required_widths, *(cell.first for cell in cells)}):
        offsets[column] = offset = max(
            [
                offset,
                *(offsets[first] + width for first, width in required_widths[column]),
            ]
        )
    return offsets


def render(html: str) -> str:
    return "\n".join(_render_lines(parse_visible_tree(html)))


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the plain-text rendering of the ``html`` column."""

    @F.arrow_udf("string")
    def render_udf(sources: pa.Array) -> pa.Array:
        return pa.array((render(source.as_py()) for source in sources), pa.string())

    return pages_df.withColumn("text", render_udf(text_or_empty("html")))
