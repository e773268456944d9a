"""Parse a page's HTML tables into rectangular grids of cell text.

Omitted end tags and spanning cells require state that Spark expressions cannot track, so this runs as an Arrow UDF.
The parser has no box-score logic: cells are interpreted with native Spark expressions in ``operators.box_scores``.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from courtform.functions.elements import FLAGS, map_pages, parse_attributes
from courtform.functions.markup import ATTRIBUTES, COMMENT_OR_RAW_TEXT, PAGE_END
from courtform.functions.nesting import OpenElementStack

_COLUMN_TYPE = pa.struct(
    {
        "header": pa.string(),
        "cells": pa.list_(pa.string()),
        "first": pa.int64(),
        "width": pa.int64(),
    }
)
_TABLES_TYPE = pa.list_(
    pa.struct([("table_id", pa.string()), ("columns", pa.list_(_COLUMN_TYPE))])
)

# Fast path: most of a page consists of cells that need no cleaning. A run of such cells, or a whole row of them with
# its label, is matched as a single token, so the parse loop skips about 90% of the tags.
_IGNORED_ATTRIBUTES = r"""(?: (?!style|colspan|rowspan{})[a-z-]++="[^"<>]*+")*+ ?+>"""
_IDLE_IN_CELL = _IGNORED_ATTRIBUTES.format("")
_IDLE_IN_ROW = _IGNORED_ATTRIBUTES.format("|class")
_PLAIN_TD, _PLAIN_TH = (
    rf"(?-i:<{tag}(?:>|{_IDLE_IN_CELL})[\w.,:%+-]*+</{tag}>)++" for tag in ("td", "th")
)
_PLAIN_TEXT = re.compile(r">([^<]*+)</t.>")
_TOKEN = re.compile(
    rf"(?P<text>[^<]*+(?:<(?![a-z!?/])[^<]*+)*+)"
    rf"(?:<tr{_IDLE_IN_ROW}<th{_IDLE_IN_CELL}(?P<label>[^<]*+)</th>(?P<row>{_PLAIN_TD})</tr>"
    rf"|(?P<run>{_PLAIN_TD}|{_PLAIN_TH})"
    rf"|<(?:{COMMENT_OR_RAW_TEXT})"
    rf"|<(?P<is_end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>?"
    rf"|<[^>]*+>?|{PAGE_END})",
    FLAGS,
)

# Table elements from innermost to outermost. An element ends at the next tag of the same or a higher level.
_NESTING_LEVELS = {
    "td": 1,
    "th": 1,
    "tr": 2,
    "thead": 3,
    "tbody": 3,
    "tfoot": 3,
    "table": 4,
}


def html_tables(html: Column, skipped_row_classes: Collection[str] = ()) -> Column:
    """Return the first visible table for each id, as an array of ``table_id`` and ``columns`` structs.

    ``columns`` is run-length encoded, so wide spans add no cost: each entry represents ``width`` identical columns
    starting at index ``first``. It holds their ``header`` and ``cells`` (body rows, then footer rows; '' if blank).
    Tables without data rows are omitted.
    """
    skipped_classes = frozenset(skipped_row_classes)

    def parse_pages(pages: pa.Array) -> pa.Array:
        return map_pages(
            lambda page: _parse_tables(page or "", skipped_classes), _TABLES_TYPE, pages
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when the result is filtered.
    return arrow_udf(parse_pages, from_arrow_type(_TABLES_TYPE)).asNondeterministic()(
        html
    )


@dataclass(slots=True)
class _Row:
    texts: list[str]
    has_data: bool = False
    spans: dict[int, tuple[int, int]] = field(default_factory=dict)


class _PlacedCell(NamedTuple):
    """A cell's text and the column range it covers in one row."""

    start: int
    stop: int
    text: str


class _Table:
    def __init__(self) -> None:
        self.sections: dict[str, list[_Row]] = {"thead": [], "tbody": [], "tfoot": []}
        self.section = "tbody"
        self.row: _Row | None = None
        self.cell: list[str] | None = None
        self.elements = OpenElementStack()

    def row_for(self, tag: str) -> _Row:
        if self.row is None:
            self.row = _Row([])
            self.sections[self.section].append(self.row)
        if tag == "td":
            self.row.has_data = True
        return self.row

    def add_row(self, label: str, cells_html: str) -> None:
        self.close(_NESTING_LEVELS["tr"])
        self.sections[self.section].append(
            _Row([_clean_text(label), *_extract_cell_texts(cells_html)], has_data=True)
        )

    def add_cells(self, cells_html: str) -> None:
        self.close(_NESTING_LEVELS["td"])
        self.row_for(cells_html[1:3]).texts += _extract_cell_texts(cells_html)

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in self.sections:
            self.section = tag
            return
        row = self.row_for(tag)
        if tag != "tr":
            self.cell = []
            if "colspan" in attributes or "rowspan" in attributes:
                row.spans[len(row.texts)] = _parse_span(
                    attributes, "colspan"
                ), _parse_span(attributes, "rowspan")

    def close(self, level: int) -> None:
        if self.cell is not None:
            self.row.texts.append(_clean_text("".join(self.cell)))
            self.cell = None
            self.elements.cut_to(0)
        if level >= _NESTING_LEVELS["tr"]:
            self.row = None
        if level >= _NESTING_LEVELS["tbody"]:
            self.section = "tbody"

    def columns(self) -> list[tuple[str, tuple[str, ...], int, int]]:
        self.close(_NESTING_LEVELS["table"])
        layouts = [_resolve_spans(rows) for rows in self.sections.values()]
        max_cells = max(
            (len(row.texts) for rows in self.sections.values() for row in rows),
            default=0,
        )
        cells = (cell for layout in layouts for row in layout.values() for cell in row)
        boundaries = sorted(
            {
                *range(max_cells + 1),
                *(boundary for cell in cells for boundary in cell[:2]),
            }
        )
        head, body, foot = (
            _build_section_grid(*section, boundaries)
            for section in zip(self.sections.values(), layouts)
        )
        if not head:
            first_data_row = next(
                (i for i, row in enumerate(self.sections["tbody"]) if row.has_data),
                len(body),
            )
            head = body[:first_data_row]
            body = body[first_data_row:]
        headers = head[-1] if head else [""] * len(boundaries)
        column_runs = zip(headers, zip(*body, *foot), pairwise(boundaries))
        return [
            (header, texts, start, stop - start)
            for header, texts, (start, stop) in column_runs
        ]


def _parse_tables(page: str, skipped_classes: frozenset[str]) -> list[tuple[str, list]]:
    tables_by_id: dict[str, _Table] = {}
    table_stack: list[_Table] = []
    outer_elements, pos = OpenElementStack(), 0
    while pos < len(page):
        token = _TOKEN.match(page, pos)
        text, label, row_html, cells_html, is_end, tag, raw_attributes = token.groups(
            ""
        )
        pos, tag = token.end(), tag.lower()
        if text:
            _append_cell_text(table_stack, text)
        if table_stack and (row_html or cells_html):
            if row_html:
                table_stack[-1].add_row(label, row_html)
            else:
                table_stack[-1].add_cells(cells_html)
            if len(table_stack) > 1:
                _append_cell_text(
                    table_stack,
                    label + "".join(_extract_cell_texts(row_html or cells_html)),
                )
        elif table_stack and tag == "table":
            if is_end or table_stack[-1].cell is None:
                table_stack.pop()
        elif table_stack and tag in _NESTING_LEVELS:
            table_stack[-1].close(_NESTING_LEVELS[tag])
        if not tag:
            continue
        elements = table_stack[-1].elements if table_stack else outer_elements
        if is_end:
            elements.close(tag)
            continue
        elements.make_way_for(tag)
        attributes = parse_attributes(raw_attributes) if raw_attributes else {}
        should_skip = attributes and _should_skip_element(
            tag, attributes, skipped_classes
        )
        if tag not in _NESTING_LEVELS:
            depth = len(elements)
            elements.open(tag)
            if should_skip:
                pos = _skip_element(
                    page, pos, elements, depth, in_table=bool(table_stack)
                )
        elif should_skip:
            pos = _skip_table_part(page, pos, tag)
        elif tag == "table":
            table_stack.append(_Table())
            tables_by_id.setdefault(attributes.get("id", ""), table_stack[-1])
        elif table_stack:
            table_stack[-1].open(tag, attributes)
    return [
        (table_id, columns)
        for table_id, table in tables_by_id.items()
        if table_id and (columns := table.columns())
    ]


def _append_cell_text(table_stack: list[_Table], text: str) -> None:
    """Append text to every open cell, including those of enclosing tables."""
    for table in table_stack:
        if table.cell is not None:
            table.cell.append(text)


def _should_skip_element(
    tag: str, attributes: dict[str, str], skipped_classes: frozenset[str]
) -> bool:
    if tag == "tr" and not skipped_classes.isdisjoint(
        attributes.get("class", "").split()
    ):
        return True
    return "display:none" in "".join(attributes.get("style", "").lower().split())


def _iter_top_level_tags(page: str, start: int) -> Iterator[tuple[str, re.Match]]:
    """Yield ``(tag, token)`` pairs from offset ``start``. For a nested table, only its start tag is yielded."""
    table_depth = 0
    for token in _TOKEN.finditer(page, start):
        tag = (
            "tr"
            if token["row"]
            else "td" if token["run"] else (token["tag"] or "").lower()
        )
        if tag and not table_depth:
            yield tag, token
        if tag == "table":
            table_depth = (
                max(table_depth - 1, 0) if token["is_end"] else table_depth + 1
            )


def _skip_element(
    page: str, start: int, elements: OpenElementStack, depth: int, in_table: bool
) -> int:
    """Skip the element just opened at ``depth`` and return the offset at which parsing resumes.

    The element ends at its own end tag, an open ancestor's end tag, a start tag that implicitly closes either, or the
    end of the enclosing cell.
    """
    if len(elements) == depth:
        return start
    for tag, token in _iter_top_level_tags(page, start):
        if in_table and tag in _NESTING_LEVELS and (token["is_end"] or tag != "table"):
            elements.cut_to(depth)
        elif token["is_end"]:
            elements.close(tag)
            if len(elements) <= depth:
                return token.end()
        else:
            elements.make_way_for(tag)
        if len(elements) <= depth:
            return token.end("text")
        if not token["is_end"] and tag not in _NESTING_LEVELS:
            elements.open(tag)
    return len(page)


def _skip_table_part(page: str, start: int, name: str) -> int:
    """Skip a cell, row, section or table whose content begins at ``start`` and return the offset to resume at."""
    for tag, token in _iter_top_level_tags(page, start):
        if token["is_end"] and tag == name:
            return token.end()
        if _NESTING_LEVELS.get(tag, 0) >= _NESTING_LEVELS[name] and (
            token["is_end"] or tag != "table"
        ):
            return token.end("text")
    return len(page)


def _clean_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _extract_cell_texts(cells_html: str) -> list[str]:
    if " " in cells_html:
        return _PLAIN_TEXT.findall(cells_html)
    tag = cells_html[1:3]
    return cells_html[4:-5].split(f"</{tag}><{tag}>")


def _parse_span(attributes: dict[str, str], name: str) -> int:
    """Parse the attribute's leading integer, defaulting to 1. Like all counts on a page, it must have 1-9 digits."""
    match = re.match(r"\s*0*([1-9][0-9]{0,8})(?![0-9])", attributes.get(name, ""))
    return int(match[1]) if match else 1


def _resolve_spans(rows: list[_Row]) -> dict[int, list[_PlacedCell]]:
    """Map the index of each row that contains or is covered by a spanning cell to its cells, in document order."""
    layout: dict[int, list[_PlacedCell]] = {}
    for row_index, row in enumerate(rows):
        if row.spans or row_index in layout:
            rowspan_cells = sorted(layout.setdefault(row_index, []), reverse=True)
            column = 0
            for cell_index, text in enumerate(row.texts):
                while rowspan_cells and rowspan_cells[-1].start <= column:
                    column = max(column, rowspan_cells.pop().stop)
                colspan, rowspan = row.spans.get(cell_index, (1, 1))
                for spanned_row in range(
                    row_index, min(row_index + rowspan, len(rows))
                ):
                    layout.setdefault(spanned_row, []).append(
                        _PlacedCell(column, column + colspan, text)
                    )
                column += colspan
    return layout


def _build_section_grid(
    rows: list[_Row], layout: dict[int, list[_PlacedCell]], boundaries: list[int]
) -> list[list[str]]:
    """Build a section's grid, with one value per row for each interval between consecutive column ``boundaries``."""
    width = len(boundaries) - 1
    index_of = {boundary: index for index, boundary in enumerate(boundaries)}
    grid = [row.texts + [""] * (width - len(row.texts)) for row in rows]
    for row_index, cells in layout.items():
        grid[row_index] = [""] * width
        for start, stop, text in cells:
            grid[row_index][index_of[start] : index_of[stop]] = [text] * (
                index_of[stop] - index_of[start]
            )
    return grid
