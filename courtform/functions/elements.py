"""The source text inside one element of a page.

Finding an element's end means counting nested tags, which no regular expression can do, so this runs as an Arrow UDF.
"""

import re
from collections.abc import Callable, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from courtform.functions.markup import (
    ATTRIBUTES,
    TAG_NAME_END,
    COMMENT_OR_RAW_TEXT,
    OTHER_TAG,
)

FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
# Elements that have neither content nor an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# How many pages exist as Python objects at a time. Those take many times the room of the page.
PAGES_PER_BATCH = 16

_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", FLAGS
)
_SELECTOR_STEP = re.compile(r"([\w-]*)(?:#([\w-]+))?(?:\.([\w-]+))?")


def inner_html(html: Column, selector: Column) -> Column:
    """The unchanged content of the first element that matches, or null.

    A selector is one or more steps of the form ``tag#id.class``, each inside the one before: '#content .filter'.
    """

    def cut(pages: pa.Array, selectors: pa.Array) -> pa.Array:
        return map_pages(element_content, pa.string(), pages, selectors)

    # Declared nondeterministic only so that a filter on the result does not scan each page a second time.
    return arrow_udf(cut, StringType()).asNondeterministic()(html, selector)


def map_pages(
    read: Callable[..., object], result_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    """``read`` of every row of ``columns``, converted from and to Arrow a few rows at a time."""
    results = [pa.array([], result_type)]
    for first in range(0, len(columns[0]), PAGES_PER_BATCH):
        values = (
            column.slice(first, PAGES_PER_BATCH).to_pylist() for column in columns
        )
        results.append(pa.array(list(map(read, *values)), result_type))
    return pa.concat_arrays(results)


def element_content(page: str | None, selector: str | None) -> str | None:
    """What ``inner_html`` gives for one page."""
    return (
        _find_inner_html(page, selector.split(), 0, len(page))
        if page and selector
        else None
    )


def parse_attributes(source: str) -> dict[str, str]:
    """A start tag's attributes by lower-case name; of a repeated name the first counts."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _find_inner_html(
    page: str, steps: Sequence[str], start: int, stop: int
) -> str | None:
    wanted_name, wanted_id, wanted_class = _SELECTOR_STEP.fullmatch(steps[0]).groups("")
    names = (
        re.escape(wanted_name) + TAG_NAME_END if wanted_name else r"[a-z][^\s/>]*+(?!>)"
    )
    for tag in re.compile(
        rf"<(?:{COMMENT_OR_RAW_TEXT}|({names})({ATTRIBUTES})>|{OTHER_TAG})", FLAGS
    ).finditer(page, start, stop):
        name, source = tag.groups()
        if not name or wanted_id not in source or wanted_class not in source:
            continue
        attributes = parse_attributes(source)
        if wanted_id in ("", attributes.get("id")) and wanted_class in (
            "",
            *attributes.get("class", "").split(),
        ):
            end = _find_closing_tag(page, name.lower(), tag.end())
            found = (
                _find_inner_html(page, steps[1:], tag.end(), end)
                if steps[1:]
                else page[tag.end() : end]
            )
            if found is not None:
                return found
    return None


def _find_closing_tag(page: str, name: str, start: int) -> int:
    if name in VOID_ELEMENTS:
        return start
    depth = 1
    namesakes = re.compile(
        rf"<(?:{COMMENT_OR_RAW_TEXT}|(/?){re.escape(name)}{TAG_NAME_END}{ATTRIBUTES}>|{OTHER_TAG})",
        FLAGS,
    )
    for tag in namesakes.finditer(page, start):
        if tag[1] is not None:
            depth += -1 if tag[1] else 1
            if depth == 0:
                return tag.start()
    return len(page)
