"""Extract links and titles from HTML pages using native Spark expressions.

The regexes behave the same in Java and Python, and use possessive quantifiers to prevent backtracking on any input.
"""

import json
from html import unescape as unescape_text
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

TAG_NAME_END = r"(?=[\s/>])"
PAGE_END = r"(?!.)"
# Matches everything between a tag's name and its closing '>'. A quoted value may itself contain a '>'.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, script or style after its opening '<'. Their content is not parsed as markup.
COMMENT_OR_RAW_TEXT = (
    rf"!--.*?(?:-->|{PAGE_END})"
    rf"|script{TAG_NAME_END}.*?(?:</script{TAG_NAME_END}[^>]*+>|{PAGE_END})"
    rf"|style{TAG_NAME_END}.*?(?:</style{TAG_NAME_END}[^>]*+>|{PAGE_END})"
)
# Matched and ignored, so that markup inside a quoted attribute value is not mistaken for a tag.
OTHER_TAG = rf"[a-z][^\s>]*+\s{ATTRIBUTES}"

_ANCHOR = rf"(?is)<(?:{COMMENT_OR_RAW_TEXT}|(a{TAG_NAME_END}{ATTRIBUTES}>)|{OTHER_TAG})"
_NON_HREF_ATTRIBUTE = (
    r"""(?!href[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_HREF = rf"""(?is)\Aa(?:[\s/]++|{_NON_HREF_ATTRIBUTE})*+href(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<!f)[^\s>]*+|)"""
_TITLE = (
    rf"(?is)\A(?:[^<]++|<(?!title{TAG_NAME_END})(?:{COMMENT_OR_RAW_TEXT}|{OTHER_TAG})?+)*+"
    rf"<title{ATTRIBUTES}>(.*?)(?:</title{TAG_NAME_END}|{PAGE_END})"
)

# Sort short names first: they are the most common, and Spark map lookups are linear scans.
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": html5[name] for name in sorted(html5, key=len)}
)
_ENTITIES_WITHOUT_SEMICOLON = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
# HTML interprets code points 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(
    unescape_text(f"&#{code};") for code in range(128, 160)
)


def anchor_hrefs(html: Column) -> Column:
    """Return the href of every anchor in document order, with null for anchors that have none."""
    anchors = array_remove(regexp_extract_all(html, lit(_ANCHOR)), "")
    hrefs = transform(
        anchors, lambda anchor: get(regexp_extract_all(anchor, lit(_HREF)), 0)
    )
    return transform(hrefs, lambda href: unescape(href, in_attribute=True))


def page_title(html: Column) -> Column:
    """Return the text of the first title element with whitespace collapsed, or '' if there is none."""
    return trim(
        regexp_replace(unescape(regexp_extract(html, _TITLE, 1)), r"[ \t\n\f\r]+", " ")
    )


def unescape(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities in one pass. In an attribute, '&copy=1' is preserved as a query parameter."""
    unterminated_pattern = f"(?:{_ENTITIES_WITHOUT_SEMICOLON})" + (
        "(?![=A-Za-z0-9])" if in_attribute else ""
    )
    token_pattern = (
        rf"[^&]++|&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|\w++;|{unterminated_pattern})?"
    )
    decoded = transform(
        regexp_extract_all(text, lit(token_pattern), 0),
        lambda token: _decode_entity(token, unterminated_pattern),
    )
    return when(text.contains("&"), array_join(decoded, "")).otherwise(text)


def _decode_entity(token: Column, unterminated_pattern: str) -> Column:
    """Decode one token. An unknown name falls back to its longest entity prefix, e.g. '&copy' in '&copy2020;'."""
    entities = from_json(lit(_NAMED_ENTITIES), "map<string,string>")
    prefix = regexp_extract(token, f"&{unterminated_pattern}", 0)
    prefix_decoded = concat(
        try_element_at(entities, prefix), substr(token, length(prefix) + 1)
    )
    return (
        when(~token.startswith("&"), token)
        .when(token.startswith("&#"), _decode_numeric_entity(token))
        .otherwise(coalesce(try_element_at(entities, token), prefix_decoded, token))
    )


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = conv(regexp_extract(entity, r"&#[xX]0*(\w{1,6});?\z", 1), 16, 10)
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return (
        when(
            code_point.between(128, 159),
            substring(lit(_WINDOWS_1252_CHARACTERS), code_point - 127, 1),
        )
        .when(
            code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
            character,
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
