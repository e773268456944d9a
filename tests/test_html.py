"""Tests for extracting links, titles, elements and tables from malformed HTML. All markup is synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct

from courtform.functions.elements import inner_html
from courtform.functions.grids import html_tables
from courtform.functions.markup import anchor_hrefs, page_title, unescape
from courtform.functions.text import leading_date, to_number
from courtform.operators import box_scores, parsing
from courtform.runtime import create_small_df
from tests import samples
from tests.compare import assert_same_rows, to_row_tuples
from tests.plain import html as plain


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, texts):
        df = create_small_df(spark, enumerate(texts), "at int, text string").select(
            "at", expression(col("text"))
        )
        return [value for _, value in sorted(df.collect())]

    return evaluate_expression


def tables_to_rows(tables):
    def to_header_and_rows(column_runs):
        columns = [column for column in column_runs for _ in range(column.width)]
        rows = zip(*(column.cells for column in columns))
        return [column.header or None for column in columns], [
            [cell or None for cell in row] for row in rows
        ]

    return {table.table_id: to_header_and_rows(table.columns) for table in tables}


def test_anchor_hrefs_preserves_order_and_nulls(evaluate):
    cases = {
        "<a href=\"x\"><A HREF='y'><a\nhref = z/><a><a href=''><a href>": [
            "x",
            "y",
            "z/",
            None,
            "",
            "",
        ],
        "<a data-href=no title='href=no' href=\" a&amp;b \" href=second>": [" a&b "],
        "<a href='it\"s > 1'><a href=?a=1&copy=2&lt;><a hreflang=en>": [
            'it"s > 1',
            "?a=1&copy=2<",
            None,
        ],
        "<!-- <a href=1> --><script>'<a href=2>'</script><STYLE><a href=3></style ><abbr><img alt='<a href=4>'>": [],
        "<a href=kept><a href='cut off": ["kept"],
        "<a href=kept><!-- never closed <a href=1>": ["kept"],
    }
    assert evaluate(anchor_hrefs, [*cases, None]) == [*cases.values(), None]


def test_entities_are_decoded_once(evaluate):
    text = "&amp;lt; &eacute;&#39;&#x1F3C0;&#150;&#0;&#xD800;&#99999999999; &copy2020 &nosuch; &apos;&# & &#;"
    assert evaluate(unescape, [text]) == ["&lt; é'🏀–��� ©2020 &nosuch; '&# & &#;"]


def test_unknown_entity_decodes_longest_known_prefix(evaluate):
    assert evaluate(unescape, ["&copy2020; &notit; &notin; &ampere;"]) == [
        "©2020; ¬it; ∉ &ere;"
    ]
    assert evaluate(
        lambda text: unescape(text, in_attribute=True), ["&copy2020;&not_it;"]
    ) == ["&copy2020;¬_it;"]


def test_page_title(evaluate):
    cases = {
        "<!-- <title>no</title> --><script>'<title>no'</script><title>yes</title>": "yes",
        "<TITLE lang=en>\n A\t&#32;b&nbsp;</Title><title>2": "A b\xa0",
        "<title></title><title>second</title>": "",
        "<titles>no</titles>": "",
        "<meta content='<title>no'><title>cut off": "cut off",
    }
    assert evaluate(page_title, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("selector", "page", "content"),
    [
        (
            "#c",
            "<div id=c>a<DIV>b</div><!-- </div> -->&amp; </DIV>z",
            "a<DIV>b</div><!-- </div> -->&amp; ",
        ),
        ("#c", "<p id='C'>no</p><p id=cc>no</p><p title=' id=c '>no</p>", None),
        ("#c", "<div id=c></div>", ""),
        ("#c", "<img id=c>after", ""),
        (
            "#c",
            "<div id=c><a title='</div>'>to the end",
            "<a title='</div>'>to the end",
        ),
        (
            "#c .f",
            "<i class=f>0</i><p id=c></p><b id=c><i class=ff>1</i><i class='e\nf'>2</i></b>",
            "2",
        ),
        ("#c .f", "<p id=c class=f></p><i class=f>outside</i>", None),
        ("nav", "<navy>0</navy><NAV>1</NAV>", "1"),
        ("div.ad", "<p class=ad>0</p><div class=ad>1</div>", "1"),
    ],
)
def test_inner_html(evaluate, selector, page, content):
    assert evaluate(lambda html: inner_html(html, lit(selector)), [page, None]) == [
        content,
        None,
    ]


def test_table_layout(evaluate):
    page = (
        "<table id=t><tfoot><tr><td>sum</tfoot><tr><th>x<th>y<tr><th>a<th colspan=2>b"
        "<tr><td>1<td>2<td rowspan=9>3<tr><td> 4 <b>5</b>"
        "<tr class='x skip'><td>no<tr style='DISPLAY : none'><td>no<tr><td style=display:none>no<td>1 < 2</table>"
        "<table id=t><tr><td>second</table><table><tr><td>no id</table><table id=bare><tr><th>header</table>"
    )
    rows = [
        ["1", "2", "3"],
        ["4 5", None, "3"],
        ["1 < 2", None, "3"],
        ["sum", None, None],
    ]
    assert tables_to_rows(
        *evaluate(lambda html: html_tables(html, ["skip"]), [page])
    ) == {"t": (["a", "b", "b"], rows)}


def test_hidden_elements_follow_html_closing_rules(evaluate):
    def make_table(content):
        return f"<table id=t><tr><td>{content}</table>"

    hidden = 'style="display:none"'
    cases = {
        f"<div {hidden}>a</p>{make_table('decoy')}</div>{make_table('real')}": "real",
        f"<div {hidden}></td></tr></table>{make_table('decoy')}</div>{make_table('real')}": "real",
        f"<p>text<div {hidden}></p>{make_table('decoy')}</div>{make_table('real')}": "real",
        f"<section><div {hidden}>a</section>{make_table('real')}": "real",
        f"<b>{make_table(f'1<span {hidden}>9</b>9</span>')}</b>": "1",
        make_table(f"1<span {hidden}>9</b>9</span>"): "1",
        make_table(f"<b>1<span {hidden}>9</b>2"): "12",
        make_table(f"<span {hidden}><span>9</span>9</span>3"): "3",
        make_table(f"<p {hidden}>a<h4>7</h4>"): "7",
        make_table(f"<ul><li {hidden}>a<ol><li>b</ol><li>4</ul>"): "4",
        make_table(f"<dl><dt {hidden}>a<dd>5</dl>"): "5",
        make_table(f"<img {hidden}>6"): "6",
    }
    actual = [tables_to_rows(tables)["t"][1] for tables in evaluate(html_tables, cases)]
    assert actual == [[[text]] for text in cases.values()]


def test_large_colspan_and_rowspan_are_fully_expanded(frame):
    wide_page = "<table id=t><tr><td colspan=1200>x<td>y</table>"
    tall_page = (
        "<table id=t><tr><td rowspan=66000>x" + "<tr>" * 65_999 + "<td>y</table>"
    )
    cells_df = box_scores.extract_table_cells(
        frame("score_pages", [("wide", wide_page, None), ("tall", tall_page, None)])
    )
    grouped_cells = cells_df.filter("text IS NOT NULL").groupBy("name", "text")
    assert_same_rows(
        grouped_cells.agg(count("*"), F.max("row_idx"), F.max("col_idx")),
        [("wide", "x", 1200, 0, 1199), ("wide", "y", 1, 0, 1200)]
        + [("tall", "x", 66_000, 65_999, 0), ("tall", "y", 1, 65_999, 1)],
    )


def test_game_parser_handles_huge_colspan_without_expanding_it(frame):
    valid_html = samples.make_box_score_html()
    huge_span_html = valid_html.replace(
        "</tbody><tfoot>", "<tr><td colspan=999999999>Reserves</tbody><tfoot>"
    )
    valid_df, huge_span_df = (
        frame("score_pages", [("202001010.html", page, None)])
        for page in (valid_html, huge_span_html)
    )
    assert_same_rows(
        parsing.pages_to_games(huge_span_df),
        to_row_tuples(parsing.pages_to_games(valid_df)),
    )


def make_random_table(rng, depth=0):
    def make_element(tag, content, attributes=("",), allow_unclosed=True):
        attribute = rng.choice([*attributes, *[""] * 8, ' style="display: none"'])
        name = rng.choice([tag] * 5 + [tag.upper()])
        return f"<{name}{attribute}>{content}" + (
            "" if allow_unclosed and rng.random() < 0.3 else f"</{name}>"
        )

    def make_cell(tag):
        texts = [
            "1",
            "2.5",
            "",
            " a &amp; b ",
            make_element("span", "x", allow_unclosed=False),
            "<!-- <td> -->",
            "<br>",
        ]
        content = (
            make_random_table(rng, depth + 1)
            if depth < 2 and rng.random() < 0.04
            else rng.choice(texts)
        )
        attributes = [
            " colspan=2",
            " rowspan='2'",
            ' class="right" data-stat="fg" ',
            ' x="1" colspan="3"',
            ' x="a>b"',
        ]
        return make_element(tag, content, attributes)

    def make_row():
        cells = make_cell("th") + "".join(
            make_cell(rng.choice(["td", "td", "th"])) for _ in range(rng.randrange(4))
        )
        return make_element("tr", cells, [' class="thead"', ' data-row="0"'])

    sections = rng.sample(["thead", "tbody", "tbody", "tfoot"], rng.randrange(1, 4))
    content = "".join(
        make_element(tag, "".join(make_row() for _ in range(rng.randrange(4))))
        for tag in sections
    )
    return make_element(
        "div", f"<table id=t{rng.randrange(4)}>{content}</table>", allow_unclosed=False
    )


def test_random_tables_match_tree_parser(evaluate):
    rng = random.Random(1)
    pages = [make_random_table(rng) + make_random_table(rng) for _ in range(1500)]
    for page, tables in zip(
        pages, evaluate(lambda html: html_tables(html, ["thead"]), pages), strict=True
    ):
        assert tables_to_rows(tables) == {
            table_id: table
            for table_id, table in plain.tables(page).items()
            if table[0] and table[1]
        }, page


def test_random_tag_soup_matches_standard_parser(evaluate):
    rng = random.Random(2)
    attributes = [
        " id=c",
        ' ID="c"',
        " id='C'",
        " class=f",
        ' class = "e f"',
        " href=x&amp;y",
        " HREF='<a>'",
        " b",
    ]
    other_tokens = [
        "text",
        "\n",
        " < ",
        "<!-- <a href=1></div> -->",
        "<script>'</div><a>'</script>",
        "<style>p>a{}</style>",
    ]

    def make_token():
        tag = rng.choice(["div", "DIV", "a", "A", "span", "abbr"])
        start_tag = f"<{tag}{''.join(rng.sample(attributes, rng.randrange(3)))}>"
        return rng.choice([start_tag, start_tag, f"</{tag}>", rng.choice(other_tokens)])

    def extract_fields(html):
        return struct(
            anchor_hrefs(html),
            inner_html(html, lit("#c")),
            inner_html(html, lit("#c .f")),
        )

    pages = ["".join(make_token() for _ in range(25)) for _ in range(2000)]
    for page, actual in zip(pages, evaluate(extract_fields, pages), strict=True):
        assert tuple(actual) == (
            plain.extract_hrefs(page),
            plain.extract_inner_html(page, "c"),
            plain.extract_inner_html(page, "c", "f"),
        ), page


def test_very_long_pages_are_fully_parsed(evaluate):
    page = (
        "<li class='x'>line" * 200_000
        + "<title>t</title><p id=end><a href=last><table id=t><td>1"
    )

    def extract_fields(html):
        return struct(
            anchor_hrefs(html),
            page_title(html),
            inner_html(html, lit("#t")),
            size(html_tables(html)),
        )

    assert tuple(*evaluate(extract_fields, [page])) == (["last"], "t", "<td>1", 1)


def test_to_number(evaluate):
    valid_cases = {
        "240": 240,
        ".500": 0.5,
        "+12": 12,
        "1,234": 1234,
        "-1.5E2": -150,
        "3.": 3,
    }
    invalid_inputs = [
        "38:12",
        "Did Not Play",
        "",
        "1d",
        "2f",
        "NaN",
        "Infinity",
        "1\n",
        " 1",
        "١",
        "0x1p3",
        ".",
        "1e",
        None,
    ]
    assert evaluate(to_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_leading_date_parses_file_names(evaluate):
    dates = evaluate(
        leading_date,
        [
            "201810160AAA.html",
            "20190229",
            "notadate.html",
            "2018101",
            "00000101",
            "+0181016",
        ],
    )
    assert [day and day.isoformat() for day in dates] == [
        "2018-10-16",
        None,
        None,
        None,
        None,
        None,
    ]
