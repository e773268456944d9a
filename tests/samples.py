"""Small test tables covering the edge cases the jobs must handle. All pages, teams and corrupt records are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.crawl import HOST
from tests.plain.pages import SIDE, STATS

BASIC_HEADERS = [stat.replace("_pct", "%").upper() for stat in STATS[:20]]
ADVANCED_HEADERS = ["MP", *(stat.replace("_pct", "%") for stat in STATS[20:])]
BASE_TIMESTAMP = datetime(2025, 6, 2, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PAGES_SCHEMA = pa.schema(
    {"name": pa.string(), "html": pa.string(), "saved_at": _TIMESTAMP_TYPE}
)
_SIDE_FIELDS = {
    **dict.fromkeys(SIDE[:-2], pa.float64()),
    "team": pa.string(),
    "total": pa.int32(),
    "home": pa.int32(),
}
SCHEMAS = {
    "leagues": pa.schema({"league": pa.string(), "league_name": pa.string()}),
    "fetch_log": pa.schema(
        {
            "fetch_id": pa.int64(),
            "kind": pa.string(),
            "url": pa.string(),
            "attempt": pa.int32(),
            "fetched_at": _TIMESTAMP_TYPE,
            "html": pa.string(),
        }
    ),
    "standings_pages": _PAGES_SCHEMA,
    "score_pages": _PAGES_SCHEMA,
    "team_games": pa.schema(
        {
            "game_id": pa.string(),
            **_SIDE_FIELDS,
            **{f"{name}_opp": dtype for name, dtype in _SIDE_FIELDS.items()},
        }
        | {
            "season": pa.int32(),
            "date": pa.date32(),
            "won": pa.bool_(),
            "loaded_at": _TIMESTAMP_TYPE,
        }
    ),
    "game_csv_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "site_pages": pa.schema(
        {"url": pa.string(), "attempt": pa.int64(), "html": pa.string()}
    ),
}


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_dataset(output_dir: Path, **tables: list) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_html_table(
    table_id: str, header: list, body: list[list], footer: list | None = None
) -> str:
    def render_row(cells, tag="td"):
        return (
            f"<tr><th>{cells[0]}</th>"
            + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells[1:])
            + "</tr>"
        )

    thead = f'<thead><tr class="over_header"><th colspan="{len(header)}">Figures</th></tr>{render_row(header, "th")}</thead>'
    tfoot = f"<tfoot>{render_row(footer)}</tfoot>" if footer else ""
    return f'<table id="{table_id}">{thead}<tbody>{"".join(map(render_row, body))}</tbody>{tfoot}</table>'


def make_box_score_html(
    visitor="AAA",
    host="BBB",
    season=2020,
    points=(90, 100),
    basic=BASIC_HEADERS,
    advanced=ADVANCED_HEADERS,
    seed=0,
) -> str:
    rng = random.Random(seed)
    parts = [
        make_html_table(
            "line_score",
            ["", "1", "2", "T"],
            [[team, 1, 2, n] for team, n in zip((visitor, host), points)],
        )
    ]
    for team in (visitor, host):
        for kind, stats in (("basic", basic), ("advanced", advanced)):
            player_stats = [[rng.randrange(30) for _ in stats] for _ in range(2)]
            body = [[f"Player {i}", *values] for i, values in enumerate(player_stats)]
            parts.append(
                make_html_table(
                    f"box-{team}-game-{kind}",
                    ["Player", *stats],
                    body,
                    ["Totals", *map(sum, zip(*player_stats))],
                )
            )
    links = f'<a href="/boxscores/">Day</a><a href="/teams/{visitor}/{season}_games.html">Results</a>'
    return "\n".join([*parts, f'<div id="bottom_nav_container">{links}</div>'])


def make_links_html(*hrefs: str | None) -> str:
    return "".join(
        "<a name=top></a>" if href is None else f'<a href="{href}">link</a>'
        for href in hrefs
    )


def fetch(
    fetch_id: int,
    kind: str,
    path: str,
    fragment: str | None,
    minute: int = 0,
    attempt: int = 1,
) -> tuple:
    """Build a fetch-log row with ``fragment`` embedded in markup the parser must ignore. None simulates a timeout."""
    wrapper_templates = {
        "index": "<div class=filters></div><DIV CLASS='a filter'>{}</DIV>",
        "standings": "<div id=all_schedule>{}</div>",
    }
    page = (
        "<html><head><!-- <title>old</title> --><title>\n A &amp;amp; B&nbsp;&#8211;  C </title>"
        '<script>s = \'<div id="content"><div class="filter" id=all_schedule>\';</script></head><body>'
        '<div class="filter">outside</div>'
        f'<div id="content">{wrapper_templates.get(kind, "{}").format(fragment)}</div></body></html>'
    )
    return (
        fetch_id,
        kind,
        HOST + path,
        attempt,
        BASE_TIMESTAMP + timedelta(minutes=minute),
        None if fragment is None else page,
    )


def make_game_rows(
    game_id: str,
    game_date: date,
    season: int,
    visitor: str,
    host: str,
    rng: random.Random,
    num_complete_stats: int = 3,
) -> list[dict]:
    """Build a game's two team rows. Stats after the first ``num_complete_stats`` may be null, NaN or infinite."""

    def make_team_stats(team, home):
        missing_values = [None, float("nan"), float("inf")]
        stats = {
            name: (
                rng.choice(missing_values)
                if position >= num_complete_stats and rng.random() < 0.03
                else rng.randrange(400) / 8
            )
            for position, name in enumerate(SIDE[:-2])
        }
        return stats | {
            "mp": 240.0,
            "team": team,
            "total": rng.randrange(80, 95) + ord(team[-1]) % 5 + 2 * home,
            "home": home,
        }

    team_stats = make_team_stats(visitor, 0), make_team_stats(host, 1)
    loaded_at = datetime(
        game_date.year, game_date.month, game_date.day, tzinfo=UTC
    ) + timedelta(days=rng.choice([1] * 12 + [30, 2000]))
    game_fields = {
        "game_id": game_id,
        "season": season,
        "date": game_date,
        "loaded_at": loaded_at,
    }
    return [
        game_fields
        | team
        | {f"{name}_opp": value for name, value in opponent.items()}
        | {"won": team["total"] > opponent["total"]}
        for team, opponent in (team_stats, team_stats[::-1])
    ]


def make_edge_case_team_games() -> list[dict]:
    """Build team games with key skew (one team has a third of the rows), 100 duplicates of a row and overlapping seasons."""
    rng, rows = random.Random(7), []
    teams = [
        "A",
        "a",
        ' Ö, "x" ',
        "\N{BASKETBALL AND HOOP}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    ]
    for season in (2019, 2020, 2022, 2024, 2025):
        for game_idx in range(75):
            game_date = date(season - 1, 12, 1) + timedelta(
                days=rng.randrange(70) + rng.choice([0] * 15 + [365])
            )
            visitor, host = rng.sample(teams, 2)
            rows += make_game_rows(
                f"{rng.random():.6f}-{game_idx}",
                game_date,
                season,
                "GUEST" if game_idx % 3 else visitor,
                host,
                rng,
            )
    rows += make_game_rows("short", date(2025, 1, 3), 2025, "BRIEF", "A", rng)
    rows += make_game_rows("mirror", date(2025, 2, 8), 2025, "A", "A", rng)[:1]
    rows[5]["fg_opp"], rows[8]["won"] = -1.0, not rows[8]["won"]
    del rows[140], rows[290], rows[700]
    rows += rng.sample(rows, 20) + [rows[300]] * 100
    rng.shuffle(rows)
    return rows


def make_edge_case_score_pages() -> list[tuple]:
    valid_html = make_box_score_html()
    edge_case_pages = [
        make_box_score_html(points=(99, 99)),
        make_box_score_html(
            points=("", "1,000"),
            basic=[*BASIC_HEADERS[::-1], "GmSc", "", "FG"],
            advanced=[*ADVANCED_HEADERS, "OBPM"],
        ),
        valid_html.replace("</td>", "")
        .replace("</tr>", "")
        .replace("<table id", "<TABLE ID"),
        valid_html.replace("<td>12</td>", "<td>1,234</td>")
        .replace("<td>13</td>", "<td>38:12</td>")
        .replace(">8<", ">1d<"),
        valid_html.replace(
            "</tbody><tfoot>",
            '<tr><th>P&eacute;<td colspan=9 rowspan="2">Did&nbsp; Not<tr><th>Q</tbody><tfoot>',
        ),
        valid_html.replace(
            "<td>4</td>", '<td><b style="display: none"><b>9</b>9</b>.5<!-- 1 --></td>'
        ),
        f"<!-- {make_box_score_html('X', 'Y')} -->{valid_html}{make_box_score_html(seed=5)}",
        valid_html.replace("<thead>", "<tbody>").replace("</thead><tbody>", ""),
        "",
        valid_html[: valid_html.index("<tfoot>")],
        make_box_score_html("AAA", "AAA"),
        make_box_score_html("", "BBB"),
        make_box_score_html(basic=BASIC_HEADERS[:-1]),
        make_box_score_html(basic=[], advanced=["BPM"]),
        make_box_score_html(season=20),
        valid_html.replace('<a href="/teams', '<a></a><a href="/teams'),
    ]
    pages = [
        (f"201911{day:02}0BBB.html", page)
        for day, page in enumerate(edge_case_pages, start=1)
    ]
    pages += [
        (name, valid_html)
        for name in (
            "20190230.html",
            "preview.html",
            "_a b%20?&.html",
            "20191101.html.bak",
            "x.HTML",
        )
    ]
    rng = random.Random(3)
    for season in (2021, 2022, 2023):
        for day in range(1, 17):
            points = rng.sample(range(80, 120), 2)
            pages.append(
                (
                    f"{season}01{day:02}0.html",
                    make_box_score_html(
                        *rng.sample("CD", 2), season, points, seed=rng.random()
                    ),
                )
            )
    return [
        (name, page, BASE_TIMESTAMP - timedelta(days=rng.randrange(1500)))
        for name, page in pages
    ]


def make_edge_case_schedules() -> list[tuple]:
    november_html = make_links_html(
        None,
        "",
        "/boxscores/201911010BBB.html",
        "/boxscores/shots/201911010BBB.html",
        "/boxscores/new.html",
    )
    december_html = (
        make_links_html(
            "/boxscores/new.html?a=1&amp;b=2",
            "/BoxScores/1.HTML",
            "https://mirror.example/boxscores/new.html",
            "/boxscores/",
        )
        + "<A HREF=/boxscores/202001010BBB.html>x</A><!-- <a href='/boxscores/gone.html'> --><abbr href=x>"
        + make_links_html(
            "/boxscores/latest.html", "/boxscores/latest.html", "boxscore.html"
        )
    )
    pages = {
        "L1_2020_games-november.html": november_html,
        "L1_2020_games-november.html.bak": december_html + november_html,
        "L1_2020_games-december.html": december_html,
        "Ü_2021_games-may.html": "",
        "L1_2020_games-june.txt": make_links_html("/boxscores/unseen.html"),
        "notes.html": make_links_html("/boxscores/201911020BBB.html"),
        "_2020_games.html": make_links_html("/boxscores/latest.html"),
    }
    rows = [
        (name, page, BASE_TIMESTAMP + timedelta(minutes=5))
        for name, page in pages.items()
    ]
    return rows + make_edge_case_fixture_lists()


def make_edge_case_fixture_lists() -> list[tuple]:
    def make_schedule_html(*games):
        return make_html_table(
            "schedule", ["When", "Away"], [game.split("|") for game in games]
        )

    january_html = make_schedule_html(
        *(
            f"2023-01-{day:02}|{matchup}"
            for day in (3, 10, 11, 16, 17, 30)
            for matchup in ("C||D|", "D||C")
        ),
        *(
            "2023-01-30|C||D|",
            "2023-01-31|C|1,000|D|007",
            "2023-01-31|NEW||D||x",
            "2023-01-02|C|90|D|80",
        ),
        *(
            "2023-02-30|C||D|",
            "2023-1-5|C||D|",
            "2023-01-05|C||C|",
            "2023-01-05|||C|",
            "2023-01-05|C",
        ),
    ).replace("</tbody>", "<tr><th>2023-01-29<td colspan=2>7<td colspan=900>8</tbody>")
    return [
        ("L2_2023_games-january.html", january_html, BASE_TIMESTAMP),
        (
            "L2_2023_games-january.html.bak",
            make_schedule_html("2023-01-30|C|1|D|2", "2023-01-04|c||D|"),
            BASE_TIMESTAMP,
        ),
        (
            "L2_2023_games-late.html",
            make_schedule_html("2023-01-17|D|70|C|71"),
            BASE_TIMESTAMP + timedelta(microseconds=1),
        ),
        (
            "L2_2024_games-october.html",
            make_schedule_html("2023-10-01|C||D|"),
            BASE_TIMESTAMP,
        ),
        (
            "L2_2023_games-may.txt",
            make_schedule_html("2023-05-01|C||D|"),
            BASE_TIMESTAMP,
        ),
    ]


def make_edge_case_site() -> list[tuple]:
    def make_responses(kind, path, *fragments):
        """Build one response per attempt from ``fragments``. ``None`` simulates a timeout and ``...`` an error page."""
        pages = [
            "<h1>Busy</h1>" if fragment is ... else fetch(0, kind, path, fragment)[-1]
            for fragment in fragments
        ]
        return [
            (HOST + path, attempt, page) for attempt, page in enumerate(pages, start=1)
        ]

    november_path = "/leagues/L1_2020_games-november.html"
    march_path = "/leagues/L1_2020_games-march.html"
    mirror_paths = [f"/boxscores/{subdir}/many.html" for subdir in "zyxwvuts"]
    return [
        *make_responses(
            "index",
            "/leagues/L1_2020_games.html",
            None,
            make_links_html(november_path, "", march_path, "/gone.html", "/notes.txt"),
        ),
        *make_responses(
            "index",
            "/leagues/Ü_2021_games.html",
            ...,
            ...,
            None,
            make_links_html("/unreached.html"),
        ),
        *make_responses(
            "index",
            "/leagues/UNLISTED_2020_games.html",
            make_links_html("/unlisted.html"),
        ),
        *make_responses(
            "standings",
            november_path,
            make_links_html("/boxscores/only-in-the-newer-version.html"),
        ),
        *make_responses(
            "standings",
            march_path,
            ...,
            make_links_html(*mirror_paths, "/boxscores/blank.html"),
            make_links_html("/boxscores/unreached.html"),
        ),
        *make_responses(
            "standings",
            "/notes.txt",
            make_links_html("/boxscores/not-on-a-schedule.html"),
        ),
        *make_responses("scores", "/boxscores/blank.html", "", "after a success"),
        *make_responses(
            "scores", "/boxscores/new.html", None, None, "third time lucky"
        )[2:],
        *make_responses("scores", "/boxscores/201911010BBB.html", "stored already"),
        *(
            row
            for path in mirror_paths[4:]
            for row in make_responses("scores", path, path)
        ),
    ]


def make_edge_case_fetch_log() -> list[tuple]:
    index_path = "/leagues/L1_2020_games.html"
    november_path = "/leagues/L1_2020_games-november.html"
    rows = [
        fetch(1, "index", index_path, make_links_html("/leagues/old.html")),
        fetch(
            2,
            "index",
            index_path,
            make_links_html(
                november_path,
                None,
                "",
                "/leagues/L1_2020_games-march.html",
                november_path,
            ),
            minute=9,
        ),
        fetch(3, "index", index_path, None, minute=200, attempt=3),
        fetch(
            4,
            "index",
            "/leagues/Ü_2021_games.html",
            make_links_html("/other/L1_2020_games-march.html", november_path),
            minute=70,
        ),
        fetch(
            5,
            "index",
            "/leagues/UNLISTED_2020_games.html",
            make_links_html("/leagues/L1_2020_games-december.html"),
        ),
        fetch(
            6,
            "standings",
            november_path,
            make_links_html(
                "/boxscores/late.html", "/boxscores/new.html", "/boxscores/preview.html"
            ),
            minute=30,
        ),
        fetch(
            7,
            "standings",
            "/leagues/L1_2020_games-december.html",
            make_links_html("/boxscores/202001010BBB.html", "/boxscores/early.html"),
        ),
        fetch(
            9,
            "standings",
            "/leagues/L1_2020_games-march.html",
            "<div>second</div><!-- </div> -->",
            minute=3,
        ),
        fetch(8, "standings", "/other/L1_2020_games-march.html", "", minute=3),
        fetch(10, "standings", "/leagues/never.html", None, attempt=2),
        fetch(
            11,
            "scores",
            "/boxscores/202001010BBB.html",
            make_box_score_html(seed=1),
            minute=1,
        ),
        fetch(
            12,
            "scores",
            "/boxscores/202001010BBB.html",
            make_box_score_html(seed=2),
            minute=61,
        ),
        fetch(13, "scores", "/boxscores/202001010BBB.html", "broken", minute=62),
        fetch(
            14,
            "scores",
            "/boxscores/201911010BBB.html",
            make_box_score_html("ZZZ", "BBB"),
            minute=63,
        ),
        fetch(
            15,
            "scores",
            "/boxscores/201911030BBB.html",
            make_box_score_html(),
            minute=64,
        ),
        fetch(16, "video", "/clip.html", "anything", minute=65),
        (
            17,
            "scores",
            f"{HOST}/boxscores/error.html",
            1,
            BASE_TIMESTAMP,
            "<html><TITLE lang=en> </TITLE>Slow down</html>",
        ),
        (
            18,
            "scores",
            f"{HOST}/boxscores/cut.html",
            1,
            BASE_TIMESTAMP,
            '<p id="content2"><div id="content"><div>no end',
        ),
        (19, "scores", f"{HOST}/boxscores/blank.html", 1, BASE_TIMESTAMP, ""),
    ]
    rows += [
        fetch(
            100 + n,
            "scores",
            "/boxscores/latest.html",
            None,
            minute=17 * n,
            attempt=n % 3 + 1,
        )
        for n in range(12)
    ]
    return rows + rows[::4]


def make_edge_case_csv_lines() -> list[tuple]:
    header = (
        ",mp,mp,ft%,gmsc,team,total,home,index_opp,team_opp,home_opp,season,date,won"
    )
    valid_line = "7,240.0,1,.5,text,A b,1e2,0,1,B,1,2020,2020-02-29,True"
    replacements = [
        (".5", ""),
        (".5", "1d"),
        (".5", "NaN"),
        (".5", " 1"),
        ("True", "true"),
        ("True", "False"),
        ("A b", ""),
    ]
    replacements += [
        ("02-29", "02-30"),
        ("02-29", "2-9"),
        ("2020-", "0000-"),
        ("7,", ","),
        (",2020,", ",2020.0,"),
        ("True", "True,"),
    ]
    files = {
        "a.csv": [
            header,
            valid_line,
            "",
            valid_line,
            header,
            valid_line[:9],
            *(valid_line.replace(*pair) for pair in replacements),
        ],
        "b.csv": [
            ",won,date,season,home_opp,home,team_opp,team,pts_max_opp",
            "0,False,2021-01-01,2021,0,1,X,Y,-3.",
        ],
        "c.csv": [",team", "0,A"],
        "rivals.csv": [header],
    }
    rng = random.Random(5)
    for game_idx in range(48):
        season = 2021 + game_idx // 16
        teams = rng.sample("CD", 2)
        points = rng.sample(range(80, 120), 2)
        for home in (0, 1):
            team_fields = (
                f"{teams[home]},{points[home]},{home},0,{teams[1 - home]},{1 - home}"
            )
            result_fields = f"{season},{season}-01-{game_idx % 16 // 2 + 1:02},{points[home] > points[1 - home]}"
            files["rivals.csv"].append(
                f"{2 * game_idx + home},240,240,{rng.random()},,{team_fields},{result_fields}"
            )
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ] + [("d.csv", 3, valid_line)]


def write_edge_case_dataset(output_dir: Path) -> str:
    return write_dataset(
        output_dir,
        leagues=[("L1", None), ("Ü", "League"), ("IDLE", "League")],
        fetch_log=make_edge_case_fetch_log(),
        standings_pages=make_edge_case_schedules(),
        score_pages=make_edge_case_score_pages(),
        team_games=make_edge_case_team_games(),
        game_csv_lines=make_edge_case_csv_lines(),
        site_pages=make_edge_case_site(),
    )
