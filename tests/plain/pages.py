import re
from datetime import date
from functools import cache

from tests.plain import group_by, html

STATS = (
    "mp fg fga fg_pct fg3 fg3a fg3_pct ft fta ft_pct orb drb trb ast stl blk tov pf pts pm "
    "ts_pct efg_pct fg3ar ftr orb_pct drb_pct trb_pct ast_pct stl_pct blk_pct tov_pct usg_pct ortg drtg"
).split()
SIDE = [*STATS, *(f"{stat}_max" for stat in STATS), "total", "home"]
MEASURES = SIDE + [f"{name}_opp" for name in SIDE]
SUMMED = "fg fga fg3 fg3a ft fta orb drb trb ast stl blk tov pf pts".split()

parse_tables_cached = cache(html.tables)


def number(text):
    if text is None or not set(text) <= set("0123456789+-.eE,"):
        return None
    try:
        return float(text.replace(",", ""))
    except ValueError:
        return None


def parse_date_or_none(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


class BoxScorePage:
    """A parsed box-score page."""

    def __init__(self, name, page_html):
        self.name = name
        self.game_id = name.removesuffix(".html")
        self.tables = parse_tables_cached(page_html)
        self.date = (
            parse_date_or_none(name[:4], name[4:6], name[6:8])
            if re.match("[0-9]{8}", name)
            else None
        )
        links = html.extract_hrefs(
            html.extract_inner_html(page_html, "bottom_nav_container") or ""
        )
        season = (links[1] or "").split("/")[-1].split("_")[0] if len(links) > 1 else ""
        self.season = int(season) if re.fullmatch("[0-9]{4}", season) else None
        rows = self.tables.get("line_score", ([], []))[1]
        self.line = (
            rows
            if len(rows) == 2 and rows[0][0] and rows[1][0] and rows[0][0] != rows[1][0]
            else []
        )
        self.teams = [row[0] for row in self.line]
        self.totals = [
            int(row[-1]) if re.fullmatch("[0-9]{1,9}", row[-1] or "") else None
            for row in self.line
        ]

    def won(self, home):
        return None not in self.totals and self.totals[home] > self.totals[1 - home]

    def columns(self, team):
        """Yield (table kind, column index, stat name, player names, cell texts) for each of the team's stat columns."""
        for kind in ("basic", "advanced"):
            header, rows = self.tables.get(f"box-{team}-game-{kind}", ([], []))
            for col_idx in range(1, len(header) if rows else 0):
                stat = header[col_idx] and header[col_idx].lower().replace("%", "_pct")
                yield kind, col_idx, stat, [row[0] for row in rows], [
                    row[col_idx] for row in rows
                ]

    def summary(self, team):
        summary_by_stat = {}
        for kind, _, stat, _, texts in self.columns(team):
            if stat and "bpm" not in stat:
                values = [
                    value for value in map(number, texts[:-1]) if value is not None
                ]
                summary_by_stat.setdefault(
                    stat, (kind, number(texts[-1]), max(values, default=None))
                )
        return summary_by_stat

    def reason(self):
        required_tables = [
            f"box-{team}-game-{kind}"
            for team in self.teams
            for kind in ("basic", "advanced")
        ]
        checks = {
            "bad_date": self.date is None,
            "bad_line_score": not self.teams,
            "missing_table": any(
                table not in self.tables or not self.tables[table][1]
                for table in required_tables
            ),
            "missing_stat": any(
                set(STATS) - set(self.summary(team)) for team in self.teams
            ),
            "bad_season": self.season is None,
        }
        return next((reason for reason, failed in checks.items() if failed), None)

    def rows(self):
        if self.reason():
            return []
        team_measures = []
        for home, team in enumerate(self.teams):
            summary = self.summary(team)
            team_measures.append(
                [summary[stat][i] for i in (1, 2) for stat in STATS]
                + [self.totals[home], home]
            )
        return [
            (
                self.game_id,
                team,
                self.teams[1 - home],
                self.season,
                self.date,
                self.won(home),
                team_measures[home] + team_measures[1 - home],
            )
            for home, team in enumerate(self.teams)
        ]


@cache
def games(t):
    return [
        BoxScorePage(page["name"], page["html"])
        for page in t["score_pages"]
        if page["name"].endswith(".html")
    ]


def sides(t):
    return [(game, team) for game in games(t) for team in game.teams]


def html_table_cells(t):
    return [
        (page["name"], table_id, row_idx, col_idx, header[col_idx], text)
        for page in t["score_pages"]
        for table_id, (header, rows) in parse_tables_cached(page["html"]).items()
        for row_idx, row in enumerate(rows)
        for col_idx, text in enumerate(row)
    ]


def line_scores(t):
    return [
        (
            game.game_id,
            team,
            home,
            game.totals[home],
            max(len(game.line[0]) - 2, 0),
            game.teams[1 - home],
            game.totals[1 - home],
            game.won(home),
        )
        for game in games(t)
        for home, team in enumerate(game.teams)
    ]


def stat_cells(t):
    return [
        (
            game.game_id,
            team,
            kind,
            row_idx,
            col_idx,
            players[row_idx],
            stat,
            row_idx == len(texts) - 1,
            number(text),
            text,
        )
        for game, team in sides(t)
        for kind, col_idx, stat, players, texts in game.columns(team)
        for row_idx, text in enumerate(texts)
    ]


def stat_tables(t):
    return [cell[:-1] for cell in stat_cells(t)]


def game_calendar(t):
    return [(game.game_id, game.date, game.season) for game in games(t)]


def schedule_games(t):
    points_by_game = {}
    for page in sorted(
        t["standings_pages"],
        key=lambda page: (-page["saved_at"].timestamp(), page["name"]),
    ):
        name_match = re.match("([^_]+)_([0-9]{4})_", page["name"])
        seen_games = []
        for row in (
            html.tables(page["html"]).get("schedule", [[]])[-1]
            if name_match and ".html" in page["name"]
            else []
        ):
            day, visitor, visitor_points, host, host_points = [*row, *[None] * 5][:5]
            day = re.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2})", day or "")
            day = day and parse_date_or_none(*day.groups())
            if day and visitor and host and visitor != host:
                game = name_match[1], int(name_match[2]), day, visitor, host
                score_matches = [
                    re.fullmatch("[0-9]{1,9}", text or "")
                    for text in (visitor_points, host_points)
                ]
                points_by_game.setdefault(
                    (*game, seen_games.count(game)),
                    [m and int(m[0]) for m in score_matches],
                )
                seen_games.append(game)
    return [
        (*game, *points, None not in points) for game, points in points_by_game.items()
    ]


def league_standings(t):
    results = {}
    for league, season, _, visitor, host, _, *points, played in schedule_games(t):
        for team, result in ((visitor, points), (host, points[::-1])) if played else ():
            results.setdefault((league, season), {}).setdefault(team, []).append(result)
    rows = []
    for league_season, results_by_team in results.items():
        margins = {
            team: [scored - allowed for scored, allowed in scores]
            for team, scores in results_by_team.items()
        }
        rank_keys = {
            team: (sum(m > 0 for m in diffs) / len(diffs), sum(diffs))
            for team, diffs in margins.items()
        }
        for team, diffs in margins.items():
            record = (
                len(diffs),
                sum(m > 0 for m in diffs),
                sum(m < 0 for m in diffs),
                *map(sum, zip(*results_by_team[team])),
            )
            rows.append(
                (
                    *league_season,
                    team,
                    *record,
                    1 + sum(key > rank_keys[team] for key in rank_keys.values()),
                )
            )
    return rows


def schedule_contradictions(t):
    home_rows = [row for row in line_scores(t) if row[2] == 1]
    results = {
        (game_id[:8], visitor, host, visitor_pts, host_pts)
        for game_id, host, _, host_pts, _, visitor, visitor_pts, _ in home_rows
    }
    join_keys = {result[:3] for result in results}
    return [
        (*game, *points, "different_points" if played else "listed_unplayed")
        for row in schedule_games(t)
        for game, points, played, join_key in [
            (row[:6], row[6:8], row[8], (f"{row[2]:%Y%m%d}", *row[3:5]))
        ]
        if join_key in join_keys and not (played and (*join_key, *points) in results)
    ]


def team_summaries(t):
    return [
        (game.game_id, team, stat, *values)
        for game, team in sides(t)
        for stat, values in game.summary(team).items()
    ]


def conform_stats(t):
    reference_game = min(
        (game for game in games(t) if not game.reason()),
        key=lambda game: game.game_id,
        default=None,
    )
    expected_stats = (
        list(reference_game.summary(reference_game.teams[0])) if reference_game else []
    )
    rows = []
    for game, team in sides(t) if reference_game else []:
        summary = game.summary(team)
        missing = [stat for stat in expected_stats if stat not in summary]
        values = (
            None
            if missing
            else [summary[stat][i] for i in (1, 2) for stat in expected_stats]
        )
        if summary:
            rows.append(
                (
                    game.game_id,
                    team,
                    missing,
                    sorted(set(summary) - set(expected_stats)),
                    values,
                )
            )
    return rows


def stat_schema_drift(t):
    columns = [
        (game.season, kind, stat, (game.game_id, team), col_idx)
        for game, team in sides(t)
        for kind, col_idx, stat, _, _ in game.columns(team)
        if stat and game.season is not None
    ]
    tables = {
        key: {column[3] for column in group}
        for key, group in group_by(columns, lambda column: column[:2]).items()
    }
    rows = []
    for key, group in group_by(columns, lambda column: column[:3]).items():
        tables_with_stat = {column[3] for column in group}
        positions = [column[4] for column in group]
        rows.append(
            (
                *key,
                len(tables_with_stat),
                len(tables[key[:2]] - tables_with_stat),
                min(positions),
                max(positions),
            )
        )
    return rows


def rejected_pages(t):
    return [(game.name, game.reason()) for game in games(t) if game.reason()]


def coerced_cell_report(t):
    coerced_cells = [
        cell for cell in stat_cells(t) if cell[6] and cell[8] is None and cell[9]
    ]
    cells_by_pattern = group_by(
        coerced_cells, lambda cell: (cell[6], cell[7], re.sub("[0-9]+", "9", cell[9]))
    )
    return [
        (*key, len(cells), len({cell[0] for cell in cells}))
        for key, cells in cells_by_pattern.items()
    ]


def totals_reconciliation(t):
    rows = []
    for game, team in sides(t):
        basic = {
            stat: texts
            for kind, _, stat, _, texts in reversed(list(game.columns(team)))
            if kind == "basic"
        }
        for stat in set(SUMMED) & set(basic):
            *player_values, reported_total = map(number, basic[stat])
            non_null = [value for value in player_values if value is not None]
            rows.append(
                (
                    game.game_id,
                    team,
                    stat,
                    reported_total,
                    sum(non_null) if non_null else None,
                )
            )
            if stat == "pts":
                rows.append(
                    (
                        game.game_id,
                        team,
                        "line_score",
                        reported_total,
                        game.totals[game.teams.index(team)],
                    )
                )
    return [row for row in rows if row[3] != row[4]]
