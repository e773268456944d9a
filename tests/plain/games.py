import math
import re
from collections import Counter
from datetime import UTC, datetime

from tests.plain import crawl
from tests.plain.pages import (
    MEASURES,
    SIDE,
    BoxScorePage,
    games,
    number,
    parse_date_or_none,
)


def parsed_games(t):
    return [row for game in games(t) for row in game.rows()]


def pages_to_games(t):
    def build_team_columns(team, stats):
        return *stats[:-2], team, *stats[-2:]

    return [
        (
            game_id,
            *build_team_columns(team, measures[: len(SIDE)]),
            *build_team_columns(opponent, measures[len(SIDE) :]),
            season,
            day,
            won,
        )
        for game_id, team, opponent, season, day, won, measures in parsed_games(t)
    ]


def games_append_new_pages(t):
    first_batch_names = {
        page["name"]
        for page in t["score_pages"]
        if page["saved_at"] < datetime(2023, 7, 1, tzinfo=UTC)
    }
    return [
        (*row, 1 if game.name in first_batch_names else 2)
        for game in games(t)
        for row in game.rows()
    ]


def games_upsert_refetched(t):
    existing_rows = {row[:2]: row for row in parsed_games(t)}
    updates = {}
    for fetch in crawl.get_successful_fetches(t, "scores"):
        if fetch["name"].endswith(".html") and (
            rows := BoxScorePage(fetch["name"], fetch["fragment"]).rows()
        ):
            updates[rows[0][0]] = rows, fetch["fetch_id"]
    result = [
        (*row, None, "unchanged")
        for row in existing_rows.values()
        if row[0] not in updates
    ]
    for rows, fetch_id in updates.values():
        for row in rows:
            old = existing_rows.get(row[:2])
            result.append(
                (
                    *row,
                    fetch_id,
                    (
                        "inserted"
                        if old is None
                        else "unchanged" if old == row else "updated"
                    ),
                )
            )
    return result


def games_csv_export(t):
    rows = sorted(
        {
            (row["game_id"], row["home"], row["team"]): row for row in t["team_games"]
        }.items()
    )
    return [
        (
            index,
            *(
                row[name]
                for name in ("game_id", "team", "team_opp", "season", "date", "won")
            ),
            [
                None if row[name] is None or math.isnan(row[name]) else row[name]
                for name in MEASURES
            ],
        )
        for index, (_, row) in enumerate(rows)
    ]


def parse_csv_lines(t):
    """Yield each data line with its raw values, fields by name, parsed date and rejection reason (None if valid)."""
    headers = {
        row["file_name"]: row["line"]
        for row in t["game_csv_lines"]
        if row["line_no"] == 0
    }
    for row in t["game_csv_lines"]:
        if row["line_no"] > 0 and row["line"]:
            header, values = headers.get(row["file_name"]), row["line"].split(",")
            names = (header or "").replace("%", "_pct").split(",")
            fields = dict(reversed(list(zip(names, values))))
            day = re.fullmatch(
                "([0-9]{4})-([0-9]{2})-([0-9]{2})", fields.get("date", "")
            )
            day = day and parse_date_or_none(*day.groups())
            checks = {
                "no_header": header is None,
                "repeated_header": row["line"] == header,
                "field_count": len(names) != len(values),
                "missing_key": not all(
                    map(
                        fields.get,
                        (
                            "team",
                            "team_opp",
                            "home",
                            "home_opp",
                            "season",
                            "date",
                            "won",
                        ),
                    )
                ),
                "bad_date": not day,
                "bad_value": not all(
                    re.fullmatch("[0-9]{1,9}", text)
                    for text in (values[0], fields.get("season", ""))
                )
                or fields.get("won") not in ("True", "False")
                or any(
                    fields.get(name) and number(fields[name]) is None
                    for name in MEASURES
                ),
            }
            yield row, values, fields, day, next(
                (reason for reason, failed in checks.items() if failed), None
            )


def games_csv_import(t):
    return [
        (
            row["file_name"],
            row["line_no"],
            int(values[0]),
            fields["team"],
            fields["team_opp"],
            int(fields["season"]),
        )
        + (
            day,
            fields["won"] == "True",
            [number(fields.get(name)) for name in MEASURES],
        )
        for row, values, fields, day, reason in parse_csv_lines(t)
        if not reason
    ]


def games_csv_rejects(t):
    return [
        (row["file_name"], row["line_no"], reason, len(values))
        for row, values, _, _, reason in parse_csv_lines(t)
        if reason
    ]


def mirror_audit(t):
    def nan_safe_equal(left, right):
        return left == right or (left != left and right != right)

    key_counts = Counter((row["game_id"], row["team"]) for row in t["team_games"])
    rows_by_key = {(row["game_id"], row["team"]): row for row in t["team_games"]}
    games_per_day = Counter((row["team"], row["date"]) for row in rows_by_key.values())
    violations = []
    for key, row in rows_by_key.items():
        opponent_row = rows_by_key.get((row["game_id"], row["team_opp"]))
        checks = {
            "repeated": key_counts[key] > 1,
            "no_twin": opponent_row is None,
            "mirror_mismatch": opponent_row
            and not all(
                nan_safe_equal(row[f"{name}_opp"], opponent_row[name])
                for name in [*SIDE, "team"]
            ),
            "wrong_won": row["won"]
            != (
                None not in (row["total"], row["total_opp"])
                and row["total"] > row["total_opp"]
            ),
            "same_day": games_per_day[row["team"], row["date"]] > 1,
        }
        violations += [(*key, problem) for problem, failed in checks.items() if failed]
    return violations


stream_pages_to_games = parsed_games
