"""Helpers for building small synthetic team-game DataFrames and counting how often Spark evaluates them."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from courtform.operators.team_games import pack_measures

_SCHEMA = "game_id string, team string, team_opp string, home int, season int, date date, won boolean, fg double"


def make_team_game(day, team="A", season=2020, **overrides):
    """Build one team's row for the A vs. B game on ``day`` of the season. The only measure, ``fg``, equals ``day``."""
    row = {
        "game_id": f"{season}-{day:03}",
        "team": team,
        "team_opp": "B" if team == "A" else "A",
        "home": int(team == "A"),
        "season": season,
        "date": date(season or 2020, 1, 1) + timedelta(day),
        "won": (day % 3 == 0) == (team == "A"),
        "fg": float(day),
    }
    return row | overrides


def make_packed_df(spark, rows):
    return pack_measures(spark.createDataFrame(rows, _SCHEMA), ["fg"])


def track_evaluations(df):
    """Return an instrumented ``df`` and a function that reports how many times it has been evaluated."""
    row_count = df.count()
    rows_processed = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    return (
        df.mapInArrow(count_rows, df.schema),
        lambda: rows_processed.value / row_count,
    )
