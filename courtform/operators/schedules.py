"""Extract game results and upcoming fixtures from the monthly schedule pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    rank,
    regexp_extract,
    row_number,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from courtform.functions.grids import html_tables
from courtform.functions.text import leading_date, to_count, to_iso_date
from courtform.functions.urls import is_schedule_file
from courtform.operators.box_scores import REPEATED_HEADER_CLASSES
from courtform.runtime import limit_arrow_batch_size

SCHEDULE_TABLE_ID = "schedule"
# The leading cells of a schedule row, matched by position rather than by header.
SCHEDULE_CELLS = ("date", "visitor", "visitor_points", "host", "host_points")
FIXTURE_KEY = ["league", "season", "date", "visitor", "host", "game_no"]

_LEAGUE_SEASON_PATTERN = r"\A([^_]+)_([0-9]{4})_"


def filter_league_schedules(pages: DataFrame) -> DataFrame:
    """Keep the schedules whose names start with a league and season, and add ``league`` and ``season`` columns."""
    name = col("name")
    league, season = (
        regexp_extract(name, _LEAGUE_SEASON_PATTERN, group) for group in (1, 2)
    )
    schedules = pages.filter(
        is_schedule_file(name) & name.rlike(_LEAGUE_SEASON_PATTERN)
    )
    return schedules.withColumns({"league": league, "season": season.try_cast("int")})


def extract_scheduled_games(pages: DataFrame) -> DataFrame:
    """Return one row per ``FIXTURE_KEY``, with both teams' points and a ``played`` flag.

    ``game_no`` numbers same-day games of one matchup in page order. Games listed on several pages are deduplicated to
    the latest saved page, with ties broken by smallest name. Rows lacking a valid date or two distinct teams are dropped.
    """
    schedules = limit_arrow_batch_size(filter_league_schedules(pages))
    tables = schedules.withColumn(
        "tables", html_tables(col("html"), REPEATED_HEADER_CLASSES)
    )
    tables = tables.withColumn(
        "columns", try_element_at(map_from_entries("tables"), lit(SCHEDULE_TABLE_ID))
    )
    cells = arrays_zip(
        *(_cells_at(index).alias(name) for index, name in enumerate(SCHEDULE_CELLS))
    )
    rows = tables.select(
        "league", "season", "name", "saved_at", posexplode(cells).alias("pos", "row")
    )
    rows = rows.select("*", "row.*").withColumn("date", to_iso_date(col("date")))
    games = rows.filter(
        "date IS NOT NULL AND visitor != '' AND host != '' AND visitor != host"
    )

    page_window = Window.partitionBy(*FIXTURE_KEY[:-1], "name").orderBy("pos")
    numbered = games.repartition(*FIXTURE_KEY[:-1]).withColumn(
        "game_no", row_number().over(page_window) - 1
    )
    points = struct(
        *(to_count(col(name)).alias(name) for name in ("visitor_points", "host_points"))
    )
    latest_page_first = struct(-unix_micros("saved_at"), "name")
    deduplicated = numbered.groupBy(*FIXTURE_KEY).agg(
        min_by(points, latest_page_first).alias("points")
    )
    is_played = isnotnull("points.visitor_points") & isnotnull("points.host_points")
    return deduplicated.select(*FIXTURE_KEY, "points.*", is_played.alias("played"))


def find_open_fixtures(schedule: DataFrame, games: DataFrame) -> DataFrame:
    """Return the keys of unplayed scheduled games that also have no result in ``games``."""
    home_games = games.filter(col("home") == 1).selectExpr(
        "date", "team_opp AS visitor", "team AS host"
    )
    return (
        schedule.filter(~col("played"))
        .join(home_games, home_games.columns, "left_anti")
        .select(*FIXTURE_KEY)
    )


def standings(schedule: DataFrame) -> DataFrame:
    """Compute each team's record per league and season from the played games in ``extract_scheduled_games`` output.

    ``place`` ranks teams by win percentage, then by point differential. Teams tied on both share a rank.
    """
    sides = (
        struct(
            col(side).alias("team"),
            col(f"{side}_points").alias("scored"),
            col(f"{opponent}_points").alias("allowed"),
        )
        for side, opponent in (("host", "visitor"), ("visitor", "host"))
    )
    results = schedule.filter("played").select(
        "league", "season", inline(array(*sides))
    )
    records = results.groupBy("league", "season", "team").agg(
        count("*").alias("n_games"),
        count_if(col("scored") > col("allowed")).alias("n_wins"),
        count_if(col("scored") < col("allowed")).alias("n_losses"),
        F.sum("scored").alias("points_for"),
        F.sum("allowed").alias("points_against"),
    )
    rank_order = (col("n_wins") / col("n_games")).desc(), (
        col("points_for") - col("points_against")
    ).desc()
    return records.withColumn(
        "place",
        rank().over(Window.partitionBy("league", "season").orderBy(*rank_order)),
    )


def find_schedule_mismatches(schedule: DataFrame, line_scores: DataFrame) -> DataFrame:
    """Return scheduled games that have box scores for the same date and teams, but none with matching points.

    ``problem`` is 'different_points', or 'listed_unplayed' if the schedule has no result.
    """
    results = line_scores.filter(col("home") == 1).select(
        leading_date(col("game_id")).alias("date"),
        col("team_opp").alias("visitor"),
        col("team").alias("host"),
        array("total_opp", "total").alias("points"),
    )
    join_keys = ["date", "visitor", "host"]
    joined = schedule.join(
        results.groupBy(*join_keys).agg(collect_set("points").alias("results")),
        join_keys,
    )
    points_match = col("played") & array_contains(
        "results", array("visitor_points", "host_points")
    )
    problem = when(col("played"), "different_points").otherwise("listed_unplayed")
    return joined.filter(~points_match).select(
        *FIXTURE_KEY, "visitor_points", "host_points", problem.alias("problem")
    )


def _cells_at(index: int) -> Column:
    """Return the cells of the table column at ``index``, or an empty array if the index is out of range."""
    candidate_columns = F.filter(
        "columns", lambda column: column["first"] + column["width"] > index
    )
    return coalesce(get(candidate_columns, 0)["cells"], array())
