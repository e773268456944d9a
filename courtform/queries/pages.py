"""Queries that extract tables and stats from the stored box scores and schedules and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import box_scores, page_reports, parsing, schedules
from courtform.plans import games
from courtform.runtime import new_scratch_path
from courtform.sources.datasets import load_box_score_pages, table


def html_table_cells(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the data cells of every HTML table that has an id."""
    return box_scores.extract_table_cells(load_box_score_pages(spark, dataset))


def line_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract each game's teams, final score, home team and winner."""
    return box_scores.line_scores(load_box_score_pages(spark, dataset))


def stat_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract all player and team stats from the basic and advanced tables as numeric values in long format."""
    return box_scores.extract_stat_cells(load_box_score_pages(spark, dataset)).drop(
        "text"
    )


def game_calendar(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract each game's date from its file name and its season from the page navigation."""
    pages = box_scores.filter_game_pages(load_box_score_pages(spark, dataset))
    return box_scores.with_calendar(pages).select("game_id", "date", "season")


def schedule_games(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract results and unplayed fixtures from the stored schedules, including games without a box score."""
    return schedules.extract_scheduled_games(table(spark, dataset, "standings_pages"))


def league_standings(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute standings per league and season from the results in the stored schedules."""
    return schedules.standings(schedule_games(spark, dataset))


def schedule_contradictions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return scheduled games whose box score result differs from the schedule or is missing from it."""
    return schedules.find_schedule_mismatches(
        schedule_games(spark, dataset), line_scores(spark, dataset)
    )


def team_summaries(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the team total and the maximum player value of each stat, per game and team."""
    return box_scores.team_summaries(load_box_score_pages(spark, dataset))


def conform_stats(spark: SparkSession, dataset: str) -> DataFrame:
    """Conform each team summary to the stat list of the first game and report mismatches."""
    pages = load_box_score_pages(spark, dataset)
    stats = parsing.infer_stat_list(pages)
    games.freeze_stat_list(spark, stats, new_scratch_path(spark, "stat-list"))
    return parsing.conform_to_stats(pages, stats)


def stat_schema_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Report stat columns that are added, removed or reordered between seasons."""
    return page_reports.detect_schema_drift(load_box_score_pages(spark, dataset))


def rejected_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the box scores that fail validation, each with its first matching rejection reason."""
    return games.validate_pages(
        load_box_score_pages(spark, dataset), new_scratch_path(spark, "validation")
    ).drop("html")


def coerced_cell_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the kinds of text that are silently lost when stat cells are cast to numbers."""
    return page_reports.count_coerced_cells(load_box_score_pages(spark, dataset))


def totals_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Return team totals that do not match the sum of the player values or the line score."""
    return page_reports.find_unreconciled_totals(load_box_score_pages(spark, dataset))
