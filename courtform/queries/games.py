"""Queries that parse, incrementally update, export and import the team-game table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.operators import audits, parsing
from courtform.operators.team_games import pack_measures, unpack_measures
from courtform.plans import games
from courtform.runtime import new_scratch_path
from courtform.sources.datasets import load_box_score_pages, table, team_games
from courtform.sources.games_csv import read_games_csv, write_games_csv

GAME_COLUMNS = ("game_id", "team", "team_opp", "season", "date", "won", "measures")

FIRST_PARSE_AT = datetime(2023, 7, 1, tzinfo=UTC)


def pages_to_games(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse the stored pages into the wide team-game table, with two mirrored rows per valid box score."""
    return unpack_measures(parsing.pages_to_games(load_box_score_pages(spark, dataset)))


def games_append_new_pages(
    spark: SparkSession, dataset: str, first_run_at: datetime = FIRST_PARSE_AT
) -> DataFrame:
    """Return the table after three incremental runs: one on pages saved before ``first_run_at``, then two on all."""
    pages = load_box_score_pages(spark, dataset)
    folder = new_scratch_path(spark, "games")
    for run, run_pages in enumerate(
        [pages.filter(col("saved_at") < first_run_at), pages, pages], start=1
    ):
        games.append_new_pages(run_pages, folder, run)
    return games.read_games(spark, folder).select(*GAME_COLUMNS, "run")


def games_upsert_refetched(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the table from the stored pages, then upsert new and corrected box scores from the fetch log."""
    folder = new_scratch_path(spark, "games")
    games.append_new_pages(load_box_score_pages(spark, dataset), folder)
    games.upsert_refetched(table(spark, dataset, "fetch_log"), folder)
    return (
        games.read_games(spark, folder)
        .select(*GAME_COLUMNS, "fetch_id", "change")
        .fillna({"change": "unchanged"})
    )


def round_trip_games_csv(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the team-game table to CSV, read it back and return it in packed format."""
    path = new_scratch_path(spark, "games-csv")
    write_games_csv(table(spark, dataset, "team_games").drop("loaded_at"), path)
    return pack_measures(read_games_csv(spark, path))


def games_csv_export(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the rows of the CSV export with their row index."""
    return round_trip_games_csv(spark, dataset).select("row_index", *GAME_COLUMNS)


def games_csv_import(spark: SparkSession, dataset: str) -> DataFrame:
    """Import the valid lines of the legacy CSV files into one typed table."""
    return games.import_legacy_lines(
        table(spark, dataset, "game_csv_lines"), new_scratch_path(spark, "import")
    )


def games_csv_rejects(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the invalid lines of the legacy CSV files, each with its first matching rejection reason."""
    lines = table(spark, dataset, "game_csv_lines")
    return games.validate_legacy_lines(
        lines, new_scratch_path(spark, "validation")
    ).drop("line")


def mirror_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the team-games that do not belong to a consistent pair of mirrored rows."""
    return audits.find_mirror_violations(team_games(spark, dataset))
