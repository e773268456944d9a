"""Queries that replay a dataset through the streaming jobs in arrival order and return the output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from courtform.layout import GAME_KEY
from courtform.plans.crawl import read_store
from courtform.plans.games import read_games
from courtform.plans.prediction import train_for_newest_season
from courtform.queries.crawl import html_digest, create_seeded_store
from courtform.queries.games import GAME_COLUMNS
from courtform.runtime import new_scratch_path
from courtform.sources.datasets import (
    load_box_score_pages,
    load_stored_pages,
    table,
    team_games,
)
from courtform.streaming import crawl, games
from courtform.streaming.runner import replay


def stream_page_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the fetch log into the page store and return the store, deduplicated by page name."""
    folder = create_seeded_store(spark, dataset)
    replay(
        table(spark, dataset, "fetch_log"),
        "fetched_at",
        lambda log: crawl.store_fetches(log, folder),
    )
    is_new = isnotnull("fetch_id").alias("is_new")
    return read_store(spark, folder).select(
        "kind", "name", is_new, "fetch_id", html_digest()
    )


def stream_frontier(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the crawl frontier: each linked page's discovery time and status (stored, fetched or pending)."""
    folder = new_scratch_path(spark, "stream")
    store = load_stored_pages(spark, dataset)
    replay(
        table(spark, dataset, "fetch_log"),
        "fetched_at",
        lambda log: crawl.track_frontier(log, store, folder),
    )
    return crawl.frontier_table(spark, folder).read()


def stream_fetch_health(spark: SparkSession, dataset: str) -> DataFrame:
    """Count fetch attempts, timeouts and retries per hour and page kind."""
    folder = new_scratch_path(spark, "stream")
    replay(
        table(spark, dataset, "fetch_log"),
        "fetched_at",
        lambda log: crawl.track_health(log, folder),
    )
    return crawl.health_table(spark, folder).read()


def stream_pages_to_games(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the team-game table by streaming the pages in the order they were saved."""
    folder = new_scratch_path(spark, "stream")
    replay(
        load_box_score_pages(spark, dataset),
        "saved_at",
        lambda pages: games.parse_arrivals(pages, folder),
    )
    return read_games(spark, folder).select(*GAME_COLUMNS)


def stream_next_game_labels(spark: SparkSession, dataset: str) -> DataFrame:
    """Label each team-game as results arrive, correcting the labels affected by late-arriving games."""
    folder = new_scratch_path(spark, "stream")
    results = team_games(spark, dataset).drop("measures")
    replay(results, "loaded_at", lambda stream: games.label_arrivals(stream, folder))
    return (
        games.labels_table(spark, folder)
        .read()
        .select(*GAME_KEY, "label_game_id", "target")
    )


def stream_rolling_form(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the latest rolling form per team and season, updated incrementally as results arrive."""
    folder = new_scratch_path(spark, "stream")
    replay(
        team_games(spark, dataset),
        "loaded_at",
        lambda stream: games.track_form(stream, folder),
    )
    return (
        games.current_form_table(spark, folder)
        .read()
        .select("team", "season", "n_games", "game_id", "date", "form")
    )


def stream_predictions(spark: SparkSession, dataset: str) -> DataFrame:
    """Score the latest season's games as they arrive, using a model trained on earlier seasons."""
    folder = new_scratch_path(spark, "stream")
    history = team_games(spark, dataset)
    season = train_for_newest_season(history, folder)
    replay(
        history,
        "loaded_at",
        lambda stream: games.predict_arrivals(stream, folder, season),
    )
    return games.read_live_predictions(spark, folder)
