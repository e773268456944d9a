"""Crawl traversal from season indexes to schedules to box scores, implemented as joins over link tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_distinct,
    explode,
    format_string,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
)

from courtform.functions.markup import anchor_hrefs
from courtform.functions.urls import (
    HOST,
    is_game_link,
    is_schedule_file,
    page_name_from_url,
    build_site_url,
)
from courtform.functions.vectors import array_literal
from courtform.layout import BOX_SCORE, INDEX, SCHEDULE
from courtform.operators.fetches import get_latest_fetches, filter_successful_fetches

SEASONS = range(2018, 2026)


def build_seed_urls(
    leagues: DataFrame, seasons: Sequence[int] = SEASONS, host: str = HOST
) -> DataFrame:
    """Build the index page URL for every league and season."""
    path = format_string("/leagues/%s_%d_games.html", "league", "season")
    league_seasons = leagues.select(
        "league", explode(array_literal(seasons, "int")).alias("season")
    )
    return league_seasons.withColumn("url", build_site_url(path, host))


def with_seed_status(seed_urls: DataFrame, log: DataFrame) -> DataFrame:
    """Add each seed URL's attempt count and whether any attempt loaded the page."""
    attempt_stats = (
        log.filter(col("kind") == INDEX)
        .groupBy("url")
        .agg(
            count_distinct("fetch_id").alias("n_attempts"),
            bool_or(isnotnull("html")).alias("loaded"),
        )
    )
    status = seed_urls.join(attempt_stats, "url", "left").fillna(
        {"n_attempts": 0, "loaded": False}
    )
    return status.select(*seed_urls.columns, "n_attempts", "loaded")


def extract_anchors(pages: DataFrame) -> DataFrame:
    """Return one row per anchor, with the page's ``name``, the anchor's ``pos`` in document order and its ``href``."""
    return pages.select(
        "name", posexplode(anchor_hrefs(col("html"))).alias("pos", "href")
    )


def extract_index_links(log: DataFrame, host: str = HOST) -> DataFrame:
    """Extract schedule links from the latest successful fetch of each index page, with its URL as ``source``."""
    fetches = filter_successful_fetches(log, INDEX).withColumn(
        "hrefs", anchor_hrefs(col("fragment"))
    )
    latest_fetches = get_latest_fetches(fetches, ["url"], "hrefs")
    anchors = latest_fetches.select(
        col("url").alias("source"), posexplode("hrefs").alias("pos", "href")
    )
    return _resolve_links(anchors.filter(col("href") != ""), host)


def extract_game_links(schedules: DataFrame, host: str = HOST) -> DataFrame:
    """Extract box-score links from each stored schedule, with its name as ``source``."""
    anchors = extract_anchors(
        schedules.filter(is_schedule_file(col("name")))
    ).withColumnRenamed("name", "source")
    return _resolve_links(anchors.filter(is_game_link(col("href"))), host)


def extract_linked_game_names(html: Column, host: str = HOST) -> Column:
    """Return the distinct page names of the box scores linked from a schedule."""
    game_hrefs = F.filter(anchor_hrefs(html), is_game_link)
    return array_distinct(
        transform(
            game_hrefs, lambda href: page_name_from_url(build_site_url(href, host))
        )
    )


def extract_seed_index_links(
    seed_urls: DataFrame, log: DataFrame, host: str = HOST
) -> DataFrame:
    """Return the ``extract_index_links`` rows whose source is a seed URL."""
    return extract_index_links(log, host).join(
        seed_urls.select(col("url").alias("source")), "source", "left_semi"
    )


def crawl_order() -> Column:
    """Return the sort key for following links, which also breaks ties between URLs that share a page name."""
    return struct("source", "pos")


def build_frontier(
    seed_urls: DataFrame, log: DataFrame, store: DataFrame, host: str = HOST
) -> DataFrame:
    """Return the ``kind``, ``name`` and first ``url`` of every linked page that is not yet stored."""
    schedule_links = extract_seed_index_links(seed_urls, log, host).withColumn(
        "kind", lit(SCHEDULE)
    )
    game_links = extract_game_links(filter_by_kind(store, SCHEDULE), host).withColumn(
        "kind", lit(BOX_SCORE)
    )
    linked_pages = (
        schedule_links.unionByName(game_links)
        .groupBy("kind", "name")
        .agg(min_by("url", crawl_order()).alias("url"))
    )
    return exclude_stored_pages(linked_pages, store)


def filter_by_kind(store: DataFrame, kind: str) -> DataFrame:
    """Return the stored pages of the given kind, without the ``kind`` column."""
    return store.filter(col("kind") == kind).drop("kind")


def exclude_stored_pages(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Drop the rows whose ``kind`` and ``name`` are already in the store."""
    return pages.join(store.select("kind", "name"), ["kind", "name"], "left_anti")


def with_stored_flag(
    df: DataFrame, pages: DataFrame, name_column: str = "name"
) -> DataFrame:
    """Add a ``stored`` flag for whether the page in ``name_column`` exists in ``pages``, whose names must be unique."""
    stored_names = pages.select(
        col("name").alias(name_column), lit(True).alias("stored")
    )
    return df.join(stored_names, name_column, "left").select(
        *df.columns, isnotnull("stored").alias("stored")
    )


def _resolve_links(anchors: DataFrame, host: str) -> DataFrame:
    url = build_site_url(col("href"), host)
    return anchors.select(
        "source", "pos", url.alias("url"), page_name_from_url(url).alias("name")
    )
