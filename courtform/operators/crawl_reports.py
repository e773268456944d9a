"""Crawl reports on linked, stored and missed pages.

Nearly every schedule links to the same few pages, which skews the join keys. Links are therefore aggregated before
joining where possible, and the remaining joins are structured so that Spark's skew join optimization applies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    when,
)

from courtform.layout import BOX_SCORE, SCHEDULE
from courtform.operators.fetches import get_latest_fetches, filter_successful_fetches
from courtform.operators.links import (
    crawl_order,
    extract_game_links,
    extract_linked_game_names,
    filter_by_kind,
    extract_seed_index_links,
    with_stored_flag,
)
from courtform.operators.schedules import filter_league_schedules
from courtform.runtime import checkpoint_to_shared_folder

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def build_link_catalogue(store: DataFrame) -> DataFrame:
    """Return each linked box-score URL with its link count, source page count and ``stored`` flag."""
    link_counts = (
        extract_game_links(filter_by_kind(store, SCHEDULE))
        .groupBy("url", "name")
        .agg(count("*").alias("n_links"), count_distinct("source").alias("n_pages"))
    )
    return with_stored_flag(link_counts, filter_by_kind(store, BOX_SCORE))


def compute_crawl_coverage(store: DataFrame, log: DataFrame) -> DataFrame:
    """Count the linked box scores that are stored, fetched but not stored, or pending, per league and season."""
    schedules = filter_league_schedules(filter_by_kind(store, SCHEDULE))
    linked = schedules.select(
        "league",
        "season",
        explode(extract_linked_game_names(col("html"))).alias("name"),
    ).distinct()
    stored = filter_by_kind(store, BOX_SCORE).select("name", lit(True).alias("stored"))
    fetched = filter_successful_fetches(log, BOX_SCORE).select(
        "name", lit(False).alias("stored")
    )
    # Checkpoint first: Spark only splits a skewed key if the other join side is not the direct output of an aggregate.
    page_status = checkpoint_to_shared_folder(
        stored.unionByName(fetched).groupBy("name").agg(F.max("stored").alias("stored"))
    )
    status_counts = (
        linked.join(page_status, "name", "left")
        .groupBy("league", "season")
        .agg(
            count("*").alias("n_linked"),
            count_if("stored").alias("n_stored"),
            count_if(~col("stored")).alias("n_fetched"),
            count_if(isnull("stored")).alias("n_pending"),
        )
    )
    schedule_counts = schedules.groupBy("league", "season").agg(
        count("*").alias("n_schedules")
    )
    return schedule_counts.join(status_counts, ["league", "season"], "left").fillna(0)


def find_missed_games(store: DataFrame, log: DataFrame) -> DataFrame:
    """Find games linked in a schedule's latest fetch but not in its older stored copy, which is never refreshed."""
    fetches = filter_successful_fetches(log, SCHEDULE).withColumn(
        "games_now", extract_linked_game_names(col("fragment"))
    )
    latest_fetches = get_latest_fetches(
        fetches, ["name"], "fetch_id", "fetched_at", "games_now"
    )
    stored = filter_by_kind(store, SCHEDULE).select(
        "name", "saved_at", extract_linked_game_names(col("html")).alias("games_then")
    )
    missed_games = (
        stored.join(latest_fetches, "name")
        .filter(col("fetched_at") > col("saved_at"))
        .select(
            col("name").alias("schedule_name"),
            explode(array_except("games_now", "games_then")).alias("game_name"),
            "fetch_id",
        )
    )
    return with_stored_flag(missed_games, filter_by_kind(store, BOX_SCORE), "game_name")


def find_name_collisions(schedules: DataFrame) -> DataFrame:
    """Find page names shared by multiple box-score URLs, with the URL the crawler keeps and the ones it drops."""
    urls = (
        extract_game_links(schedules)
        .groupBy("name", "url")
        .agg(F.min(crawl_order()).alias("first_seen"))
    )
    urls_by_name = urls.groupBy("name").agg(
        count("*").alias("n_urls"),
        min_by("url", "first_seen").alias("kept_url"),
        collect_list("url").alias("urls"),
    )
    dropped_urls = sort_array(array_remove("urls", col("kept_url")))
    return urls_by_name.filter(col("n_urls") > 1).select(
        "name", "n_urls", "kept_url", dropped_urls.alias("lost_urls")
    )


def reachability(seed_urls: DataFrame, log: DataFrame, store: DataFrame) -> DataFrame:
    """Return how many seeds reach each stored page, and the first in URL order. Orphan pages have zero seeds."""
    seed_links = (
        extract_seed_index_links(seed_urls, log)
        .selectExpr("source AS seed", "name AS source")
        .distinct()
    )
    schedules = filter_by_kind(store, SCHEDULE)
    self_links = schedules.select(
        col("name").alias("source"), lit(SCHEDULE).alias("kind"), "name"
    )
    game_links = extract_game_links(schedules).withColumn("kind", lit(BOX_SCORE))
    reachable_pages = (
        self_links.unionByName(game_links.select(*self_links.columns))
        .join(seed_links, "source")
        .groupBy("kind", "name")
        .agg(count_distinct("seed").alias("n_seeds"), F.min("seed").alias("first_seed"))
    )
    return (
        store.select("kind", "name")
        .join(reachable_pages, ["kind", "name"], "left")
        .fillna({"n_seeds": 0})
    )


def estimate_crawl_size(schedules: DataFrame) -> DataFrame:
    """Count links and estimate distinct box scores per season, plus an 'all' row from the merged HLL sketches."""
    season = regexp_extract("source", r"\A[^_]*_([0-9]{4})_", 1)
    season_sketches = (
        extract_game_links(schedules)
        .groupBy(when(season == "", "unknown").otherwise(season).alias("season"))
        .agg(
            count("*").alias("n_links"),
            hll_sketch_agg("name", HLL_PRECISION_BITS).alias("names"),
        )
    )
    estimates = season_sketches.rollup("season").agg(
        F.sum("n_links").alias("n_links"),
        hll_sketch_estimate(hll_union_agg("names")).alias("n_names"),
    )
    return estimates.select(
        coalesce("season", lit("all")).alias("scope"), "n_links", "n_names"
    )
