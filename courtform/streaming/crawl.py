"""Streaming jobs over the fetch log that maintain the page store, the crawl frontier and hourly health metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from courtform.functions.markup import anchor_hrefs
from courtform.functions.urls import (
    HOST,
    is_game_link,
    page_name_from_url,
    build_site_url,
)
from courtform.layout import BOX_SCORE, INDEX, SCHEDULE
from courtform.operators.fetches import (
    compute_hourly_health,
    filter_successful_fetches,
    with_fragment,
    select_attempt_metadata,
)
from courtform.plans.crawl import STORED_KINDS, store_fragments
from courtform.runtime import cached, checkpoint_to_shared_folder, filter_by_keys
from courtform.sources.tables import Table
from courtform.streaming.runner import writer_for

_PAGE_KEY = ["kind", "name"]
_FAILURES_SCHEMA = "fetch_id long, kind string, url string, attempt int, fetched_at timestamp, name string, timed_out boolean"
_FRONTIER_SCHEMA = "kind string, name string, discovered_at timestamp, status string"
_HEALTH_SCHEMA = "kind string, hour_start timestamp, n_attempts long, n_timeouts long, n_retries long, n_given_up long"
# Weeks since the Unix epoch, so that a row's partition does not depend on the time zone.
_EPOCH_WEEK_EXPR = "unix_seconds({}) div 604800"


def failures_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of fetches that produced no usable content."""
    by_week = {"week": _EPOCH_WEEK_EXPR.format("fetched_at")}
    return Table(
        spark,
        f"{folder}/failed_fetches",
        StructType.fromDDL(_FAILURES_SCHEMA),
        ["fetch_id"],
        by_week,
        "fetch_id",
    )


def frontier_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of discovered pages and their crawl status."""
    return Table(
        spark,
        f"{folder}/live_frontier",
        StructType.fromDDL(_FRONTIER_SCHEMA),
        _PAGE_KEY,
        {"kind": "kind"},
        "name",
    )


def health_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of hourly fetch attempt counts."""
    by_week = {"week": _EPOCH_WEEK_EXPR.format("hour_start")}
    return Table(
        spark,
        f"{folder}/fetch_health",
        StructType.fromDDL(_HEALTH_SCHEMA),
        ["kind", "hour_start"],
        by_week,
    )


def store_fetches(fetch_log_df: DataFrame, folder: str) -> DataStreamWriter:
    """Write the first usable version of each page to the page store, and failed fetches to the failures table."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(with_fragment(batch_df)) as fetches_df:
            store_fragments(fetches_df, folder)
            failed_df = (
                fetches_df.filter(isnull("fragment"))
                .drop("fragment")
                .dropDuplicates(["fetch_id"])
            )
            failures_table(batch_df.sparkSession, folder).upsert(failed_df)

    return writer_for(
        fetch_log_df.filter(col("kind").isin(*STORED_KINDS)), folder, "pages"
    ).foreachBatch(write_batch)


def track_frontier(
    fetch_log_df: DataFrame, page_store_df: DataFrame, folder: str, host: str = HOST
) -> DataStreamWriter:
    """Maintain each linked page's ``discovered_at`` and ``status``: 'stored', 'fetched' or 'pending'.

    Link events and fetch events share the page key and are aggregated with ``min`` and ``bool_or``.
    Both are unaffected by duplicates and event order, so a page may be fetched before it is discovered.
    ``page_store_df`` holds the pages that were stored before the stream started.
    """
    events_df = (
        filter_successful_fetches(fetch_log_df, INDEX, *STORED_KINDS)
        .select(inline(_extract_frontier_events(host)))
        .filter(col("kind") != INDEX)
    )
    pages_df = events_df.groupBy(*_PAGE_KEY).agg(
        F.min("linked_at").alias("discovered_at"),
        bool_or(isnull("linked_at")).alias("fetched"),
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        discovered_df = checkpoint_to_shared_folder(
            batch_df.filter(isnotnull("discovered_at"))
        )
        stored_df = filter_by_keys(
            page_store_df.select(*_PAGE_KEY), discovered_df.select(*_PAGE_KEY)
        ).withColumn("stored", lit(True))
        status = (
            when(col("stored"), "stored")
            .when(col("fetched"), "fetched")
            .otherwise("pending")
        )
        updates_df = discovered_df.join(stored_df, _PAGE_KEY, "left").select(
            *_PAGE_KEY, "discovered_at", status.alias("status")
        )
        frontier_table(batch_df.sparkSession, folder).upsert(updates_df)

    return (
        writer_for(pages_df, folder, "live_frontier")
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def track_health(fetch_log_df: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain hourly attempt counts, deduplicated by ``fetch_id``. Late attempts update their event-time hour."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        health_table(batch_df.sparkSession, folder).upsert(batch_df)

    hourly_counts_df = compute_hourly_health(
        select_attempt_metadata(fetch_log_df).dropDuplicates(["fetch_id"])
    )
    return (
        writer_for(hourly_counts_df, folder, "fetch_health")
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def _extract_frontier_events(host: str) -> Column:
    """Build a successful fetch's events: one per linked page, plus one for the fetched page with null ``linked_at``."""
    is_index_page = col("kind") == INDEX

    def should_follow(href: Column) -> Column:
        return when(is_index_page, href != "").otherwise(is_game_link(href))

    def to_link_event(href: Column) -> Column:
        return struct(
            when(is_index_page, SCHEDULE).otherwise(BOX_SCORE).alias("kind"),
            page_name_from_url(build_site_url(href, host)).alias("name"),
            col("fetched_at").alias("linked_at"),
        )

    hrefs = when(col("kind") != BOX_SCORE, anchor_hrefs(col("fragment"))).otherwise(
        array()
    )
    fetch_event = struct("kind", "name", lit(None).cast("timestamp").alias("linked_at"))
    return array_append(
        transform(F.filter(hrefs, should_follow), to_link_event), fetch_event
    )
