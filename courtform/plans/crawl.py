"""Crawl jobs: discover pages, fetch them, and store the results.

The crawl folder contains ``frontier`` (pages still to fetch), ``fetch_log``, ``pages`` (the page store), and the
reports ``crawled``, ``failed_urls`` and ``failed_schedules``.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, row_number, struct
from pyspark.sql.types import StructType

from courtform.functions.urls import HOST
from courtform.layout import BOX_SCORE, INDEX, SCHEDULE
from courtform.operators.fetches import (
    get_earliest_fetches,
    find_never_loaded_urls,
    filter_successful_fetches,
    with_fragment,
)
from courtform.operators.links import (
    SEASONS,
    crawl_order,
    build_frontier,
    extract_game_links,
    extract_index_links,
    exclude_stored_pages,
    filter_by_kind,
    build_seed_urls,
)
from courtform.runtime import cached, checkpoint_to_shared_folder, filter_by_keys
from courtform.sources.recording import RecordedSite
from courtform.sources.tables import Table, publish
from courtform.sources.web import Fetcher

PageSource = Fetcher | RecordedSite

STORED_KINDS = (SCHEDULE, BOX_SCORE)

_PAGE_SCHEMA = "kind string, name string, html string, saved_at timestamp, fetch_id long, url string"
_LOG_SCHEMA = "fetch_id long, kind string, url string, attempt int, fetched_at timestamp, html string"

logger = logging.getLogger(__name__)


def pages_table(spark: SparkSession, folder: str) -> Table:
    """Return the page store table, keyed by kind and name. Only fetched pages have a ``fetch_id`` and a ``url``."""
    return Table(
        spark,
        f"{folder}/pages",
        StructType.fromDDL(_PAGE_SCHEMA),
        partition_by={"kind": "kind"},
    )


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored pages."""
    return pages_table(spark, folder).read()


def store_pages(pages: DataFrame, folder: str) -> None:
    """Append the pages that are not already stored. Stored pages are immutable."""
    spark = pages.sparkSession
    pages_table(spark, folder).append(
        exclude_stored_pages(pages, read_store(spark, folder))
    )


def store_fragments(fetches: DataFrame, folder: str) -> None:
    """Store the earliest successful fetch of each new page. Expects the cached output of ``with_fragment``."""
    valid_fetches = fetches.filter(
        col("kind").isin(*STORED_KINDS) & isnotnull("fragment")
    )
    page_columns = (
        col("fragment").alias("html"),
        col("fetched_at").alias("saved_at"),
        "fetch_id",
        "url",
    )
    store = pages_table(fetches.sparkSession, folder)
    existing_pages = filter_by_keys(store.read(), valid_fetches.select("kind", "name"))
    store.append(
        exclude_stored_pages(
            get_earliest_fetches(valid_fetches, ["kind", "name"], *page_columns),
            existing_pages,
        )
    )


def collect_pages(fetch_log: DataFrame, folder: str) -> None:
    """Store the schedules and box scores from a fetch log, and report the schedule URLs that never loaded.

    Failed pages are not stored, so the next discovery run lists them again.
    """
    with cached(
        with_fragment(fetch_log.filter(col("kind").isin(*STORED_KINDS)))
    ) as fetches:
        store_fragments(fetches, folder)
        failed_urls = publish(
            find_never_loaded_urls(fetches.filter(col("kind") == SCHEDULE)),
            f"{folder}/failed_schedules",
        )
    logger.info(
        "%d schedule URLs never loaded; they are listed in %s/failed_schedules",
        failed_urls.count(),
        folder,
    )


def discover(
    leagues: DataFrame,
    fetch_log: DataFrame,
    store: DataFrame,
    folder: str,
    seasons: Sequence[int] = SEASONS,
    host: str = HOST,
) -> DataFrame:
    """Write and return the crawl frontier: the linked pages that are not in ``store``."""
    return publish(
        build_frontier(build_seed_urls(leagues, seasons, host), fetch_log, store, host),
        f"{folder}/frontier",
    )


def fetch(wanted: DataFrame, folder: str, site: PageSource = Fetcher()) -> DataFrame:
    """Request the URLs in ``wanted``, append every attempt to the fetch log, and return those attempts."""
    attempts = checkpoint_to_shared_folder(site.attempts(wanted))
    Table(
        wanted.sparkSession, f"{folder}/fetch_log", StructType.fromDDL(_LOG_SCHEMA)
    ).append(attempts)
    return attempts


def crawl_site(
    leagues: DataFrame,
    folder: str,
    seasons: Sequence[int] = SEASONS,
    host: str = HOST,
    site: PageSource = Fetcher(),
) -> DataFrame:
    """Crawl the site once: fetch the season indexes, then the schedules not yet stored, then their box scores.

    Writes and returns ``crawled``: the linked pages that were missing, with the ``url`` that loaded. Pages with a null
    ``url`` remain pending, and ``failed_urls`` lists the indexes and schedules that failed. Pages are stored in batches,
    so restarting an interrupted crawl downloads at most one batch again.
    """
    spark = leagues.sparkSession
    index_attempts = fetch(
        build_seed_urls(leagues, seasons, host).withColumn("kind", lit(INDEX)),
        folder,
        site,
    )
    schedule_urls = _find_missing_pages(
        extract_index_links(index_attempts, host), SCHEDULE, folder
    )
    attempts = reduce(
        DataFrame.unionByName,
        _fetch_in_link_order(schedule_urls, folder, host, site),
        index_attempts,
    )
    publish(find_never_loaded_urls(with_fragment(attempts)), f"{folder}/failed_urls")

    game_urls = _find_missing_pages(
        extract_game_links(filter_by_kind(read_store(spark, folder), SCHEDULE), host),
        BOX_SCORE,
        folder,
    )
    _fetch_in_link_order(game_urls, folder, host, site)
    missing_pages = (
        schedule_urls.unionByName(game_urls).select("kind", "name").distinct()
    )
    stored_pages = read_store(spark, folder).select("kind", "name", "url")
    return publish(
        missing_pages.join(stored_pages, ["kind", "name"], "left"), f"{folder}/crawled"
    )


def _find_missing_pages(links: DataFrame, kind: str, folder: str) -> DataFrame:
    """Return the distinct URLs of linked pages that are not yet stored, each with its crawl ``order``."""
    urls = links.groupBy(lit(kind).alias("kind"), "name", "url").agg(
        F.min(crawl_order()).alias("order")
    )
    return checkpoint_to_shared_folder(
        exclude_stored_pages(urls, read_store(links.sparkSession, folder))
    )


def _fetch_in_link_order(
    urls: DataFrame, folder: str, host: str, site: PageSource
) -> list[DataFrame]:
    """Try each page's URLs in link order, store the first that loads, and return the attempts for each batch.

    The number of URLs tried per page grows exponentially with each pass, so thousands of failing URLs take only a few
    dozen passes. Links that would resolve to another host, such as '@elsewhere/', are never requested.
    """
    spark = urls.sparkSession
    pending_urls = urls.filter(col("url").startswith(f"{host}/"))
    num_tried = 0
    attempts = []
    url_rank = row_number().over(Window.partitionBy("name").orderBy("order"))
    while not pending_urls.isEmpty():
        urls_per_page = max(1, num_tried // 2)
        requests = checkpoint_to_shared_folder(
            pending_urls.withColumn("place", url_rank).filter(
                col("place") <= urls_per_page
            )
        )
        for batch in site.instalments(requests):
            attempts.append(fetch(batch, folder, site))
            _store_first_linked(attempts[-1], batch, folder)
        pending_urls = checkpoint_to_shared_folder(
            exclude_stored_pages(
                pending_urls.join(requests, "url", "left_anti"),
                read_store(spark, folder),
            )
        )
        num_tried += urls_per_page
    return attempts


def _store_first_linked(attempts: DataFrame, requests: DataFrame, folder: str) -> None:
    successful_fetches = filter_successful_fetches(attempts, *STORED_KINDS).join(
        requests.select("url", "place"), "url"
    )
    page = struct(
        col("fragment").alias("html"),
        col("fetched_at").alias("saved_at"),
        "fetch_id",
        "url",
    )
    first_linked_pages = successful_fetches.groupBy("kind", "name").agg(
        min_by(page, "place").alias("page")
    )
    pages_table(attempts.sparkSession, folder).append(
        first_linked_pages.select("kind", "name", "page.*")
    )
