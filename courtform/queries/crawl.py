"""Queries about the crawl: fetches, links, the page store and missing pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, isnotnull, octet_length, sha2, when

from courtform.functions.vectors import array_literal
from courtform.operators import crawl_reports, fetches, links
from courtform.plans import crawl
from courtform.runtime import new_scratch_path, spread
from courtform.sources.datasets import load_stored_pages, table
from courtform.sources.page_files import read_page_files, write_page_files
from courtform.sources.recording import RecordedSite


def html_digest(html: str = "html") -> Column:
    """Return a page's SHA-256 hash, used in query results instead of the full HTML."""
    return sha2(html, 256).alias("html_sha256")


def create_seeded_store(spark: SparkSession, dataset: str) -> str:
    """Create a job folder whose page store is seeded with the dataset's stored pages, and return its path."""
    folder = new_scratch_path(spark, "crawl")
    crawl.store_pages(spread(load_stored_pages(spark, dataset), "name"), folder)
    return folder


def collect_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Add the fetch log's schedules and box scores to the existing pages, and return the resulting page store."""
    folder = create_seeded_store(spark, dataset)
    crawl.collect_pages(table(spark, dataset, "fetch_log"), folder)
    return crawl.read_store(spark, folder).select(
        "kind", "name", html_digest(), "fetch_id"
    )


def crawl_frontier(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the frontier written for the fetcher: schedules and box scores that are linked but not stored."""
    leagues = table(spark, dataset, "leagues")
    fetch_log = table(spark, dataset, "fetch_log")
    return crawl.discover(
        leagues,
        fetch_log,
        load_stored_pages(spark, dataset),
        new_scratch_path(spark, "discovery"),
    )


def fetch_frontier_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Fetch the frontier from the dataset's recorded site, and return every attempt with its wait time and status."""
    site = RecordedSite(table(spark, dataset, "site_pages"))
    attempts = fetches.with_fragment(
        crawl.fetch(
            crawl_frontier(spark, dataset), new_scratch_path(spark, "fetch"), site
        )
    )
    wait = element_at(array_literal(site.waits, "int"), col("attempt")).alias(
        "wait_seconds"
    )
    status = (
        when(isnotnull("fragment"), "ok")
        .when(col("timed_out"), "timeout")
        .otherwise("no_fragment")
    )
    return attempts.select(
        "kind",
        "name",
        "url",
        "attempt",
        wait,
        status.alias("status"),
        html_digest("fragment"),
    )


def crawl_site(spark: SparkSession, dataset: str) -> DataFrame:
    """Run a full crawl of the recorded site, and return the previously missing pages with their URL and HTML hash."""
    folder = create_seeded_store(spark, dataset)
    site = RecordedSite(table(spark, dataset, "site_pages"))
    crawled = crawl.crawl_site(table(spark, dataset, "leagues"), folder, site=site)
    fetched = (
        crawl.read_store(spark, folder)
        .filter(isnotnull("url"))
        .select("kind", "name", html_digest())
    )
    return crawled.join(fetched, ["kind", "name"], "left")


def page_folder_scan(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the pages as files, load them back, and return the resulting page store."""
    folder = new_scratch_path(spark, "page-files")
    write_page_files(
        spread(load_stored_pages(spark, dataset), "name"), f"{folder}/files"
    )
    crawl.store_pages(read_page_files(spark, f"{folder}/files"), folder)
    size = octet_length("html").cast("bigint").alias("n_bytes")
    return crawl.read_store(spark, folder).select("kind", "name", size, html_digest())


def seed_urls(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the index URL of every league and season, with its attempt count and whether it has loaded."""
    return links.with_seed_status(
        links.build_seed_urls(table(spark, dataset, "leagues")),
        table(spark, dataset, "fetch_log"),
    )


def page_fragments(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the HTML fragment extracted from each fetched page, or null where the fetch failed."""
    fragments = fetches.with_fragment(table(spark, dataset, "fetch_log"))
    return fragments.select("fetch_id", "kind", "fragment").dropDuplicates(["fetch_id"])


def page_titles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the title of every fetched page, which helps identify error pages."""
    return fetches.extract_titles(table(spark, dataset, "fetch_log"))


def page_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Return every anchor of every stored schedule, in document order."""
    return links.extract_anchors(table(spark, dataset, "standings_pages"))


def schedule_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the monthly schedules linked from each season index, and whether they are stored."""
    index_links = links.extract_index_links(
        table(spark, dataset, "fetch_log")
    ).withColumnRenamed("source", "index_url")
    return links.with_stored_flag(index_links, table(spark, dataset, "standings_pages"))


def box_score_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Return every box-score URL in the stored schedules, with its link count and whether its page is stored."""
    return crawl_reports.build_link_catalogue(load_stored_pages(spark, dataset))


def failed_fetches(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the URLs that never returned a usable page."""
    return fetches.find_never_loaded_urls(
        fetches.with_fragment(table(spark, dataset, "fetch_log"))
    )


def crawl_coverage(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the linked box scores that are stored, fetched and pending, per league and season."""
    return crawl_reports.compute_crawl_coverage(
        load_stored_pages(spark, dataset), table(spark, dataset, "fetch_log")
    )


def stale_schedules(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the games that the crawl misses because their schedule was stored before they were played."""
    return crawl_reports.find_missed_games(
        load_stored_pages(spark, dataset), table(spark, dataset, "fetch_log")
    )


def page_name_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the file names shared by multiple box-score URLs. The store can keep only one page per name."""
    return crawl_reports.find_name_collisions(table(spark, dataset, "standings_pages"))


def crawl_reachability(spark: SparkSession, dataset: str) -> DataFrame:
    """Report which season indexes each stored page is reachable from."""
    seeds = links.build_seed_urls(table(spark, dataset, "leagues"))
    return crawl_reports.reachability(
        seeds, table(spark, dataset, "fetch_log"), load_stored_pages(spark, dataset)
    )


def approx_distinct_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the number of distinct box scores linked from the schedules, per season and overall."""
    return crawl_reports.estimate_crawl_size(table(spark, dataset, "standings_pages"))
