"""Transformations on the fetch log, which records the result of each fetch attempt.

A fetch is *successful* if its page contains the target element, even an empty one. A URL can have any number of
attempts, so versions are always selected with aggregates that support partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    xxhash64,
)

from courtform.functions.elements import inner_html
from courtform.functions.markup import page_title
from courtform.functions.urls import page_name_from_url
from courtform.layout import BOX_SCORE, INDEX, SCHEDULE
from courtform.runtime import limit_arrow_batch_size

# CSS selector of the element to extract from each page kind.
SELECTORS = {
    INDEX: "#content .filter",
    SCHEDULE: "#all_schedule",
    BOX_SCORE: "#content",
}
# Delay before each attempt to fetch a URL.
RETRY_DELAYS_SECONDS = (3, 6, 9)
MAX_ATTEMPTS = len(RETRY_DELAYS_SECONDS)

_SECONDS_PER_HOUR = 3600


def extract_fragment() -> Column:
    """Extract the target element from ``html`` using the selector for its ``kind``; null if the fetch failed."""
    selectors = create_map(*(lit(item) for pair in SELECTORS.items() for item in pair))
    return inner_html(col("html"), try_element_at(selectors, "kind"))


def with_fetch_id(attempts: DataFrame) -> DataFrame:
    """Convert new attempts to fetch-log rows by prepending a hashed ``fetch_id``."""
    return attempts.select(
        xxhash64("kind", "url", "attempt", "fetched_at").alias("fetch_id"), "*"
    )


def with_fragment(log: DataFrame) -> DataFrame:
    """Replace ``html`` with ``fragment`` (null for a failed fetch) and add the page's ``name`` and ``timed_out``."""
    return (
        limit_arrow_batch_size(log)
        .withColumns(
            {
                "name": page_name_from_url(col("url")),
                "timed_out": col("html").isNull(),
                "fragment": extract_fragment(),
            }
        )
        .drop("html")
    )


def filter_successful_fetches(log: DataFrame, *kinds: str) -> DataFrame:
    """Return the successful fetches of the given page kinds, with their fragments."""
    loaded = log.filter(col("kind").isin(*kinds) & col("html").isNotNull())
    return with_fragment(loaded).filter(col("fragment").isNotNull())


def fetch_order() -> Column:
    """Return the sort key that orders fetches chronologically, breaking ties by ``fetch_id``."""
    return struct("fetched_at", "fetch_id")


def get_earliest_fetches(
    fetches: DataFrame, keys: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Return ``columns`` from the earliest fetch for each key."""
    earliest = min_by(struct(*columns), fetch_order())
    return (
        fetches.groupBy(*keys).agg(earliest.alias("chosen")).select(*keys, "chosen.*")
    )


def get_latest_fetches(
    fetches: DataFrame, keys: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Return ``columns`` from the latest fetch for each key."""
    latest = max_by(struct(*columns), fetch_order())
    return fetches.groupBy(*keys).agg(latest.alias("chosen")).select(*keys, "chosen.*")


def extract_titles(log: DataFrame) -> DataFrame:
    """Return the title of every loaded page. Deduplicates after dropping ``html``, so the HTML is not shuffled."""
    loaded = log.filter(col("html").isNotNull())
    return loaded.select(
        "fetch_id", "url", page_title(col("html")).alias("title")
    ).distinct()


def find_never_loaded_urls(fetches: DataFrame) -> DataFrame:
    """Find URLs with no successful fetch and count their failures by type. Expects ``with_fragment`` output."""
    timed_out = col("timed_out")
    attempts = fetches.select(
        "kind",
        "url",
        "fetch_id",
        "attempt",
        "fetched_at",
        timed_out,
        col("fragment").isNotNull().alias("usable"),
    ).distinct()
    url_stats = attempts.groupBy("kind", "url").agg(
        bool_or("usable").alias("loaded"),
        count_if(timed_out).alias("n_timeouts"),
        count_if(~timed_out).alias("n_unusable"),
        _count_abandoned(),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return url_stats.filter(~col("loaded")).drop("loaded")


def select_attempt_metadata(log: DataFrame) -> DataFrame:
    """Select each attempt's metadata and a ``timed_out`` flag, omitting the URL and HTML."""
    return log.select(
        "fetch_id", "kind", "attempt", "fetched_at", isnull("html").alias("timed_out")
    )


def compute_hourly_health(attempts: DataFrame) -> DataFrame:
    """Count attempts, timeouts, retries and abandoned requests per page kind and UTC hour. Expects distinct rows."""
    epoch_seconds = unix_seconds("fetched_at")
    hour_start = timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, _SECONDS_PER_HOUR)
    )
    return attempts.groupBy("kind", hour_start.alias("hour_start")).agg(
        count("*").alias("n_attempts"),
        count_if("timed_out").alias("n_timeouts"),
        count_if(col("attempt") > 1).alias("n_retries"),
        _count_abandoned(),
    )


def _count_abandoned() -> Column:
    return count_if(col("timed_out") & (col("attempt") >= MAX_ATTEMPTS)).alias(
        "n_given_up"
    )
