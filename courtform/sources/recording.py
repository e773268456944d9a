"""A crawl source that replays recorded responses, such as those in a web archive."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    element_at,
    explode,
    lit,
    make_dt_interval,
    when,
)

from courtform.functions.vectors import array_literal
from courtform.operators.fetches import (
    RETRY_DELAYS_SECONDS,
    extract_fragment,
    with_fetch_id,
)
from courtform.runtime import limit_arrow_batch_size, filter_by_keys


@dataclass(frozen=True)
class RecordedSite:
    """Replay the ``html`` recorded in ``pages`` for each ``url`` and ``attempt``. A null or missing row is a timeout.

    Replays need no rate limiting, so one join resolves all requests and ``waits`` only offsets the attempt timestamps.
    """

    pages: DataFrame
    waits: Sequence[float] = RETRY_DELAYS_SECONDS

    def instalments(self, requests_df: DataFrame) -> list[DataFrame]:
        """Return all requests as a single batch."""
        return [requests_df]

    def attempts(self, requests_df: DataFrame) -> DataFrame:
        """Return fetch-log rows, retrying each distinct ``kind`` and ``url`` until it loads or hits the retry limit."""
        responses_df = filter_by_keys(
            self.pages.select("url", "attempt", "html"), requests_df.select("url")
        )
        candidates_df = requests_df.select(
            "kind",
            "url",
            explode(array_literal(range(1, len(self.waits) + 1), "int")).alias(
                "attempt"
            ),
        )
        joined_df = limit_arrow_batch_size(
            candidates_df.join(responses_df.hint("merge"), ["url", "attempt"], "left")
        )
        joined_df = joined_df.withColumn(
            "loaded_at", when(extract_fragment().isNotNull(), col("attempt"))
        )
        last_attempt = coalesce(
            F.min("loaded_at").over(Window.partitionBy("kind", "url")),
            lit(len(self.waits)),
        )
        attempts_df = joined_df.withColumn("last", last_attempt).filter(
            col("attempt") <= col("last")
        )
        cumulative_delay = make_dt_interval(
            secs=element_at(
                array_literal(accumulate(self.waits), "double"), col("attempt")
            )
        )
        fetched_at = (current_timestamp() + cumulative_delay).alias("fetched_at")
        return with_fetch_id(
            attempts_df.select("kind", "url", "attempt", fetched_at, "html")
        )
