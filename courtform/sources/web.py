"""Download pages. URLs are partitioned across a fixed number of connections, and each attempt is logged as a row."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from math import ceil
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from courtform.functions.elements import element_content
from courtform.operators.fetches import SELECTORS, RETRY_DELAYS_SECONDS, with_fetch_id

TIMEOUT_SECONDS = 30
# Batch size per connection; about an hour of rate-limited fetching.
PAGES_PER_INSTALMENT = 1_000

# Takes a request (a frontier row plus ``attempt``) and returns the page HTML, or None on timeout.
DownloadFn = Callable[[Mapping[str, Any]], str | None]

_ATTEMPTS_PER_BATCH = 100
_ATTEMPTS = pa.schema(
    [
        ("kind", pa.string()),
        ("url", pa.string()),
        ("attempt", pa.int32()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("html", pa.string()),
    ]
)


def http_get(request: Mapping[str, Any]) -> str | None:
    """Return the response body, even for HTTP errors, or None if the request fails. JavaScript is not executed."""
    try:
        try:
            response = urlopen(
                Request(request["url"], headers={"User-Agent": "courtform"}),
                timeout=TIMEOUT_SECONDS,
            )
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
    except (OSError, HTTPException, ValueError, LookupError):
        return None


@dataclass(frozen=True)
class Fetcher:
    """A rate-limited page fetcher that makes at most ``connections`` concurrent requests, each after a delay.

    ``waits`` holds the delay in seconds before each attempt at a URL; its length is the maximum number of attempts.
    """

    connections: int = 1
    waits: Sequence[float] = RETRY_DELAYS_SECONDS
    download: DownloadFn = http_get
    pause: Callable[[float], None] = time.sleep

    def instalments(self, requests_df: DataFrame) -> list[DataFrame]:
        """Split requests by a hash of ``name`` into batches that are written separately, limiting work lost on failure."""
        num_batches = ceil(
            requests_df.count() / (PAGES_PER_INSTALMENT * self.connections)
        )
        return [
            requests_df.where(pmod(xxhash64("name"), num_batches) == batch_idx)
            for batch_idx in range(num_batches)
        ]

    def attempts(self, requests_df: DataFrame) -> DataFrame:
        """Return fetch-log rows, retrying each ``kind`` and ``url`` until it loads or hits the retry limit.

        Every action on the result repeats the downloads, so write it once and read it back.
        """
        partitioned_df = requests_df.select("kind", "url").repartition(
            self.connections, "url"
        )
        return with_fetch_id(
            partitioned_df.mapInArrow(self._work_through, from_arrow_schema(_ATTEMPTS))
        )

    def _work_through(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        attempts = (
            attempt
            for batch in batches
            for page in batch.to_pylist()
            for attempt in self._try(page)
        )
        for chunk in batched(attempts, _ATTEMPTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _ATTEMPTS)

    def _try(self, page: dict) -> Iterator[dict]:
        for attempt, delay_seconds in enumerate(self.waits, start=1):
            self.pause(delay_seconds)
            request = {**page, "attempt": attempt}
            html = self.download(request)
            yield {**request, "fetched_at": datetime.now(UTC), "html": html}
            if element_content(html, SELECTORS[page["kind"]]) is not None:
                return
