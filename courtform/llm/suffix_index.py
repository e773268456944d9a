"""An incremental index of sparse suffix arrays, built one batch of texts at a time.

A *window* is a ``min_bytes``-byte substring of one text. Each window samples one suffix that starts inside it, using a
minimizer of its own bytes, so identical windows sample the suffix at the same offset. Only sampled suffixes are
indexed, about one in ``min_bytes / 2``, yet every repeated window produces two suffixes with the same first
``PREFIX_BYTES`` bytes. A *span* is the run of consecutive windows that sample the same suffix.

Each new batch gets its own suffix array: a table of its sampled suffixes, sorted lexicographically by that prefix. The
array is checked for duplicate prefixes and merge-joined with the existing levels to find matches. It then becomes a
level, and levels with the same number of batches are merged as in a binary counter, so the number of levels stays
logarithmic (Bentley and Saxe, 1980).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from courtform.llm.ragged import Ragged, find_run_starts
from courtform.llm.tasks import iter_text_chunks
from courtform.llm.words import GOLDEN_RATIO, sliding_uint64
from courtform.llm.workspace import write_table
from courtform.runtime import resolve_hadoop_path

PREFIX_BYTES = 32
TEXT_KEY = ["text_id", "text_hash"]
SUFFIX_SCHEMA = "prefix binary, digest long, text_id long, text_hash int, start int, windows int, lead int, copies int"


def text_key_columns() -> list[Column]:
    """Return the composite key that identifies a text, even when ids are null or duplicated."""
    return [coalesce(col("doc_id").cast("long"), xxhash64("text")), F.hash("text")]


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select the ``TEXT_KEY`` columns and ``text``."""
    return documents_df.select(*text_key_columns(), "text").toDF(*TEXT_KEY, "text")


def sample_suffixes(documents_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the minimizer-sampled suffixes of the texts, unsorted.

    Each row holds the suffix's ``prefix`` and describes its span: the ``start`` of the first window, the number of
    ``windows``, the offset from that start to the suffix (``lead``), and a ``digest`` of the span's bytes. In periodic
    text, consecutive identical spans are collapsed into one row and counted in ``copies``.
    """
    if min_bytes < PREFIX_BYTES:
        raise ValueError(f"Matches must be at least {PREFIX_BYTES} bytes long")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            if texts.lengths.max() >= min_bytes:
                yield _build_suffix_batch(batch, texts, min_bytes)

    return select_keyed_texts(documents_df).mapInArrow(sample_partition, SUFFIX_SCHEMA)


@dataclass(frozen=True)
class SuffixIndex:
    """A snapshot of the first ``batches`` batches of the index in ``folder``. Its tables are immutable.

    The binary representation of ``batches`` determines the levels: 6 batches are stored as levels 0-4 and 4-6.
    """

    spark: SparkSession
    folder: str
    min_bytes: int
    batches: int = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str, min_bytes: int) -> "SuffixIndex":
        """Open the index as of the last successful ``add``, or return an empty index if there was none."""
        index = cls(spark, folder, min_bytes)
        fs, pattern = resolve_hadoop_path(spark, f"{index._path('level-*')}/_SUCCESS")
        level_names = [
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or ()
        ]
        return replace(
            index,
            batches=max(
                (int(name.rpartition("-")[2]) for name in level_names), default=0
            ),
        )

    @property
    def levels(self) -> list[tuple[int, int]]:
        """The range of batches in each level, oldest and largest first."""
        sizes = [
            1 << bit
            for bit in reversed(range(self.batches.bit_length()))
            if self.batches >> bit & 1
        ]
        return [(self.batches & -2 * size, self.batches & -size) for size in sizes]

    def add(self, suffixes_df: DataFrame) -> "SuffixIndex":
        """Append a batch, given as the materialized output of ``sample_suffixes``, and return the updated index.

        Previously indexed texts are not needed. To recover from a failure, reopen the index and retry the same batch.
        """
        new_index = replace(self, batches=self.batches + 1)
        prefixes_df = suffixes_df.groupBy("prefix").agg(
            F.sum("copies").alias("copies"), count("*").alias("count")
        )
        existing_df = (
            self._read_levels(self.levels)
            .select("prefix")
            .distinct()
            .withColumn("known", lit(True))
        )
        joined_df = prefixes_df.hint("merge").join(existing_df, "prefix", "left")
        matches_df = joined_df.filter((col("copies") > 1) | col("known")).select(
            "prefix", "count"
        )
        write_table(matches_df, self._path(f"matches-{self.batches}"), mode="overwrite")

        levels_to_merge = [
            level for level in self.levels if level not in new_index.levels
        ]
        merged_df = suffixes_df.unionByName(self._read_levels(levels_to_merge)).orderBy(
            "prefix", "text_id", "start"
        )
        write_table(
            merged_df,
            self._path("level-{}-{}".format(*new_index.levels[-1])),
            mode="overwrite",
        )
        return new_index

    def suffixes(self) -> DataFrame:
        """Read the suffixes from all levels."""
        return self._read_levels(self.levels)

    def matched_prefixes(self) -> DataFrame:
        """Return each ``prefix`` shared by multiple suffixes, with its row ``count`` over the batches that matched."""
        paths = [self._path(f"matches-{batch}") for batch in range(self.batches)]
        matches_df = self.spark.read.schema("prefix binary, count long").parquet(*paths)
        return matches_df.groupBy("prefix").agg(F.sum("count").alias("count"))

    def _read_levels(self, levels: list[tuple[int, int]]) -> DataFrame:
        paths = [self._path(f"level-{start}-{stop}") for start, stop in levels]
        return self.spark.read.schema(SUFFIX_SCHEMA).parquet(*paths)

    def _path(self, name: str) -> str:
        return f"{self.folder}/windows-of-{self.min_bytes}/{name}"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return an array whose element ``i`` is the minimum of ``values[i : i + width]``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_stretches(texts: Ragged, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return each span's text index, the chunk offsets of its first window and its suffix, and its window count."""
    ranks = (
        sliding_uint64(texts.values)[: len(texts.values) - PREFIX_BYTES + 1]
        * GOLDEN_RATIO
    )
    ranks &= np.uint64(0xFFFFFFFF << 32)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    minimizers = _sliding_minimum(ranks.view(np.int64), min_bytes - PREFIX_BYTES + 1)

    stops = texts.offsets[1:] - min_bytes + 1
    bounds = reduce(
        np.union1d,
        (
            find_run_starts(minimizers),
            texts.offsets.clip(0, len(minimizers)),
            stops.clip(0),
        ),
    )
    text_indices = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] < stops[text_indices]
    starts = bounds[:-1][within_text]
    return (
        text_indices[within_text],
        starts,
        minimizers[starts] & 0xFFFFFFFF,
        np.diff(bounds)[within_text],
    )


def _build_suffix_batch(
    batch: pa.RecordBatch, texts: Ragged, min_bytes: int
) -> pa.RecordBatch:
    text_indices, starts, suffix_offsets, window_counts = _find_stretches(
        texts, min_bytes
    )
    data = memoryview(texts.values)
    ends = starts + window_counts + min_bytes - 1
    digests = (
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    run_starts = np.union1d(find_run_starts(digests), find_run_starts(text_indices))
    prefixes = np.lib.stride_tricks.sliding_window_view(texts.values, PREFIX_BYTES)[
        suffix_offsets[run_starts]
    ]
    int_columns = {
        "start": (starts - texts.offsets[text_indices])[run_starts],
        "windows": window_counts[run_starts],
        "lead": (suffix_offsets - starts)[run_starts],
        "copies": np.diff(run_starts, append=len(starts)),
    }
    return pa.record_batch(
        {
            "prefix": Ragged(
                prefixes.reshape(-1), np.arange(len(run_starts) + 1) * PREFIX_BYTES
            ).to_binary(),
            "digest": digests[run_starts],
            **{name: batch[name].take(text_indices[run_starts]) for name in TEXT_KEY},
            **{name: values.astype(np.int32) for name, values in int_columns.items()},
        }
    )
