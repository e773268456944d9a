"""Compute exact global row indexes without a single-partition sort.

Sampled sort keys provide *boundaries* that range-partition the rows into *slices* of similar size. Boundaries use the
full sort key, so even a skewed date or team with a third of all rows is split evenly. Sampling affects only load
balancing, never results, and the boundaries are literals in the query plan, so a retried task sees the same slices.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    dense_rank,
    get,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from courtform.functions.vectors import array_literal
from courtform.runtime import get_task_count

MIN_SLICE_ROWS_SETTING = "spark.courtform.minSliceRows"
MIN_SLICE_ROWS = 5_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 100
# These two limits bound the data collected to the driver, regardless of table size.
MAX_SLICES = 50_000
MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class SliceBoundaries:
    """Ascending sort keys, each the inclusive lower bound of a slice. Slice 0 precedes the first boundary."""

    schema: StructType
    keys: list[dict]

    @property
    def has_flood(self) -> bool:
        """Whether a boundary repeats, meaning that duplicates of a single key would fill a whole slice."""
        return any(left == right for left, right in zip(self.keys, self.keys[1:]))

    def slice_of_row(self) -> Column:
        """Return the row's slice index: the number of boundaries at or before its key, found by binary search."""
        boundaries = array_literal(self.keys, self.schema.simpleString())
        key = struct(*self.schema.names)
        strides = array_literal(
            [1 << bit for bit in reversed(range(len(self.keys).bit_length()))], "int"
        )

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), search_step)


def compute_slice_boundaries(
    df: DataFrame,
    order_by: Sequence[str],
    row_count: int | None = None,
    num_tasks: int | None = None,
) -> SliceBoundaries:
    """Sample boundaries that split ``df`` into a few slices per task. The ``order_by`` columns must not contain nulls.

    If omitted, ``row_count`` is computed eagerly and ``num_tasks`` defaults to the session's task count.
    """
    spark = df.sparkSession
    keys = df.select(*order_by)
    row_count = keys.count() if row_count is None else row_count
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    num_slices = min(
        row_count // min_rows,
        SLICES_PER_TASK * (num_tasks or get_task_count(spark)),
        MAX_SLICES,
    )
    if num_slices < 2:
        return SliceBoundaries(keys.schema, [])
    fraction = (
        min(SAMPLES_PER_SLICE * num_slices, MAX_SAMPLE_ROWS, row_count) / row_count
    )
    sample = (
        keys.sample(fraction=fraction, seed=0)
        .toArrow()
        .sort_by([(name, "ascending") for name in order_by])
    )
    return SliceBoundaries(
        keys.schema,
        sample.take(
            [len(sample) * i // num_slices for i in range(1, num_slices)]
        ).to_pylist(),
    )


def with_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``order_by`` and add ``row_index``, a consecutive zero-based index in that order."""
    boundaries = compute_slice_boundaries(df, order_by)
    offsets = _compute_slice_offsets(df, boundaries) if boundaries.keys else [0]
    return _assign_row_index(
        df.withColumn("slice", boundaries.slice_of_row()), boundaries, offsets
    )


def compute_equal_block_boundaries(
    df: DataFrame, order_by: Sequence[str], num_blocks: int
) -> SliceBoundaries:
    """Compute exact boundaries for ``num_blocks`` equal-sized blocks, with the remainder added to the first block.

    Rows are deduplicated on ``order_by``. With fewer rows than blocks, the result has no boundaries.
    Only the slices that contain a block boundary are sorted.
    """
    keys = df.select(*order_by)
    slice_boundaries = compute_slice_boundaries(keys, order_by)
    *offsets, row_count = _compute_slice_offsets(keys, slice_boundaries)
    if row_count < num_blocks:
        return SliceBoundaries(keys.schema, [])
    block_starts = [
        row_count - blocks_from_end * (row_count // num_blocks)
        for blocks_from_end in range(1, num_blocks)
    ]
    slice_ids = [bisect_right(offsets, position) - 1 for position in block_starts]
    candidate_keys = keys.withColumn("slice", slice_boundaries.slice_of_row()).filter(
        col("slice").isin(slice_ids)
    )
    boundary_keys = (
        _assign_row_index(candidate_keys, slice_boundaries, offsets)
        .filter(col("row_index").isin(block_starts))
        .select(*order_by)
    )
    return SliceBoundaries(
        keys.schema, [row.asDict() for row in sorted(boundary_keys.collect())]
    )


def _compute_slice_offsets(df: DataFrame, boundaries: SliceBoundaries) -> list[int]:
    """Return the starting row index of each slice, followed by the total number of distinct keys."""
    distinct_keys = df.select(*boundaries.schema.names).distinct()
    slice_sizes = dict(
        distinct_keys.groupBy(boundaries.slice_of_row().alias("slice"))
        .count()
        .collect()
    )
    return list(
        accumulate(
            (slice_sizes.get(index, 0) for index in range(len(boundaries.keys) + 1)),
            initial=0,
        )
    )


def _assign_row_index(
    sliced: DataFrame, boundaries: SliceBoundaries, offsets: Sequence[int]
) -> DataFrame:
    order_by = boundaries.schema.names
    if boundaries.has_flood:
        sliced = sliced.dropDuplicates(order_by)
    slice_window = Window.partitionBy("slice").orderBy(*order_by)
    key = struct(*order_by)
    row_index = (
        get(array_literal(offsets, "bigint"), "slice")
        + dense_rank().over(slice_window)
        - 1
    )
    indexed = sliced.withColumns(
        {"row_index": row_index, "is_copy": key.eqNullSafe(lag(key).over(slice_window))}
    )
    return indexed.filter(~col("is_copy")).drop("slice", "is_copy")
