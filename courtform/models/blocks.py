"""Map-reduce over examples with NumPy: batch rows into dense blocks, apply a kernel, and aggregate the results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from courtform.functions.compact import Coding
from courtform.functions.vectors import get_vector_coding, get_element_names, to_matrix
from courtform.runtime import (
    ARROW_BATCH_SETTING,
    cached,
    limit_arrow_batch_size,
    session_setting,
    get_task_count,
)

# Small enough for a stored block and its scores to fit in the CPU cache.
STORED_BLOCK_ROWS = 256
# Kernels that output a matrix per block use larger blocks, so that merge cost does not dominate compute.
SUMMED_BLOCK_ROWS = 4096
# Number of examples a task buffers while grouping them into blocks, regardless of the number of parts.
GATHERED_ROWS = 16_384
# Target number of partial results per key to merge at each node of the tree aggregation.
MERGE_FAN_IN = 256
# Scanning stored blocks is twice as fast with this batch size as with Spark's default of 64 MB.
_ARROW_BATCH_SIZE = (ARROW_BATCH_SETTING, "1m")

_BLOCKS = pa.schema(
    [("part", pa.int32()), ("features", pa.binary()), ("target", pa.binary())]
)
_PARTIALS = pa.schema([("key", pa.int32()), ("numbers", pa.binary())])


class Block(NamedTuple):
    """A batch of examples from a single part."""

    part: int
    features: np.ndarray
    target: np.ndarray


BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]
BlockKernel = Callable[[Block], Iterable[tuple[int, np.ndarray]]]
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """A table with one example per row or, if ``dense``, one block per row across ``partitions`` partitions.

    Examples with a ``coding`` stay encoded while buffered and cached. Only the block passed to a kernel is decoded.
    """

    table: DataFrame
    names: list[str]
    dense: bool = False
    partitions: int | None = None
    coding: Coding | None = None

    @classmethod
    def of(cls, examples: DataFrame, part: Column | None = None) -> "Blocks":
        """Create blocks from ``examples`` grouped by ``part``. By default, all examples are in part 0."""
        part = lit(0) if part is None else part.cast("int")
        df = examples.select(part.alias("part"), "features", col("target").cast("int"))
        return cls(
            limit_arrow_batch_size(df),
            get_element_names(examples, "features"),
            coding=get_vector_coding(examples, "features"),
        )

    @contextmanager
    def held(self) -> Iterator["Blocks"]:
        """Cache the examples as raw bytes, so that repeated passes can load them into NumPy without conversion."""
        read_blocks = self._reader()

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part, features, target in _rebatch_blocks(
                STORED_BLOCK_ROWS, read_blocks(batches)
            ):
                yield pa.record_batch(
                    [[part], [features.tobytes()], [target.tobytes()]], _BLOCKS
                )

        with cached(
            self.table.mapInArrow(serialize_blocks, from_arrow_schema(_BLOCKS)),
            batch_rows=1,
        ) as cached_df:
            num_partitions = cached_df.select(spark_partition_id()).distinct().count()
            with session_setting(cached_df.sparkSession, *_ARROW_BATCH_SIZE):
                yield replace(
                    self, table=cached_df, dense=True, partitions=num_partitions
                )

    def only(self, parts: Iterable[int]) -> "Blocks":
        """Filter the examples to the given parts."""
        return replace(self, table=self.table.where(col("part").isin(sorted(parts))))

    def total(
        self, kernel: BlockKernel, merge: MergeFunction = np.add
    ) -> dict[int, np.ndarray]:
        """Reduce by key the large flat arrays, such as matrices, that ``kernel`` yields. Collect one array per key."""
        read_blocks = self._reader()
        return self._reduce(
            lambda batches: _rebatch_blocks(SUMMED_BLOCK_ROWS, read_blocks(batches)),
            kernel,
            merge,
            collected=1,
        )

    def count(self, kernel: BlockKernel) -> dict[int, np.ndarray]:
        """Sum by key the small count arrays that ``kernel`` yields."""
        totals = self._reduce(self._reader(), kernel, np.add, collected=MERGE_FAN_IN)
        return {key: counts.astype(np.int64) for key, counts in totals.items()}

    def _reduce(
        self,
        read_blocks: BlockReader,
        kernel: BlockKernel,
        merge: MergeFunction,
        collected: int,
    ) -> dict[int, np.ndarray]:
        """Aggregate within each partition, then tree-reduce until at most ``collected`` results per key remain."""
        coding = self.coding

        def decode_block(block: Block) -> Block:
            return (
                block._replace(features=coding.values(block.features))
                if coding
                else block
            )

        def reduce_and_serialize(
            items: Iterable[tuple[int, np.ndarray]],
        ) -> Iterator[pa.RecordBatch]:
            for key, values in _reduce_by_key(items, merge).items():
                yield pa.record_batch(
                    [[key], [values.astype(float).tobytes()]], _PARTIALS
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_and_serialize(
                item
                for block in read_blocks(batches)
                for item in kernel(decode_block(block))
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_and_serialize(
                (row["key"], np.frombuffer(row["numbers"]))
                for batch in batches
                for row in batch.to_pylist()
            )

        # Coalescing here would lose the locality of cached partitions and force a remote fetch on every pass.
        num_tasks = self.partitions or get_task_count(self.table.sparkSession)
        partials_df = self.table.mapInArrow(
            aggregate_partition, from_arrow_schema(_PARTIALS)
        )
        while num_tasks > collected:
            num_tasks = ceil(num_tasks / MERGE_FAN_IN)
            shuffled_df = partials_df.withColumn(
                "branch", spark_partition_id() % num_tasks
            ).repartition("key", "branch")
            partials_df = shuffled_df.drop("branch").mapInArrow(
                merge_partials, from_arrow_schema(_PARTIALS)
            )
        return _reduce_by_key(
            ((key, np.frombuffer(buffer)) for key, buffer in partials_df.collect()),
            merge,
        )

    def _reader(self) -> BlockReader:
        width = len(self.names)
        coding = self.coding
        read_batch = _read_dense_blocks if self.dense else _read_row_blocks
        return lambda batches: (
            block for batch in batches for block in read_batch(batch, width, coding)
        )


def _read_row_blocks(
    batch: pa.RecordBatch, width: int, coding: Coding | None
) -> Iterator[Block]:
    parts = batch["part"].to_numpy()
    target = batch["target"].to_numpy()
    features = (
        coding.to_words(batch["features"])
        if coding
        else to_matrix(batch["features"], width)
    )
    for part in np.unique(parts):
        yield Block(int(part), features[parts == part], target[parts == part])


def _read_dense_blocks(
    batch: pa.RecordBatch, width: int, coding: Coding | None
) -> Iterator[Block]:
    dtype, num_columns = (np.int64, coding.words) if coding else (float, width)
    for part, features, target in zip(*batch.columns, strict=True):
        labels = np.frombuffer(target.as_buffer(), np.int32)
        yield Block(
            part.as_py(),
            np.frombuffer(features.as_buffer(), dtype).reshape(
                len(labels), num_columns
            ),
            labels,
        )


def _rebatch_blocks(size: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Regroup the examples by part into blocks of at most ``size`` rows."""
    buffers: dict[int, list[Block]] = {}
    buffered_rows = 0

    def flush() -> Iterator[Block]:
        while buffers:
            part, features, target = _concat_blocks(buffers.popitem()[1])
            for start in range(0, len(target), size):
                yield Block(
                    part, features[start : start + size], target[start : start + size]
                )

    for block in blocks:
        buffers.setdefault(block.part, []).append(block)
        buffered_rows += len(block.target)
        if buffered_rows >= GATHERED_ROWS:
            yield from flush()
            buffered_rows = 0
    yield from flush()


def _concat_blocks(blocks: list[Block]) -> Block:
    parts, features, targets = zip(*blocks)
    return Block(parts[0], np.concatenate(features), np.concatenate(targets))


def _reduce_by_key(
    items: Iterable[tuple[int, np.ndarray]], merge: MergeFunction
) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, values in items:
        totals[key] = merge(totals[key], values) if key in totals else values
    return totals
