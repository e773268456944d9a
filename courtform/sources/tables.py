"""Table storage for the jobs. Tables are plain Parquet directories that any tool can read without this library.

Fully recomputed results are *published*, overwriting the previous output. Incrementally updated tables are
partitioned, and an update rewrites only the affected partitions. Concurrent writes to a table are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    concat_ws,
    expr,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from courtform.functions.vectors import array_literal
from courtform.runtime import (
    broadcast_if_small,
    cached,
    resolve_hadoop_path,
    filter_by_keys,
    create_small_df,
)

BUCKETS_SETTING = "spark.courtform.tableBuckets"
CORES_PER_BUCKET = 8

# Readers ignore directories whose names start with an underscore.
_STAGED = "_staged/rows"
_BUCKET_FOLDER = re.compile(r"bucket_of_([0-9]+)=[0-9]+")
_WRITTEN_BY_SPARK = re.compile(
    r"\.?(?:part-.*|_SUCCESS(?:\.crc)?|_temporary|spark-staging-.*)"
)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path`` that reads as empty until first written. Columns missing from a write are null.

    ``partition_by`` maps partition column names to SQL expressions. If ``bucket_by`` is set, the table is also
    hash-partitioned on that column. The bucket count is fixed on the first write and encoded in the directory names.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    def read(self, partitions: Column | None = None) -> DataFrame:
        """Read the table, optionally pruned by the ``partitions`` filter."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self._stored_schema).parquet(self.path)
        return (df if partitions is None else df.filter(partitions)).select(
            *self.schema.names
        )

    def partitions_of(self, rows: DataFrame) -> Column:
        """Build a filter for the partitions that ``rows`` belong to. Only partition values are collected to the driver.

        Every update starts here, so any interrupted rewrite is completed first.
        """
        self._apply_staged()
        partition_key = concat_ws("/", *self._partitioning)
        affected_partitions = (
            rows.withColumns(self._partitioning)
            .agg(collect_set(partition_key))
            .first()[0]
        )
        return array_contains(
            array_literal(affected_partitions, "string"), partition_key
        )

    def rows_for(self, keys: DataFrame, partitions: Column | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which must include the columns that determine a row's partition.

        If ``partitions`` is omitted, it is computed eagerly from ``keys``.
        """
        return filter_by_keys(
            self.read(self.partitions_of(keys) if partitions is None else partitions),
            keys,
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._apply_staged()
        self._writer(rows.to(self.schema)).parquet(self.path, mode="append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which must not be read from this table."""
        self._writer(rows.to(self.schema)).option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path, "overwrite")

    def upsert(self, rows: DataFrame, partitions: Column | None = None) -> None:
        """Insert ``rows``, replacing all existing rows with a matching key.

        Rewrites the partitions of ``rows``, or ``partitions`` if given, which must cover both the old and new rows.
        """
        with cached(rows.to(self.schema)) as updates_df:
            partitions = (
                self.partitions_of(updates_df) if partitions is None else partitions
            )
            if not exists(self.spark, self.path):
                self.append(updates_df)
            elif update_count := updates_df.count():
                keys_df = broadcast_if_small(updates_df.select(*self.key), update_count)
                self._rewrite(
                    self.read(partitions)
                    .join(keys_df, list(self.key), "left_anti")
                    .unionByName(updates_df)
                )

    def compact(self) -> None:
        """Compact the small files that repeated appends leave in a partitioned table into a few large ones."""
        self._apply_staged()
        self._rewrite(self.read().hint("rebalance"))

    def _rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` belong to.

        Spark replaces partitions one at a time, so the rows are staged first to avoid data loss on a mid-commit failure.
        """
        _overwrite(rows.select(*self.schema.names), f"{self.path}/{_STAGED}")
        self._apply_staged()

    def _apply_staged(self) -> None:
        staging_path = f"{self.path}/{_STAGED}"
        if is_published(self.spark, staging_path) and not exists(
            self.spark, f"{staging_path}/_APPLIED"
        ):
            writer = self._writer(
                self.spark.read.schema(self.schema).parquet(staging_path)
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
            touch(self.spark, f"{staging_path}/_APPLIED")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        with_partitions_df = rows.withColumns(self._partitioning)
        output_df = (
            with_partitions_df.hint("rebalance", *self._partitioning)
            if self.key
            else with_partitions_df
        )
        return _compressed_writer(output_df).partitionBy(*self._partitioning)

    @cached_property
    def _partitioning(self) -> dict[str, Column]:
        partition_cols = {name: expr(sql) for name, sql in self.partition_by.items()}
        if not self.bucket_by:
            return partition_cols
        default_buckets = max(
            1, self.spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
        )
        stored_bucket_counts = (
            match[1]
            for match in map(
                _BUCKET_FOLDER.fullmatch, list_folder_entries(self.spark, self.path)
            )
            if match
        )
        num_buckets = int(
            next(
                stored_bucket_counts,
                self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)),
            )
        )
        return {
            f"bucket_of_{num_buckets}": pmod(
                xxhash64(self.bucket_by), num_buckets
            ).cast("int")
        } | partition_cols

    @cached_property
    def _stored_schema(self) -> StructType:
        return (
            create_small_df(self.spark, [], self.schema)
            .withColumns(self._partitioning)
            .schema
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads them back."""
    require_replaceable(rows.sparkSession, path)
    _overwrite(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but the unpartitioned output of a previous Spark write."""
    unexpected_entries = [
        name
        for name in list_folder_entries(spark, path)
        if not _WRITTEN_BY_SPARK.fullmatch(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not part of an earlier result"
        )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_folder_entries(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names non-recursively. A file gives its own name, and a missing path an empty list."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]
        if filesystem.exists(hadoop_path)
        else []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or rely on the default file system."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def _overwrite(rows: DataFrame, path: str) -> None:
    """Overwrite ``path``, forcing the ``_SUCCESS`` marker that ``is_published`` needs even if the cluster disables it."""
    _compressed_writer(rows).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path, mode="overwrite")


def _compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer. Feature vectors are a third smaller than with Spark's default codec, Snappy."""
    return rows.write.option("compression", "zstd")
