"""Materialise intermediate results in the shared directory to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtform.runtime import resolve_hadoop_path, new_scratch_path, session_setting

_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Tasks process 1 MB at a time, so Spark's default batch size of 64 MB would only waste memory.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> DataFrame:
    """Write ``df`` as Parquet, clean up its shuffle files, and return a DataFrame that reads the output."""
    spark = df.sparkSession
    with session_setting(spark, *_SHUFFLE_CLEANUP_CONF), session_setting(
        spark, *_ARROW_BATCH_SIZE_CONF
    ):
        writer = df.write.option("compression", "zstd").option(
            "parquet.block.size", 32 << 20
        )
        writer.partitionBy(*partition_by).parquet(path, mode)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` to the shared directory and read it back."""
    return write_table(df, new_scratch_path(df.sparkSession, purpose))


@dataclass(frozen=True)
class Workspace:
    """A scratch directory for the temporary tables of a single operator."""

    folder: str

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``df`` as a table that is available until the workspace is closed."""
        return write_table(df, f"{self.folder}/{uuid.uuid4().hex}", partition_by)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a temporary workspace under the shared directory and delete it on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield Workspace(scratch_dir)
    finally:
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)
