"""Helpers for reading and starting streams, and for replaying a stored table through a streaming job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from courtform.runtime import new_scratch_path, session_setting, get_task_count

REPLAY_WAVES = 3
# Spark cannot coalesce shuffle partitions for streams as it does for batch jobs, so a replay sizes them up front.
MIN_ROWS_PER_PARTITION = 20_000


def read_arrivals(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``input_path`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_path)


def writer_for(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``folder``, alongside its output tables."""
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoints/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def start_with_interval(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start a query with a processing-time trigger, such as '1 minute', that runs until stopped."""
    return writer.trigger(processingTime=interval).start()


def replay(
    df: DataFrame,
    arrival_time_col: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = REPLAY_WAVES,
) -> None:
    """Backfill by replaying a stored table through a streaming job in similarly sized batches, in arrival order.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    input_path = new_scratch_path(spark, "inbox")
    arrival_micros = zeroifnull(unix_micros(arrival_time_col))
    quantiles = [batch_num / num_batches for batch_num in range(1, num_batches + 1)]
    row_count, upper_bounds = df.select(
        count("*"), percentile_approx(arrival_micros, quantiles)
    ).first()
    num_partitions = min(
        max(row_count // MIN_ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism),
        get_task_count(spark),
    )
    for lower, upper in pairwise([-(2**63), *(upper_bounds or [])[:-1], 2**63 - 1]):
        df.filter((arrival_micros > lower) & (arrival_micros <= upper)).write.mode(
            "append"
        ).parquet(input_path)
        with session_setting(
            spark, "spark.sql.shuffle.partitions", str(num_partitions)
        ):
            run_available_now(job(read_arrivals(spark, input_path, df.schema)))
