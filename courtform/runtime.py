"""Spark session setup, the shared working folder, and helpers for caching and checkpointing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike Spark's default encoding, this supports predicate pushdown, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_BROADCAST_ROWS = 500_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A Python worker needs many times the batch size in memory, and Spark's default batch size is 64 MB.
ARROW_BATCH_SIZE = "2m"

# Keeps batches under 1 MB even for rows of 400 doubles. Spark's default of 10,000 rows produces 4 MB batches.
CACHED_BATCH_ROWS = 256


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("courtform").config(map=SESSION_DEFAULTS)
    if master:
        # Unix domain sockets are faster than loopback TCP, but a cluster's temporary paths can be too long for them.
        builder = builder.master(master).config(
            "spark.python.unix.domain.socket.enabled", master.startswith("local")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="courtform-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, which can be any location Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, batch_rows: int = CACHED_BATCH_ROWS) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for reuse within the block. Lost partitions are recomputed.

    The OS page cache still keeps whatever fits in memory. Batches are limited to ``batch_rows`` rows, because a task
    that writes or reads a cache retains its last 100 batches on the heap, outside Spark's memory accounting.
    """
    if rows.is_cached:
        yield rows
        return
    with (
        # Let adaptive query execution size the cached partitions, as it does for uncached plans.
        session_setting(
            rows.sparkSession,
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
            "true",
        ),
        session_setting(
            rows.sparkSession,
            "spark.sql.inMemoryColumnarStorage.batchSize",
            str(batch_rows),
        ),
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size to ``ARROW_BATCH_SIZE`` unless already configured, and return ``rows``.

    The setting is not restored, because Spark reads it at execution time, which may be long after the plan is built.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    return rows


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to use for a large table."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it would use fewer than half of them. Large scans are left unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() < cores else df


def broadcast_if_small(keys: DataFrame, count: int | None = None) -> DataFrame:
    """Broadcast a narrow join side if it is small; otherwise it is shuffled. Counts the rows if ``count`` is omitted."""
    return (
        broadcast(keys)
        if (keys.count() if count is None else count) <= MAX_BROADCAST_ROWS
        else keys
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table with ``keys``. For a small key set, the table is scanned but not shuffled."""
    return table.join(broadcast_if_small(keys.distinct()), keys.columns, "left_semi")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as weights, that scale with the model rather than the data."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
