"""Loaders for a dataset's input tables. A dataset is a folder with one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courtform.layout import BOX_SCORE, SCHEDULE, measure_names
from courtform.operators.team_games import pack_measures
from courtform.runtime import spread

# A vectored read of all columns buffers a row group twice: contiguously on the heap, and in a retained native buffer.
_READ_OPTIONS = {"team_games": {"parquet.hadoop.vectored.io.enabled": "false"}}


def table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a raw input table from the dataset."""
    return spark.read.options(**_READ_OPTIONS.get(name, {})).parquet(
        f"{dataset}/{name}.parquet"
    )


def team_games(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the team-game table in packed format, without deduplicating it."""
    return pack_measures(table(spark, dataset, "team_games"), measure_names())


def load_box_score_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the stored box scores, repartitioned if needed for parallel parsing."""
    return spread(table(spark, dataset, "score_pages"), "name")


def load_stored_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the union of the stored schedules and box scores, with a ``kind`` column for the page type."""
    schedules = table(spark, dataset, "standings_pages").withColumn(
        "kind", lit(SCHEDULE)
    )
    return schedules.unionByName(
        table(spark, dataset, "score_pages").withColumn("kind", lit(BOX_SCORE))
    )
