"""Test that Python workers process small Arrow batches regardless of partition size. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, concat, lit, rpad

from courtform.functions.elements import map_pages
from courtform.functions.vectors import alias_vector
from courtform.models.blocks import Blocks
from courtform.operators import box_scores
from courtform.runtime import (
    ARROW_BATCH_SETTING,
    limit_arrow_batch_size,
    session_setting,
)


@pytest.fixture
def pages(spark):
    """Return 20 MB of pages in a single partition, with the session's Arrow batch size unset."""
    spark.conf.unset(ARROW_BATCH_SETTING)
    html = rpad(col("id").cast("string"), 100_000, "x").alias("html")
    return spark.range(200, numPartitions=1).select(
        concat("id", lit(".html")).alias("name"), html
    )


def max_batch_bytes(df, column):
    batch_bytes_udf = arrow_udf(
        lambda values: pa.array([values.nbytes] * len(values)), "long"
    )
    return (
        df.select(batch_bytes_udf(column).alias("bytes")).agg(F.max("bytes")).first()[0]
    )


@pytest.mark.parametrize("step", [box_scores.with_sides, box_scores.with_calendar])
def test_arrow_batch_size_is_limited_for_pages(pages, step):
    assert max_batch_bytes(step(pages), "html") < 3_000_000


def test_arrow_batch_size_is_limited_for_examples(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)
    features = alias_vector(
        array_repeat(col("id").cast("double"), 400),
        "features",
        list(map(str, range(400))),
    )
    examples_df = spark.range(3_000, numPartitions=1).select(
        features, lit(0).alias("target")
    )
    assert max_batch_bytes(Blocks.of(examples_df).table, "features") < 3_000_000


def test_configured_batch_size_is_not_overridden(spark, pages):
    with session_setting(spark, ARROW_BATCH_SETTING, "32m"):
        assert max_batch_bytes(limit_arrow_batch_size(pages), "html") >= 20_000_000


def test_map_pages_does_not_materialize_whole_batch_as_python_objects():
    texts = pa.array([" ".join(map(str, range(1000, 2000)))] * 500)
    tracemalloc.start()
    cells = map_pages(str.split, pa.list_(pa.string()), texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cells.to_pylist() == [text.split() for text in texts.to_pylist()]
    assert peak_bytes < 3_000_000
