"""Tests that salted operations match unsalted results and spread a hot key (a third of all rows) across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from courtform.llm.salting import (
    salted_lookup_join,
    with_group_row_number,
    salted_semi_join,
    with_group_aggregates,
)
from courtform.runtime import session_setting, create_small_df
from tests.compare import assert_same_rows

NUM_ROWS = 6_000
SKEWED_KEYS = [-1 if member % 3 == 0 else member // 2 for member in range(NUM_ROWS)]


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame, with auto-broadcast and AQE disabled so Spark does not mitigate the skew itself."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        yield create_small_df(
            spark,
            zip(SKEWED_KEYS, range(NUM_ROWS), ["theirs"] * NUM_ROWS),
            "key long, member long, salt string",
        )


def assert_balanced_partitions(df):
    assert (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 6
    )


def test_semi_join_keeps_each_matching_row_once(rows):
    key_counts_df = rows.groupBy("key").count().filter("count > 1")
    result_df = salted_semi_join(rows, key_counts_df, ["key"], ["member"])
    assert_same_rows(
        result_df,
        [
            (key, member, "theirs")
            for member, key in enumerate(SKEWED_KEYS)
            if SKEWED_KEYS.count(key) > 1
        ],
    )
    assert_balanced_partitions(result_df)
    assert (
        salted_semi_join(
            rows, key_counts_df.withColumn("count", lit(0)), ["key"], ["member"]
        ).count()
        == result_df.count()
    )
    assert salted_semi_join(rows, key_counts_df.limit(0), ["key"], ["member"]).isEmpty()


def test_semi_join_with_hot_key_plans_a_single_join(rows, capsys):
    salted_semi_join(rows, rows.groupBy("key").count(), ["key"], ["member"]).explain()
    assert capsys.readouterr().out.count("Join ") == 1


def test_lookup_join_and_group_aggregates_populate_every_row(rows):
    expected = [
        (key, member, "theirs", SKEWED_KEYS.count(key))
        for member, key in enumerate(SKEWED_KEYS)
    ]
    for result_df in (
        salted_lookup_join(rows, rows.groupBy("key").count(), ["key"], ["member"]),
        with_group_aggregates(rows, ["key"], ["member"], [count("*")]),
    ):
        assert_same_rows(result_df, expected)
        assert_balanced_partitions(result_df)


def test_row_numbers_are_contiguous_for_hot_key(rows):
    numbered_df = with_group_row_number(rows, "key", ["member"], "number")
    assert sorted(
        row.number for row in numbered_df.filter("key = -1").collect()
    ) == list(range(NUM_ROWS // 3))
    assert_balanced_partitions(numbered_df)
