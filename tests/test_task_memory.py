"""Tests that per-task memory stays bounded while building timelines, regardless of table size. All rows are synthetic."""

import tracemalloc
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, spark_partition_id

from courtform.functions.compact import Coding, Slot
from courtform.functions.vectors import alias_vector
from courtform.operators import matchups, timeline
from courtform.plans.features import build_form, refresh_form
from courtform.queries.models import ridge_alpha_search
from courtform.runtime import session_setting
from courtform.sources import datasets
from courtform.sources.tables import Table
from tests.compare import assert_same_rows
from tests.plain import Tables
from tests.plain import models as plain_models
from tests.test_form import collect_shuffled_columns


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def make_single_team_history(spark, num_games):
    return spark.range(num_games).select(
        lit("A").alias("team"),
        format_string("g%06d", "id").alias("game_id"),
        lit(date(2020, 1, 1)).alias("date"),
        lit(2020).alias("season"),
    )


def test_ridge_alpha_search_sorts_timelines_in_bounded_partitions(
    spark, awkward_dataset, tiny_slices, monkeypatch
):
    partition_sizes = []

    def spy_with_compact_form(timelines_df, *args):
        partition_sizes.extend(
            get_partition_sizes(timeline.drop_overlap_rows(timelines_df))
        )
        return timeline.with_compact_form(timelines_df, *args)

    monkeypatch.setattr(timeline, "GAMES_PER_TASK", 50, raising=False)
    monkeypatch.setattr(matchups, "with_compact_form", spy_with_compact_form)
    expected = plain_models.ridge_alpha_search(Tables(awkward_dataset))
    assert_same_rows(ridge_alpha_search(spark, awkward_dataset), expected)
    assert max(partition_sizes) <= 4 * 50 < sum(partition_sizes)


def test_slice_size_stays_bounded_for_long_history(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(timeline, "GAMES_PER_TASK", 500, raising=False)
    rows = (
        timeline.build_team_timelines(make_single_team_history(spark, 20_000))
        .filter("NOT borrowed")
        .collect()
    )
    assert np.bincount([row.slice for row in rows]).max() <= 500
    assert sorted((row.game_id, row.game_no) for row in rows) == [
        (f"g{index:06}", index + 1) for index in range(20_000)
    ]


def test_compact_vectors_are_decoded_without_materializing_full_batch(
    spark, monkeypatch
):
    num_games = 20_000
    coding = Coding.of([Slot(1)] * 128)
    features = alias_vector(
        lit(bytes(8 * coding.words)), "features", list(map(str, range(128))), coding
    )
    timelines_df = timeline.build_team_timelines(
        make_single_team_history(spark, num_games).select("*", features)
    )
    batches = timelines_df.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(
        type(timelines_df), "mapInArrow", lambda df, func, schema: func(iter(batches))
    )
    output_batches = timeline.with_compact_form(timelines_df)
    tracemalloc.start()
    try:
        assert sum(map(len, output_batches)) == sum(map(len, batches))
        assert tracemalloc.get_traced_memory()[1] < num_games * 128 * 8
    finally:
        tracemalloc.stop()


def test_reading_team_games_does_not_retain_row_group_in_direct_memory(spark, tmp_path):
    values = np.random.default_rng(0).random(4_000_000)
    pq.write_table(
        pa.table({"fg": values}),
        tmp_path / "team_games.parquet",
        row_group_size=len(values),
    )
    direct_memory_metric = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    )
    bytes_before = direct_memory_metric.getMetricValue(None)
    assert (
        datasets.table(spark, str(tmp_path), "team_games").agg(F.max("fg")).first()[0]
        == values.max()
    )
    assert direct_memory_metric.getMetricValue(None) - bytes_before < values.nbytes / 2


def test_refresh_form_with_bounded_tasks_does_not_shuffle_form_column(
    spark, awkward_dataset, tmp_path, monkeypatch
):
    games_df = datasets.team_games(spark, awkward_dataset)
    shuffled_columns = set()
    build_form(games_df.filter("day(date) > 3"), str(tmp_path))

    def record_shuffled_columns(table, df):
        shuffled_columns.update(
            collect_shuffled_columns(df._jdf.queryExecution().executedPlan())
        )

    monkeypatch.setattr(timeline, "GAMES_PER_TASK", 50, raising=False)
    monkeypatch.setattr(Table, "upsert", record_shuffled_columns)
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        refresh_form(games_df, games_df.filter("day(date) <= 3"), str(tmp_path))
    assert "measures" in shuffled_columns and "form" not in shuffled_columns
