"""Tests for model fitting, feature selection and backtesting on small, easily verified datasets."""

import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col

from courtform.functions.vectors import alias_vector
from courtform.models import blocks
from courtform.models.backtest import accuracy_report, backtest
from courtform.models.folds import walk_forward_splits
from courtform.models.linear import (
    LinearModel,
    scores_to_classes,
    fit,
    weights_to_df,
    with_prediction,
)
from courtform.models.logistic import Logistic, win_probability
from courtform.models.ridge import Ridge
from courtform.models.selection import forward_select, names_in_column_order
from courtform.models.validation import FoldedExamples, folded_by_time
from courtform.runtime import cached, create_small_df
from tests.compare import assert_same_rows, to_row_tuples
from tests.plain.models import ReferenceRidge


@pytest.fixture
def examples(spark):
    def build_examples(features, targets, seasons=None):
        rows = [
            (
                date(2020, 1, 1) + timedelta(days=i),
                f"{i:04}",
                0,
                "A",
                int(season),
                int(target),
                list(vector),
            )
            for i, (vector, target, season) in enumerate(
                zip(features, targets, seasons or [2020] * len(targets))
            )
        ]
        schema = "date date, game_id string, home int, team string, season int, target int, vector array<double>"
        feature_names = "abcdefgh"[: len(features[0])]
        return (
            create_small_df(spark, rows, schema)
            .select("*", alias_vector(col("vector"), "features", feature_names))
            .drop("vector")
        )

    return build_examples


def make_noisy_dataset(n_rows, n_features=4, seed=0):
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, n_features))
    return features, (
        features[:, 0] - features[:, 1] + rng.normal(0, 0.3, n_rows) > 0
    ).astype(int)


def test_ridge_on_four_points(examples):
    model = fit(examples([[0], [1], [2], [3]], [0, 0, 1, 1]), Ridge())
    assert (model.weights.item(), model.intercepts.item()) == pytest.approx((2 / 3, -1))
    scored_df = with_prediction(
        examples([[1.5], [1.6], [None]], [0, 0, 0]), model
    ).orderBy("game_id")
    assert [row.prediction for row in scored_df.collect()] == [0, 1, None]


def test_tied_scores_resolve_to_lowest_class():
    scores = np.array(
        [[0.5, 0.1, 0.1, 0.1], [0.5 + 1e-12, 0.7, 0.1, 0.3], [0.1, 0.7, 0.2, 0.2]]
    )
    assert scores_to_classes(scores, (0, 1, 2)).tolist() == [0, 1, 2, 1]
    assert scores_to_classes(scores[:2], (0, 2)).tolist() == [0, 2, 0, 2]
    assert scores_to_classes(scores[:1], (1,)).tolist() == [1, 1, 1, 1]


def test_ridge_is_numerically_stable_with_large_offset_and_deep_merge_tree(
    examples, monkeypatch
):
    for name, value in {
        "MERGE_FAN_IN": 2,
        "GATHERED_ROWS": 500,
        "SUMMED_BLOCK_ROWS": 300,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    features, targets = make_noisy_dataset(10_000)
    model = fit(examples(features + 1e6, targets).repartition(7), Ridge())
    assert model.weights[0] == pytest.approx(
        ReferenceRidge(features, targets).weights[:, 0], abs=1e-8
    )


@pytest.mark.parametrize("one_vs_rest", [False, True])
def test_model_serialization_round_trip(spark, examples, one_vs_rest):
    features, targets = make_noisy_dataset(30)
    model = fit(examples(features, 2 * targets), Ridge(one_vs_rest=one_vs_rest))
    loaded = LinearModel.from_rows(reversed(weights_to_df(spark, model).collect()))
    assert (loaded.names, loaded.classes) == (
        model.names,
        (0, 2) if one_vs_rest else None,
    )
    assert np.array_equal(loaded.weights, model.weights) and np.array_equal(
        loaded.intercepts, model.intercepts
    )
    with pytest.raises(ValueError, match="other features"):
        with_prediction(examples(features[:, :2], targets), loaded)


def test_selection_breaks_ties_by_position_and_reports_in_column_order(examples):
    targets = [i % 2 for i in range(12)]
    selections = forward_select(
        examples([[0, target, target] for target in targets], targets), count=2
    )
    assert [(selection.feature, selection.n_correct) for selection in selections] == [
        ("b", 9),
        ("a", 9),
    ]
    assert names_in_column_order(selections) == ["a", "b"]


def test_selection_is_unaffected_by_cache_eviction(spark, examples, monkeypatch):
    examples_df = examples(*make_noisy_dataset(200))
    expected = forward_select(examples_df, count=3)
    original_count_hits = FoldedExamples.count_hits

    def clear_cache_and_count_hits(folded_examples, trials):
        spark.catalog.clearCache()
        return original_count_hits(folded_examples, trials)

    monkeypatch.setattr(FoldedExamples, "count_hits", clear_cache_and_count_hits)
    assert forward_select(examples_df.repartition(3), count=3) == expected


def test_examples_are_persisted_to_disk_only(spark, examples):
    def get_storage_info():
        return {
            info.id(): info for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    storage_before = get_storage_info()
    with cached(examples(*make_noisy_dataset(600))) as examples_df, folded_by_time(
        examples_df
    ) as (folded_examples, _):
        assert folded_examples.size(frozenset(folded_examples.moments)) == 600
        newly_persisted = [
            info
            for rdd_id, info in get_storage_info().items()
            if rdd_id not in storage_before
        ]
        assert len(newly_persisted) >= 2
        assert {(info.memSize(), info.diskSize() > 0) for info in newly_persisted} == {
            (0, True)
        }


def test_each_persisted_partition_is_read_by_separate_task(examples):
    def count_rows_per_task(block):
        yield TaskContext.get().partitionId(), np.array([len(block.target)])

    with blocks.Blocks.of(
        examples(*make_noisy_dataset(200)).repartition(9)
    ).held() as persisted_blocks:
        counts = persisted_blocks.count(count_rows_per_task)
    assert sorted(counts) == list(range(9)) and sum(counts.values()) == 200


def test_fit_raises_on_null_feature(examples):
    with pytest.raises(ValueError, match="finite"):
        fit(examples([[0], [None]], [0, 1]), Ridge())


def test_walk_forward_start_and_step_count_only_available_seasons():
    seasons = [2023, 2018, 2021, 2019, 2022]
    assert walk_forward_splits(seasons, step=2) == {
        2021: [2018, 2019],
        2023: [2018, 2019, 2021, 2022],
    }
    assert walk_forward_splits(seasons[:2]) == {}
    with pytest.raises(ValueError):
        walk_forward_splits(seasons, start=0)


def test_backtest_does_not_leak_test_season_labels(examples):
    features, targets = make_noisy_dataset(90)
    seasons = [2020] * 30 + [2021] * 30 + [2022] * 30
    flipped_targets = np.concatenate([targets[:60], 1 - targets[60:]])
    original_df, flipped_df = (
        backtest(examples(features, y, seasons)).select("game_id", "score")
        for y in (targets, flipped_targets)
    )
    assert original_df.count() == 30
    assert_same_rows(original_df, to_row_tuples(flipped_df))


def test_logistic_matches_spark_ml_estimator(examples):
    features, targets = make_noisy_dataset(400)
    examples_df = examples(
        features, targets, sorted([2020, 2021, 2022, 2023] * 100)
    ).filter("season < 2023")
    estimator = LogisticRegression(regParam=1 / 200, standardization=False, tol=1e-10)
    actual_df, expected_df = (
        backtest(examples_df, model).select("game_id", "actual", "prediction")
        for model in (Logistic(), estimator)
    )
    assert_same_rows(actual_df, to_row_tuples(expected_df))


@pytest.mark.parametrize("target", [0, 1])
def test_single_class_logistic_predicts_probability_zero_or_one(examples, target):
    examples_df = examples(make_noisy_dataset(9)[0], [target] * 9)
    scored_df = with_prediction(examples_df, fit(examples_df, Logistic()))
    assert to_row_tuples(
        scored_df.select(win_probability(col("score")), "prediction").distinct()
    ) == [(target, target)]


def test_logistic_converges_on_separable_data_with_outliers(examples):
    features = np.array([[-900.0], [-2], [-1], [1], [2], [3], [5000]])
    targets = np.array([0, 0, 0, 1, 1, 1, 1])
    model = fit(examples(features, targets), Logistic())
    residuals = (1 + np.tanh(model.scores(features)[0] / 2)) / 2 - targets
    assert (
        residuals.sum(),
        residuals @ features[:, 0] + model.weights.item(),
    ) == pytest.approx((0, 0), abs=1e-4)


def test_accuracy_report_excludes_rows_without_next_game(spark):
    rows = [
        (2020, 1, 1),
        (2020, 0, 1),
        (2020, 0, 0),
        (2020, 2, 0),
        (2021, 2, 2),
        (2022, 1, 0),
    ]
    report_df = accuracy_report(
        create_small_df(spark, rows, "season int, actual int, prediction int")
    )
    assert_same_rows(
        report_df,
        [
            ("2020", 3, 2, 200 / 3),
            ("2021", 0, 0, None),
            ("2022", 1, 0, 0.0),
            ("all", 4, 2, 50.0),
        ],
    )


def test_large_linear_system_can_be_solved_after_fork():
    script = (
        "import subprocess, numpy; from courtform.models.linear import solve_positive;"
        "subprocess.run(['true'], preexec_fn=int); matrix = numpy.eye(400) + 1;"
        "assert numpy.allclose(solve_positive(matrix, matrix), numpy.eye(400))"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )
