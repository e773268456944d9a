"""Test that model evaluation avoids redundant caching and scans of games and matchups. All rows are synthetic."""

import pytest

from courtform.models.backtest import backtest
from courtform.operators.matchups import build_matchup_examples
from courtform.operators.scaling import Scaling, fit_scaling
from courtform.plans.prediction import evaluate
from tests.compare import assert_same_rows, to_row_tuples
from tests.passes import make_team_game, make_packed_df, track_evaluations

THREE_SEASONS = [
    make_team_game(day, team, season)
    for season in (2020, 2021, 2022)
    for day in range(20)
    for team in "AB"
]


def test_matchups_scan_games_once_each_for_bitmasks_keys_and_features(
    spark, tiny_slices
):
    games_df, get_scan_count = track_evaluations(make_packed_df(spark, THREE_SEASONS))
    assert (
        len(build_matchup_examples(games_df, Scaling.identity(["fg"])).collect()) == 64
    )
    assert get_scan_count() == 3


def test_feature_selection_and_backtest_share_cached_matchups(
    spark, tmp_path, monkeypatch
):
    games_df = make_packed_df(spark, THREE_SEASONS)
    persisted_column_sets = []
    original_persist = type(games_df).persist

    def record_and_persist(df, storage_level):
        persisted_column_sets.append(set(df.columns))
        return original_persist(df, storage_level)

    monkeypatch.setattr(type(games_df), "persist", record_and_persist)
    assert (
        evaluate(games_df, str(tmp_path), count=1)
        .filter("scope = 'all'")
        .first()
        .n_predictions
        == 20
    )
    assert (
        sum({"game_id", "features"} <= columns for columns in persisted_column_sets)
        == 1
    )


def test_duplicates_and_null_keys_do_not_affect_predictions(spark, tiny_slices):
    def run_backtest(rows):
        games_df = make_packed_df(spark, rows)
        predictions_df = backtest(
            build_matchup_examples(games_df, fit_scaling(games_df), compact=True)
        )
        return predictions_df.select("game_id", "team", "actual", "score", "prediction")

    edge_case_rows = [
        make_team_game(5, team=None),
        make_team_game(5, "C", season=None),
        make_team_game(6, "C", game_id=None),
        *[make_team_game(12)] * 40,
    ]
    assert_same_rows(
        run_backtest(THREE_SEASONS + edge_case_rows),
        to_row_tuples(run_backtest(THREE_SEASONS)),
    )


@pytest.mark.parametrize(
    "rows", [[], THREE_SEASONS[:80]], ids=["no games", "two seasons"]
)
def test_too_few_seasons_produce_no_predictions(spark, tmp_path, rows):
    evaluate(make_packed_df(spark, rows), str(tmp_path), count=1)
    assert spark.read.parquet(f"{tmp_path}/predictions").isEmpty()
