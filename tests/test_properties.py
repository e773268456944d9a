"""Tests for invariants that must hold on the results of a full crawl."""

from collections import Counter

import pytest

from courtform.queries import features, games, models, pages
from courtform.sources.datasets import table
from tests.plain import group_by


@pytest.fixture
def run(spark, crawled_dataset):
    return (
        lambda query, *columns: query(spark, crawled_dataset)
        .select(*columns or "*")
        .collect()
    )


def test_every_box_score_is_rejected_or_yields_two_rows_with_at_most_one_winner(
    spark, crawled_dataset, run
):
    rows_by_page = group_by(
        run(games.pages_to_games, "game_id", "home", "won"),
        lambda row: f"{row.game_id}.html",
    )
    assert all(
        sorted(row.home for row in rows) == [0, 1] for rows in rows_by_page.values()
    )
    assert {sum(row.won for row in rows) for rows in rows_by_page.values()} <= {0, 1}
    stored_pages = (
        table(spark, crawled_dataset, "score_pages")
        .filter("name LIKE '%.html'")
        .select("name")
        .collect()
    )
    assert sorted(
        [*rows_by_page, *(row.name for row in run(pages.rejected_pages))]
    ) == sorted(row.name for row in stored_pages)


def test_next_game_columns_drops_nine_games_per_team_season(run):
    game_counts = Counter(run(features.next_game_target, "team", "season"))
    assert Counter(
        run(features.next_game_columns, "team", "season")
    ) == game_counts - Counter(dict.fromkeys(game_counts, 9))


def test_matchups_are_symmetric_and_labeled(run):
    pairs = {(row[:2], row[2:4]) for row in run(features.matchup_keys)}
    assert pairs == {(opponent_key, team_key) for team_key, opponent_key in pairs}
    matchups = run(features.games_to_matchups, "game_id", "team", "target")
    assert sorted(row[:2] for row in matchups) == sorted(
        team_key for team_key, _ in pairs
    )
    assert {row.target for row in matchups} == {0, 1}


def test_model_beats_home_team_baseline_on_held_out_seasons(run):
    predictions = run(models.backtest_predictions)
    home_baseline = [
        row for row in run(models.baseline_accuracy) if row.rule == "home_side"
    ]
    assert sum(row.n_predictions for row in home_baseline) == len(predictions)
    assert sum(row.prediction == row.actual for row in predictions) > sum(
        row.n_correct for row in home_baseline
    )
