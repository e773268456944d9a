"""Queries for model fitting, feature selection, backtesting and forecasting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number

from courtform.layout import GAME_KEY
from courtform.models import diagnostics
from courtform.models.backtest import accuracy_aggregates, backtest
from courtform.models.folds import season_splits
from courtform.models.linear import fit, weights_to_df
from courtform.models.logistic import Logistic, win_probability
from courtform.models.nested import nested_backtest
from courtform.models.ridge import Ridge
from courtform.models.selection import candidates_to_df, rank_features
from courtform.models.validation import ModelVariant, cross_validate
from courtform.operators.matchups import (
    form_feature_names,
    build_matchup_examples,
    build_single_game_examples,
)
from courtform.operators.scaling import fit_scaling
from courtform.plans import end_to_end, prediction
from courtform.plans.games import merge_legacy_lines, read_games
from courtform.queries.crawl import create_seeded_store
from courtform.queries.games import round_trip_games_csv
from courtform.runtime import (
    cached,
    checkpoint_to_shared_folder,
    new_scratch_path,
    spread,
)
from courtform.sources.datasets import load_stored_pages, table, team_games
from courtform.sources.games_csv import write_games_csv

ALPHA_EXPONENTS = range(-2, 4)
FORM_LENGTHS = (5, 10, 20)


def games_to_accuracy(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute backtest accuracy with 30 selected features from a CSV export of the team-game table."""
    return prediction.evaluate(
        round_trip_games_csv(spark, dataset), new_scratch_path(spark, "evaluation")
    )


def csv_path_to_predictions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return all backtest predictions with 30 selected features, using only the path to a folder of plain CSV files."""
    folder = new_scratch_path(spark, "evaluation")
    write_games_csv(
        table(spark, dataset, "team_games").drop("loaded_at"),
        f"{folder}/files",
        mark_success=False,
    )
    return prediction.evaluate_csv(spark, f"{folder}/files", folder)


def forecast_fixtures(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict the winner of each unplayed fixture with a matchup model trained on the stored box scores."""
    return prediction.forecast_fixtures(
        spread(load_stored_pages(spark, dataset), "name"),
        new_scratch_path(spark, "forecast"),
    )


def legacy_csv_to_accuracy(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute backtest accuracy with 30 selected features from the legacy CSV files."""
    folder = new_scratch_path(spark, "evaluation")
    merge_legacy_lines(table(spark, dataset, "game_csv_lines"), folder)
    return prediction.evaluate(read_games(spark, folder), folder)


def pages_to_accuracy(spark: SparkSession, dataset: str) -> DataFrame:
    """Run all three pipeline stages on the stored and newly fetched pages and return the backtest accuracy."""
    folder = create_seeded_store(spark, dataset)
    end_to_end.run_stages(table(spark, dataset, "fetch_log"), folder, run_name="first")
    return end_to_end.read_accuracy(spark, folder)


def ridge_fit(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit the win model on all matchup features and return its weights."""
    return weights_to_df(
        spark, fit(_load_matchup_examples(spark, dataset), Ridge())
    ).drop("target_class")


def ridge_fit_three_class(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit the three-class model (loss, win, no next game) on single-game features and return its weights."""
    return weights_to_df(
        spark, fit(_load_single_game_examples(spark, dataset), Ridge(one_vs_rest=True))
    )


def ridge_predict(spark: SparkSession, dataset: str) -> DataFrame:
    """Train and save a three-class model on earlier seasons, then load it and score the latest season."""
    games = team_games(spark, dataset)
    folder = new_scratch_path(spark, "model")
    latest_season = games.agg(F.max("season")).first()[0]
    prediction.train_single_game_model(games, folder, before_season=latest_season)
    return prediction.score_season(games, folder, latest_season)


def cv_score(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare the cross-validated accuracy of four feature sets to show the effect of team and opponent form."""
    games = team_games(spark, dataset)
    scaling = fit_scaling(games)
    own_form, opponent_form = (
        form_feature_names(scaling.names, side=side) for side in ("_x", "_y")
    )
    variants = {
        "last_game": ModelVariant(features=scaling.names),
        "own_form": ModelVariant(features=own_form),
        "matchup": ModelVariant(features=[*own_form, "home_next", *opponent_form]),
        "all": ModelVariant(),
    }
    examples = build_matchup_examples(games, scaling, compact=True)
    scores = cross_validate(examples, variants).withColumnRenamed(
        "variant", "feature_set"
    )
    mean_accuracy = avg(col("n_correct") / col("n_test")).over(
        Window.partitionBy("feature_set")
    )
    return scores.withColumn("mean_accuracy", mean_accuracy)


def ridge_alpha_search(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute cross-validated accuracy for alphas from 0.01 to 1000. Ties for ``best`` go to the smallest alpha."""
    variants = {
        str(exponent): ModelVariant(Ridge(10.0**exponent))
        for exponent in ALPHA_EXPONENTS
    }
    scores = (
        cross_validate(_load_matchup_examples(spark, dataset), variants)
        .groupBy(col("variant").cast("int").alias("log10_alpha"))
        .agg(F.sum("n_test").alias("n_test"), F.sum("n_correct").alias("n_correct"))
    )
    rank = row_number().over(Window.orderBy(desc("n_correct"), "log10_alpha"))
    return scores.withColumns(
        {"accuracy": col("n_correct") / col("n_test"), "best": rank == 1}
    )


def candidate_ranking(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank the matchup features by how well each one alone predicts the next result."""
    ranking = candidates_to_df(
        spark,
        rank_features(_load_matchup_examples(spark, dataset)),
        numbered_as="place",
    )
    return ranking.select("feature", "pos", "n_correct", "accuracy", "place")


def forward_select_matchups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 30 matchup features chosen by forward selection."""
    return prediction.select_features(
        _load_matchup_examples(spark, dataset), new_scratch_path(spark, "selection")
    )


def forward_select_base(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 30 single-game features chosen by forward selection for the three-class model."""
    examples = _load_single_game_examples(spark, dataset)
    return prediction.select_features(
        examples, new_scratch_path(spark, "selection"), ridge=Ridge(one_vs_rest=True)
    )


def forecast_next_games(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict the result of each team's next unplayed game."""
    return prediction.forecast(
        team_games(spark, dataset), new_scratch_path(spark, "forecast")
    )


def backtest_predictions(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each matchup from the third season onward, using all features and training on prior seasons."""
    return backtest(_load_matchup_examples(spark, dataset)).select(
        *GAME_KEY, "season", "actual", "score", "prediction"
    )


def backtest_stepped(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the three-class model's accuracy on every second season, excluding rows with no next game."""
    with cached(_load_single_game_examples(spark, dataset)) as examples:
        predictions = backtest(examples, Ridge(one_vs_rest=True), step=2)
        split_sizes = checkpoint_to_shared_folder(season_splits(examples))
    scores = (
        predictions.groupBy("season")
        .agg(*accuracy_aggregates())
        .join(split_sizes, "season")
    )
    n_unlabelled = (col("n_test") - col("n_predictions")).alias("n_unlabelled")
    return scores.select(
        "season", "n_train", n_unlabelled, "n_predictions", "n_correct", "accuracy_pct"
    )


def backtest_without_leakage(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute accuracy per season, fitting the scaling and feature selection on prior seasons only."""
    return nested_backtest(team_games(spark, dataset))


def backtest_logistic(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the backtest with logistic regression and return a win probability for each matchup."""
    predictions = backtest(_load_matchup_examples(spark, dataset), Logistic())
    probabilities = predictions.select(
        *GAME_KEY,
        "season",
        "actual",
        win_probability(col("score")).alias("probability"),
    )
    return probabilities.withColumn(
        "prediction", (col("probability") > 0.5).cast("int")
    )


def form_window_search(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute backtest accuracy for rolling form windows of 5, 10 and 20 games."""
    games = team_games(spark, dataset)
    scaling = fit_scaling(games)

    def evaluate_window(window_size: int) -> DataFrame:
        with cached(
            build_matchup_examples(games, scaling, window_size, compact=True)
        ) as examples:
            n_matchups = lit(examples.count()).cast("bigint").alias("n_matchups")
            return backtest(examples).agg(
                lit(window_size).alias("n_games"), n_matchups, *accuracy_aggregates()
            )

    return reduce(DataFrame.unionByName, map(evaluate_window, FORM_LENGTHS))


def baseline_accuracy(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the accuracy of three baselines: the home team, the last result and the team with more recent wins."""
    return diagnostics.baseline_accuracy(team_games(spark, dataset))


def prediction_agreement(spark: SparkSession, dataset: str) -> DataFrame:
    """Combine both teams' backtest predictions into one predicted winner per game, flagging conflicts."""
    return diagnostics.pick_game_winners(
        backtest(_load_matchup_examples(spark, dataset))
    )


def score_calibration(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the observed win rate by backtest score."""
    return diagnostics.calibration_report(
        backtest(_load_matchup_examples(spark, dataset))
    )


def _load_matchup_examples(spark: SparkSession, dataset: str) -> DataFrame:
    games = team_games(spark, dataset)
    return build_matchup_examples(games, fit_scaling(games), compact=True)


def _load_single_game_examples(spark: SparkSession, dataset: str) -> DataFrame:
    games = team_games(spark, dataset)
    return build_single_game_examples(games, fit_scaling(games))
