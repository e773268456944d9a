"""Prediction jobs: feature selection, backtesting, training, scoring and forecasting."""

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.functions.vectors import select_elements, get_element_names
from courtform.layout import BOX_SCORE, GAME_KEY, SCHEDULE
from courtform.models.backtest import accuracy_report, backtest
from courtform.models.fixtures import pick_winners
from courtform.models.folds import FIRST_TESTED_SEASON, distinct_seasons
from courtform.models.linear import LinearModel, fit, weights_to_df, with_prediction
from courtform.models.ridge import Ridge
from courtform.models.selection import (
    FEATURES_TO_SELECT,
    candidates_to_df,
    forward_select,
)
from courtform.operators.links import filter_by_kind
from courtform.operators.matchups import (
    build_form_examples,
    build_matchup_examples,
    build_single_game_examples,
)
from courtform.operators.scaling import fit_scaling
from courtform.operators.schedules import find_open_fixtures, extract_scheduled_games
from courtform.operators.team_games import pack_measures
from courtform.operators.timeline import NO_NEXT_GAME
from courtform.plans.features import fit_on_past_seasons, load_scaling, save_scaling
from courtform.plans.games import append_new_pages, read_games
from courtform.runtime import cached, checkpoint_to_shared_folder
from courtform.sources.games_csv import read_games_csv
from courtform.sources.tables import publish

logger = logging.getLogger(__name__)


def select_features(
    examples: DataFrame,
    folder: str,
    count: int = FEATURES_TO_SELECT,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Run forward selection, then write and return ``selected_features`` in column order with each one's step."""
    selected = candidates_to_df(
        examples.sparkSession, forward_select(examples, count, ridge)
    )
    return publish(selected.coalesce(1), f"{folder}/selected_features")


def evaluate(
    games: DataFrame,
    folder: str,
    alpha: float = 1.0,
    count: int = FEATURES_TO_SELECT,
    start: int = FIRST_TESTED_SEASON,
    step: int = 1,
) -> DataFrame:
    """Select matchup features and backtest them. Write ``predictions``, then write and return ``accuracy``."""
    ridge = Ridge(alpha)
    with ExitStack() as stack:
        with cached(games):
            matchups = stack.enter_context(
                cached(build_matchup_examples(games, fit_scaling(games), compact=True))
            )
            # This action also materializes the matchups cache while the games are still cached.
            seasons = distinct_seasons(matchups)
        examples = _keep_selected_features(matchups, folder, count, ridge)
        predictions = backtest(examples, ridge, start, step, seasons, cache=False)
    predictions = predictions.select(
        *GAME_KEY, "season", "actual", "score", "prediction"
    )
    report = publish(
        accuracy_report(publish(predictions, f"{folder}/predictions")),
        f"{folder}/accuracy",
    )
    for overall in report.filter(col("scope") == "all").collect():
        logger.info(
            "Accuracy: %.2f%% of %d predictions",
            overall.accuracy_pct,
            overall.n_predictions,
        )
    return report


def evaluate_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Run ``evaluate`` on one team-game CSV file or a plain folder of them, and return its ``predictions``."""
    evaluate(pack_measures(read_games_csv(spark, path)), folder)
    return spark.read.parquet(f"{folder}/predictions")


def save_model(spark: SparkSession, model: LinearModel | None, folder: str) -> None:
    """Write a model's weights, keyed by feature name, to the same folder as the scaling it expects."""
    publish(weights_to_df(spark, model).coalesce(1), f"{folder}/model")


def load_model(spark: SparkSession, folder: str) -> LinearModel | None:
    """Load the model most recently saved in ``folder``, or return None if there was no training data."""
    return LinearModel.from_rows(spark.read.parquet(f"{folder}/model").collect())


def train_single_game_model(
    games: DataFrame, folder: str, before_season: int | None, alpha: float = 1.0
) -> None:
    """Fit and save the three-class model on single-game features from seasons before ``before_season``.

    The scaling is fitted on the whole table.
    """
    scaling = fit_scaling(games)
    examples = build_single_game_examples(games, scaling).filter(
        col("season") < before_season
    )
    save_scaling(games.sparkSession, scaling, folder)
    save_model(
        games.sparkSession, fit(examples, Ridge(alpha, one_vs_rest=True)), folder
    )


def score_season(games: DataFrame, folder: str, season: int | None) -> DataFrame:
    """Write and return the saved model's ``predictions`` for one season, along with the ``actual`` targets."""
    spark = games.sparkSession
    examples = build_single_game_examples(games, load_scaling(spark, folder)).filter(
        col("season") == season
    )
    predictions = with_prediction(
        examples, load_model(spark, folder)
    ).withColumnRenamed("target", "actual")
    return publish(
        predictions.select(*GAME_KEY, "actual", "prediction", "score"),
        f"{folder}/predictions",
    )


def train_for_newest_season(
    games: DataFrame, folder: str, alpha: float = 1.0
) -> int | None:
    """Fit and save a win/loss model for the latest season, and return that season.

    The scaling, training rows and labels all come from earlier seasons, so there is no data leakage.
    """
    spark = games.sparkSession
    latest_season = fit_on_past_seasons(games, folder)
    examples = build_single_game_examples(
        games.filter(col("season") < latest_season), load_scaling(spark, folder)
    )
    save_model(
        spark, fit(examples.filter(col("target") != NO_NEXT_GAME), Ridge(alpha)), folder
    )
    return latest_season


def forecast(games: DataFrame, folder: str, alpha: float = 1.0) -> DataFrame:
    """Write and return ``forecasts`` for each team's next unplayed game, based on its last game and its form."""
    is_unlabelled = col("target") == NO_NEXT_GAME
    with cached(build_form_examples(games, fit_scaling(games))) as examples:
        predictions = with_prediction(
            examples.filter(is_unlabelled),
            fit(examples.filter(~is_unlabelled), Ridge(alpha)),
        )
        return publish(
            predictions.select("team", "game_id", "date", "score", "prediction"),
            f"{folder}/forecasts",
        )


def forecast_fixtures(
    store: DataFrame, folder: str, alpha: float = 1.0, count: int = FEATURES_TO_SELECT
) -> DataFrame:
    """Write and return ``fixture_forecasts``: the predicted winner of each unplayed game in a page store's schedules.

    The store's box scores are parsed first, and all of them are used to select features and fit the matchup model.
    """
    append_new_pages(filter_by_kind(store, BOX_SCORE), folder)
    games = read_games(store.sparkSession, folder)
    ridge = Ridge(alpha)
    scaling = fit_scaling(games)
    examples = _keep_selected_features(
        checkpoint_to_shared_folder(
            build_matchup_examples(games, scaling, compact=True)
        ),
        folder,
        count,
        ridge,
    )
    model = fit(examples, ridge) if get_element_names(examples, "features") else None
    fixtures = find_open_fixtures(
        extract_scheduled_games(filter_by_kind(store, SCHEDULE)), games
    )
    with cached(fixtures):
        return publish(
            pick_winners(fixtures, games, scaling, model), f"{folder}/fixture_forecasts"
        )


def _keep_selected_features(
    examples: DataFrame, folder: str, count: int, ridge: Ridge
) -> DataFrame:
    selected = (
        select_features(examples, folder, count, ridge)
        .select("pos", "feature")
        .collect()
    )
    return select_elements(
        examples, "features", [row.feature for row in sorted(selected)]
    )
