"""Queries about features: cleaning, scaling, labels, form, matchups and folds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.layout import GAME_KEY
from courtform.models import diagnostics, folds
from courtform.operators import audits, form, matchups, scaling
from courtform.operators.ordering import with_row_index
from courtform.plans import features
from courtform.runtime import new_scratch_path
from courtform.sources.datasets import team_games

NEXT_GAME_COLUMNS = ("game_id_next", "date_next", "home_next", "team_opp_next")

FIRST_FORM_AT = datetime(2025, 1, 15, tzinfo=UTC)


def column_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each measure's null count and range, and whether it is retained as a feature."""
    return audits.profile_columns(team_games(spark, dataset))


def scaled_features(spark: SparkSession, dataset: str) -> DataFrame:
    """Return every team-game with its features min-max scaled to [0, 1], and save the feature names and ranges."""
    games = team_games(spark, dataset)
    fitted_scaling = scaling.fit_scaling(games)
    features.save_scaling(spark, fitted_scaling, new_scratch_path(spark, "scaling"))
    return fitted_scaling.apply(
        games.select(*GAME_KEY, "season", "measures").dropDuplicates(GAME_KEY)
    )


def scale_on_past_seasons(spark: SparkSession, dataset: str) -> DataFrame:
    """Scale the latest season using the saved ranges of the earlier seasons."""
    games = team_games(spark, dataset)
    folder = new_scratch_path(spark, "scaling")
    latest_season_games = games.filter(
        col("season") == features.fit_on_past_seasons(games, folder)
    )
    return features.scale_with_saved(latest_season_games, folder).select(
        *GAME_KEY, "features", "n_outside"
    )


def next_game_target(spark: SparkSession, dataset: str) -> DataFrame:
    """Label every team-game with the result of the team's next game."""
    games = team_games(spark, dataset).select(*GAME_KEY, "season", "date", "won")
    return matchups.label_games(games).drop("label_date")


def rolling_form(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each team's ten-game rolling mean of every measure within a season."""
    return form.rolling_form(team_games(spark, dataset)).drop("since_game_id")


def latest_team_form(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return each team's current form."""
    return features.publish_latest_form(
        team_games(spark, dataset), new_scratch_path(spark, "form")
    )


def form_refresh_late_games(
    spark: SparkSession, dataset: str, built_at: datetime = FIRST_FORM_AT
) -> DataFrame:
    """Build the form table as of ``built_at``, refresh it with all games loaded since, and return it."""
    games = team_games(spark, dataset)
    folder = new_scratch_path(spark, "form")
    is_initial_load = col("loaded_at") < built_at
    features.build_form(games.filter(is_initial_load), folder)
    features.refresh_form(games, games.filter(~is_initial_load), folder)
    return features.form_table(spark, folder).read().drop("since_game_id")


def next_game_columns(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the games after each season's warm-up, with the id, date, home flag and opponent of the next game."""
    rows = matchups.drop_warmup_games(
        matchups.build_lookahead_schedule(team_games(spark, dataset))
    )
    return rows.select(*GAME_KEY, "season", "date", *NEXT_GAME_COLUMNS)


def matchup_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the keys that pair each team's row with the matching row of its next opponent."""
    pairs = matchups.with_next_opponent(
        matchups.build_lookahead_schedule(team_games(spark, dataset)), GAME_KEY
    )
    team_keys = (col(name).alias(f"{name}_x") for name in GAME_KEY)
    opponent_keys = (col(f"opponent.{name}").alias(f"{name}_y") for name in GAME_KEY)
    return pairs.select(*team_keys, *opponent_keys, "game_id_next", "date_next")


def games_to_matchups(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the matchup table, which holds both teams' pre-game form and the result."""
    matchups_df = features.build_matchups(
        team_games(spark, dataset), new_scratch_path(spark, "matchups")
    )
    return matchups_df.select(
        *GAME_KEY, "season", "date", "home", "target", *NEXT_GAME_COLUMNS, "candidates"
    )


def chronological_index(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign every team-game a consecutive row index in chronological order."""
    return with_row_index(
        team_games(spark, dataset).select(*GAME_KEY, "date", "home"),
        folds.CHRONOLOGICAL_ORDER,
    )


def time_series_folds(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the training and test rows of three expanding-window folds."""
    fold_assignments = folds.assign_fold_roles(
        team_games(spark, dataset).select(*folds.CHRONOLOGICAL_ORDER)
    )
    return fold_assignments.select("fold", *GAME_KEY, "date", "role")


def approx_fold_boundaries(spark: SparkSession, dataset: str) -> DataFrame:
    """Return three expanding-window folds with roughly equal test sizes, split on date boundaries."""
    return folds.build_date_folds(team_games(spark, dataset))


def season_splits(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize the backtest splits: the size and label balance of each season's training and test matchups."""
    rows = matchups.build_lookahead_schedule(team_games(spark, dataset))
    return folds.season_splits(matchups.with_next_opponent(rows, ["team"]))


def row_attrition(spark: SparkSession, dataset: str) -> DataFrame:
    """Report, per season, where rows are dropped between the team-game table and the matchup table."""
    return audits.row_attrition_report(team_games(spark, dataset))


def label_boundary_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the matchups whose label and next-game features refer to different games."""
    return audits.find_mislabelled_matchups(team_games(spark, dataset))


def feature_correlations(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return diagnostics.feature_correlations(team_games(spark, dataset))


def approx_feature_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate each measure's median and tail quantiles per season to detect drift and outliers."""
    return audits.season_quantiles(team_games(spark, dataset))
