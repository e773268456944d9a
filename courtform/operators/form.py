"""Team form: the rolling mean of each measure over a team's most recent games within a season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    equal_null,
    lag,
    lead,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from courtform.functions.vectors import finite_or_null, alias_vector
from courtform.layout import GAME_KEY
from courtform.operators.timeline import (
    FORM_GAMES,
    held_keys,
    history_window,
    season_window,
    drop_overlap_rows,
    build_team_timelines,
    with_form,
)

# Lets Spark skip the shuffle when both sides of a join are partitioned by the same subset of the join keys.
COPARTITION_JOIN_SETTING = ("spark.sql.requireAllClusterKeysForCoPartition", "false")

_GAME_COLUMNS = ("game_id", "team", "season", "date", "measures")


def rolling_form(games: DataFrame, form_games: int = FORM_GAMES) -> DataFrame:
    """Return each team-game with ``game_no``, unscaled ``form`` and ``since_game_id``, the window's oldest game."""
    return _compute_timeline_form(_build_form_timelines(games, form_games), form_games)


def compute_changed_form(
    games: DataFrame, stored_keys: DataFrame, form_games: int = FORM_GAMES
) -> DataFrame:
    """Return ``rolling_form`` rows whose ``since_game_id`` differs from ``stored_since`` in ``stored_keys``.

    With ``COPARTITION_JOIN_SETTING``, the stored keys are repartitioned to match the games, so the join shuffles no vectors.
    """
    timelines = _build_form_timelines(games, form_games)
    copartitioned_keys = (
        timelines.select(*GAME_KEY, "slice")
        .join(stored_keys, GAME_KEY)
        .repartition("team", "slice")
    )
    # Join before the last window, which restores the partitioning if Spark decides to shuffle for the join.
    joined = timelines.join(
        copartitioned_keys.hint("shuffle_hash"), [*GAME_KEY, "slice"], "left"
    )
    return _compute_timeline_form(joined, form_games).filter(
        ~equal_null("since_game_id", "stored_since")
    )


def latest_form(games: DataFrame, form_games: int = FORM_GAMES) -> DataFrame:
    """Return each team's latest game, with its game count for that season and its form after that game."""
    game_columns = ["team", "game_id", "season", "date", "won"]
    timelines = build_team_timelines(
        games.select(*game_columns, "measures"), form_games
    ).withColumns(
        {
            "closes_season": lead("game_id", form_games).over(season_window()).isNull(),
            "is_last": lead("game_id").over(history_window()).isNull(),
        }
    )
    forms = drop_overlap_rows(with_form(timelines.filter("closes_season"), form_games))
    return forms.filter("is_last").select(
        *game_columns, col("game_no").alias("n_games"), "form"
    )


def form_from_recent_games(
    recent_games: Column, measure_names: Sequence[str], form_games: int = FORM_GAMES
) -> Column:
    """Compute ``form`` by averaging ``measures`` over an array of a season's latest games; null if there are too few."""
    totals = aggregate(
        recent_games["measures"],
        array_repeat(lit(0.0), len(measure_names)),
        lambda acc, values: zip_with(acc, values, lambda total, value: total + value),
    )
    means = transform(totals, lambda total: finite_or_null(total) / form_games)
    return alias_vector(
        when(size(recent_games) == form_games, means), "form", measure_names
    )


def _build_form_timelines(games: DataFrame, form_games: int) -> DataFrame:
    with held_keys(games) as keys:
        return build_team_timelines(games.select(*_GAME_COLUMNS), form_games, keys)


def _compute_timeline_form(timelines: DataFrame, form_games: int) -> DataFrame:
    timelines = timelines.withColumn(
        "since_game_id", lag("game_id", form_games - 1).over(season_window())
    )
    return drop_overlap_rows(with_form(timelines, form_games))
