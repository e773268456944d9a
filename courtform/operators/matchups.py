"""Build training examples: team-games with ``features`` and a ``target`` taken from the team's next game.

The order of the steps affects the result. Rows are labelled and scaled first, so labels and scaling ranges include
each season's warm-up games; form, next game and opponent are then taken from the games after the warm-up.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lag,
    lead,
    least,
    struct,
    when,
)

from courtform.functions.vectors import get_vector_coding, expand_vector, alias_vector
from courtform.operators.scaling import Scaling
from courtform.operators.team_games import METADATA_COLUMNS
from courtform.operators.timeline import (
    FORM_GAMES,
    TimelineKeys,
    held_keys,
    season_window,
    drop_overlap_rows,
    build_team_timelines,
    with_compact_form,
    with_form,
    with_next_game,
    with_target,
)

# Limits partition size: each partition is sorted in one task and, once cached, fetched whole by remote tasks.
GAMES_PER_PARTITION = 100_000

_NEXT_GAME = ("game_id", "date", "home", "team_opp", "season", "won")


def label_games(games: DataFrame) -> DataFrame:
    """Deduplicate team-games and add the ``target`` label."""
    return drop_overlap_rows(with_target(build_team_timelines(games, reach=1))).drop(
        "game_no"
    )


def build_single_game_examples(games: DataFrame, scaling: Scaling) -> DataFrame:
    """Build one example per team-game, using only that game's features."""
    return scaling.apply(label_games(games.select(*METADATA_COLUMNS, "measures")))


def build_form_examples(
    games: DataFrame, scaling: Scaling, form_games: int = FORM_GAMES
) -> DataFrame:
    """Build one example per team-game after the warm-up, concatenating that game's features and the team's form."""
    feature_names = scaling.names + form_feature_names(scaling.names, form_games)
    rows = with_features_and_form(games, scaling, form_games)
    return rows.select(
        *METADATA_COLUMNS,
        "target",
        alias_vector(concat("features", "form"), "features", feature_names),
    )


def build_matchup_examples(
    games: DataFrame,
    scaling: Scaling,
    form_games: int = FORM_GAMES,
    compact: bool = False,
) -> DataFrame:
    """Build examples for team-games where both the team and its next opponent are past the warm-up.

    Each vector holds the game's features, the team's form, the next venue and the opponent's form, in that order.
    Vectors are shuffled in compact encoding. With ``compact`` they are returned that way, which all models accept and
    which keeps their caches small; otherwise they are expanded to arrays at the end.
    """
    scaled = scaling.apply_compact(games.select(*METADATA_COLUMNS, "measures"))
    with held_keys(games) as keys:
        timelines = _build_lookahead_timelines(scaled, form_games, keys)
    rows = drop_warmup_games(
        drop_overlap_rows(
            with_compact_form(timelines, form_games, ["season", "won", "home_next"])
        ),
        form_games,
    )
    feature_names = matchup_feature_names(scaling.names, form_games)
    form_coding = get_vector_coding(rows, "form")
    # Exclude the last element, which is the opponent's ``home_next``.
    coding = (get_vector_coding(rows, "features") + form_coding + form_coding).only(
        range(len(feature_names))
    )
    examples = with_next_opponent(
        _repartition_by_next_game(rows, keys.total), ["form"]
    ).select(
        *METADATA_COLUMNS,
        "target",
        *(f"{name}_next" for name in _NEXT_GAME),
        alias_vector(
            concat("features", "form", "opponent.form"),
            "features",
            feature_names,
            coding,
        ),
    )
    return examples if compact else expand_vector(examples, "features")


def form_feature_names(
    features: Sequence[str], form_games: int = FORM_GAMES, side: str = ""
) -> list[str]:
    """Return a form vector's feature names. The last two, the game's own season and result, are not averaged."""
    return [f"{name}_{form_games}{side}" for name in (*features, "season", "won")]


def matchup_feature_names(
    features: Sequence[str], form_games: int = FORM_GAMES
) -> list[str]:
    """Return a matchup vector's feature names; the suffix '_x' marks the team and '_y' its next opponent."""
    return [
        *features,
        *form_feature_names(features, form_games, "_x"),
        "home_next",
        *form_feature_names(features, form_games, "_y"),
    ]


def matchup_scale_factors(scaling: Scaling) -> np.ndarray:
    """Return the divisor that ``scaling`` applies to each element of a matchup vector."""
    form_spans = np.append(scaling.spans, [1.0, 1.0])
    return np.concatenate([scaling.spans, form_spans, [1.0], form_spans])


def build_lookahead_schedule(
    games: DataFrame, form_games: int = FORM_GAMES
) -> DataFrame:
    """Return distinct team-games with ``game_no``, label, next game and ``wins`` in the form window, but no measures."""
    timelines = _build_lookahead_timelines(games.select(*METADATA_COLUMNS), form_games)
    wins = count_if("won").over(season_window().rowsBetween(1 - form_games, 0))
    return drop_overlap_rows(timelines.withColumn("wins", wins))


def drop_warmup_games(rows: DataFrame, form_games: int = FORM_GAMES) -> DataFrame:
    """Drop the games at the start of each team's season that do not have a full form window yet."""
    return rows.filter(col("game_no") >= form_games)


def next_opponent(columns: Sequence[str]) -> Column:
    """Return ``columns`` from the opponent's row that has the same next game; null if there is no such row.

    A game is the next game of at most one row per team, so each window partition has one or two rows. Unlike a
    self-join, the window computes and shuffles its input only once.
    """
    matchup_window = Window.partitionBy(*_next_game_key()).orderBy("team")
    values = struct(*columns)
    self_match = when(col("team") == col("team_opp_next"), values)
    opponent_values = coalesce(
        lead(values).over(matchup_window), lag(values).over(matchup_window), self_match
    )
    return when(col("game_id_next").isNotNull(), opponent_values)


def with_next_opponent(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_opponent`` as the ``opponent`` struct and drop unmatched rows."""
    rows_with_next_game = rows.filter(col("game_id_next").isNotNull())
    return rows_with_next_game.withColumn("opponent", next_opponent(columns)).filter(
        col("opponent").isNotNull()
    )


def _next_game_key() -> list[Column]:
    team_columns = "team", "team_opp_next"
    return [
        col("game_id_next"),
        col("date_next"),
        least(*team_columns),
        greatest(*team_columns),
    ]


def _repartition_by_next_game(rows: DataFrame, games: int) -> DataFrame:
    """Repartition by the ``next_opponent`` window key, scaling the partition count with the number of ``games``."""
    if games <= GAMES_PER_PARTITION:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * ceil(games / (parallelism * GAMES_PER_PARTITION)),
        *_next_game_key(),
    )


def _build_lookahead_timelines(
    games: DataFrame, form_games: int, keys: TimelineKeys | None = None
) -> DataFrame:
    return with_next_game(
        with_target(build_team_timelines(games, form_games, keys)),
        _NEXT_GAME,
        form_games,
    )


def with_features_and_form(
    games: DataFrame, scaling: Scaling, form_games: int = FORM_GAMES
) -> DataFrame:
    """Return each team-game after the warm-up with its label, next game, scaled ``features`` and ``form``."""
    timelines = _build_lookahead_timelines(
        games.select(*METADATA_COLUMNS, "measures"), form_games
    )
    rows = drop_warmup_games(
        drop_overlap_rows(with_form(timelines, form_games, scaling)), form_games
    )
    season_and_result = array(col("season").cast("double"), col("won").cast("double"))
    return rows.withColumn("form", concat("form", season_and_result))
