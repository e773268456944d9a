"""A backtest without look-ahead bias: scaling and feature selection are refitted on the data before each test season.

The standard backtest scales and selects on all seasons, including the test seasons. This leakage inflates its accuracy.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, when

from courtform.functions.vectors import array_literal
from courtform.models.blocks import Blocks
from courtform.models.folds import (
    FIRST_TESTED_SEASON,
    FOLD_COUNT,
    Fold,
    distinct_seasons,
    expanding_folds,
    assign_time_block,
)
from courtform.models.moments import moments_by_part, pool_moments
from courtform.models.ridge import Ridge
from courtform.models.selection import (
    FEATURES_TO_SELECT,
    SelectionProblem,
    names_in_column_order,
    forward_select_many,
)
from courtform.models.validation import FoldedExamples, Trial
from courtform.operators.matchups import build_matchup_examples, matchup_scale_factors
from courtform.operators.scaling import Scaling, fit_past_scalings
from courtform.runtime import cached, create_small_df

_SCHEMA = "season int, selected array<string>, n_train long, n_predictions long, n_correct long, accuracy_pct double"

# Sentinel roles for rows outside a test season's training set. Training rows use their time block index as their role.
_UNUSED, _TESTED = -1, -2


def nested_backtest(
    games: DataFrame,
    n_features: int = FEATURES_TO_SELECT,
    alpha: float = 1.0,
    start: int = FIRST_TESTED_SEASON,
) -> DataFrame:
    """Return, per test season, the features selected on earlier seasons and the accuracy of the resulting model.

    The matchups are built once, unscaled. Dividing a feature by its range is equivalent to multiplying its penalty by
    the squared range, so each season's scaling is applied through the penalty and all seasons share every pass.
    """
    scalings = fit_past_scalings(games)
    if not scalings:
        return create_small_df(games.sparkSession, [], _SCHEMA)
    matchups = build_matchup_examples(
        games, Scaling.identity(scalings[max(scalings)].names), compact=True
    )
    with cached(matchups) as examples, cached(examples.drop("features")) as keys_df:
        roles = {
            season: role
            for season in distinct_seasons(keys_df)[start:]
            if (role := _assign_training_block(keys_df, season)) is not None
        }
        ridges = {
            season: Ridge(alpha * matchup_scale_factors(scalings[season]) ** 2)
            for season in roles
        }
        results = (
            _select_and_test(examples, keys_df, roles, ridges, n_features)
            if roles
            else []
        )
    return create_small_df(games.sparkSession, results, _SCHEMA)


def _assign_training_block(df: DataFrame, season: int) -> Column | None:
    """Return each row's training block or sentinel role for ``season``, or None if there are too few training rows.

    Rows whose next game falls in that season are excluded from training, as they would leak the venue and opponent.
    """
    is_train = greatest("season", "season_next") < season
    block = assign_time_block(df.filter(is_train))
    return (
        None
        if block is None
        else when(is_train, block)
        .when(col("season") == season, _TESTED)
        .otherwise(_UNUSED)
    )


def _select_and_test(
    examples: DataFrame,
    keys_df: DataFrame,
    roles: Mapping[int, Column],
    ridges: Mapping[int, Ridge],
    n_features: int,
) -> list:
    # Group rows into parts by their roles across all test seasons. The number of parts depends only on the seasons.
    role_array = array(*roles.values())
    role_combinations = sorted(
        row[0] for row in keys_df.select(role_array).distinct().collect()
    )

    def get_parts(season: int, target_roles: Sequence[int]) -> frozenset[int]:
        season_idx = list(roles).index(season)
        return frozenset(
            part
            for part, part_roles in enumerate(role_combinations)
            if part_roles[season_idx] in target_roles
        )

    problems = {
        season: SelectionProblem(
            ridge,
            [
                Fold(get_parts(season, fold.train), get_parts(season, fold.test))
                for fold in expanding_folds()
            ],
        )
        for season, ridge in ridges.items()
    }
    with Blocks.of(
        examples,
        array_position(array_literal(role_combinations, "array<int>"), role_array) - 1,
    ).held() as blocks:
        data = FoldedExamples(blocks, moments_by_part(blocks))
        selected = forward_select_many(data, problems, n_features)
        train_moments = {
            season: pool_moments(data.moments, get_parts(season, range(FOLD_COUNT + 1)))
            for season in roles
        }
        trials = [
            Trial(
                season,
                get_parts(season, [_TESTED]),
                ridge.equations(train_moments[season]).solve(
                    blocks.names, [candidate.pos for candidate in selected[season]]
                ),
            )
            for season, ridge in ridges.items()
        ]
        correct_counts = data.count_hits(trials)
    season_counts = (
        (trial.key, data.size(trial.parts), correct_counts[trial.key].item())
        for trial in trials
    )
    return [
        (
            season,
            names_in_column_order(selected[season]),
            train_moments[season].count,
            n_test,
            n_correct,
            100 * n_correct / n_test,
        )
        for season, n_test, n_correct in season_counts
    ]
