"""Score fixtures (scheduled but unplayed games) with a matchup model.

A team's *basis* is its latest game before the fixture in the same season. The model is linear, so each basis is
reduced to two values before any join: its contribution to the team's own score and to the opponent's.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    last,
    lit,
    posexplode,
    struct,
    when,
)

from courtform.models.linear import TIE_TOLERANCE, LinearModel
from courtform.operators.matchups import form_feature_names, with_features_and_form
from courtform.operators.scaling import Scaling
from courtform.operators.schedules import FIXTURE_KEY


def pick_winners(
    fixtures: DataFrame, games: DataFrame, scaling: Scaling, model: LinearModel | None
) -> DataFrame:
    """Return each fixture with its ``host_score``, ``visitor_score`` and ``pick``. Ties go to the host.

    All three are null if ``model`` is None, or if either team has no basis after its season's warm-up period.
    """
    if model is None:
        null_score = lit(None).cast("double")
        scored_df = fixtures.withColumns(
            {"host_score": null_score, "visitor_score": null_score}
        )
    else:
        teams_df = fixtures.select(
            "*", posexplode(array("visitor", "host")).alias("home", "team")
        )
        basis_df = _asof_join_basis(
            teams_df.select("team", "season", "date"),
            _compute_score_contributions(games, scaling, model),
        )
        home_weight = dict(zip(model.names, model.weights[0].tolist())).get(
            "home_next", 0.0
        )

        def team_score(home: int) -> Column:
            contribution = when(col("home") == home, col("basis.own")).otherwise(
                col("basis.other")
            )
            return when(
                count("basis") == 2,
                F.sum(contribution) + float(model.intercepts[0]) + home * home_weight,
            )

        by_fixture = teams_df.join(basis_df, ["team", "season", "date"]).groupBy(
            *FIXTURE_KEY
        )
        scored_df = by_fixture.agg(
            team_score(1).alias("host_score"), team_score(0).alias("visitor_score")
        )
    margin = col("visitor_score") - col("host_score")
    return scored_df.withColumn(
        "pick",
        when(margin > TIE_TOLERANCE, col("visitor")).when(
            margin <= TIE_TOLERANCE, col("host")
        ),
    )


def _compute_score_contributions(
    games: DataFrame, scaling: Scaling, model: LinearModel
) -> DataFrame:
    weights = dict(zip(model.names, model.weights[0].tolist()))

    def weighted_sum(vector_col: str, names: list[str]) -> Column:
        return sum(
            (
                weights[name] * get(vector_col, i)
                for i, name in enumerate(names)
                if name in weights
            ),
            lit(0.0),
        )

    own_contribution = weighted_sum("features", scaling.names) + weighted_sum(
        "form", form_feature_names(scaling.names, side="_x")
    )
    opponent_contribution = weighted_sum(
        "form", form_feature_names(scaling.names, side="_y")
    )
    basis = struct(
        "game_id", own_contribution.alias("own"), opponent_contribution.alias("other")
    ).alias("basis")
    return with_features_and_form(games, scaling).select(
        "team", "season", "date", basis
    )


def _asof_join_basis(dates_df: DataFrame, basis_df: DataFrame) -> DataFrame:
    """Return the latest ``basis`` from a strictly earlier date for each team, season and date in either input.

    Games are first deduplicated to one per day, so a window partition is bounded by the number of days in a season.
    """
    daily_df = (
        basis_df.unionByName(dates_df, allowMissingColumns=True)
        .groupBy(*dates_df.columns)
        .agg(F.max("basis").alias("basis"))
    )
    lookback_window = (
        Window.partitionBy("team", "season")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_df.withColumn(
        "basis", last("basis", ignorenulls=True).over(lookback_window)
    )
