"""Diagnostic reports for features and backtest results."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    when,
)

from courtform.functions.vectors import array_literal
from courtform.layout import GAME_KEY
from courtform.models.backtest import accuracy_aggregates
from courtform.models.blocks import Blocks
from courtform.models.folds import FIRST_TESTED_SEASON
from courtform.models.linear import TIE_TOLERANCE
from courtform.models.moments import moments_by_part
from courtform.operators.matchups import build_lookahead_schedule, with_next_opponent
from courtform.operators.scaling import Scaling, fit_scaling
from courtform.runtime import create_small_df

BINS_PER_UNIT = 10


def baseline_accuracy(games: DataFrame, start: int = FIRST_TESTED_SEASON) -> DataFrame:
    """Return the per-season accuracy of three heuristic baselines on the backtest's rows, for model comparison."""
    matchups_df = with_next_opponent(build_lookahead_schedule(games), ["wins"])
    is_home = col("home_next") == 1
    win_diff = col("wins") - col("opponent.wins")
    rules = {
        "home_side": is_home,
        "last_result": col("won"),
        "more_wins": (win_diff > 0) | ((win_diff == 0) & is_home),
    }
    wide_df = matchups_df.withColumns(
        {
            "actual": col("target"),
            **{rule: expr.cast("int") for rule, expr in rules.items()},
        }
    )
    predictions = wide_df.unpivot(
        ["season", "actual"], list(rules), "rule", "prediction"
    )
    accuracy_df = predictions.groupBy("rule", "season").agg(*accuracy_aggregates())
    ranked_df = accuracy_df.withColumn(
        "number", row_number().over(Window.partitionBy("rule").orderBy("season"))
    )
    return ranked_df.filter(col("number") > start).drop("number")


def pick_game_winners(predictions: DataFrame) -> DataFrame:
    """Combine both teams' predictions into one pick per upcoming game, and flag whether they agree on the winner."""
    matchups_df = with_next_opponent(predictions, ["score", "prediction", "won_next"])
    opponent = col("opponent")
    favours_opponent = opponent.score - col("score") > TIE_TOLERANCE
    return matchups_df.filter(col("team") < col("team_opp_next")).select(
        "game_id_next",
        col("team").alias("team_x"),
        col("team_opp_next").alias("team_y"),
        col("prediction").alias("prediction_x"),
        opponent.prediction.alias("prediction_y"),
        (col("prediction") != opponent.prediction).alias("consistent"),
        when(favours_opponent, col("team_opp_next"))
        .otherwise(col("team"))
        .alias("pick"),
        when(favours_opponent, opponent.won_next)
        .otherwise(col("won_next"))
        .alias("pick_won"),
    )


def calibration_report(predictions: DataFrame) -> DataFrame:
    """Return the observed win rate per 0.1-wide ridge score bin. Scores outside [-1, 1] go in the outermost bins."""
    raw_bin = floor(BINS_PER_UNIT * (col("score") - TIE_TOLERANCE))
    score_bin = least(
        greatest(raw_bin, lit(-BINS_PER_UNIT)), lit(BINS_PER_UNIT - 1)
    ).cast("int")
    n_wins = count_if(col("actual") == 1)
    return predictions.groupBy(score_bin.alias("bin")).agg(
        count("*").alias("n_predictions"),
        n_wins.alias("n_wins"),
        (n_wins / count("*")).alias("win_rate"),
        avg("score").alias("mean_score"),
    )


def feature_correlations(games: DataFrame) -> DataFrame:
    """Return each feature pair's Pearson correlation (null if either is constant) and whether they are identical."""
    scaling = fit_scaling(games)
    examples = scaling.apply(games.dropDuplicates(GAME_KEY)).withColumn(
        "target", lit(0)
    )
    rows = []
    if moments := moments_by_part(Blocks.of(examples)).get(0):
        centered_norms = np.sqrt(moments.scatter.diagonal())
        identical_pairs = _find_identical_pairs(games, scaling, moments.mean)
        for (a, name_a), (b, name_b) in combinations(enumerate(scaling.names), 2):
            denominator = centered_norms[a] * centered_norms[b]
            correlation = (
                min(max(moments.scatter[a, b] / denominator, -1.0), 1.0)
                if denominator
                else None
            )
            rows.append(
                (name_a, name_b, correlation, (name_a, name_b) in identical_pairs)
            )
    schema = "feature_a string, feature_b string, correlation double, identical boolean"
    return create_small_df(games.sparkSession, rows, schema)


def _find_identical_pairs(
    games: DataFrame, scaling: Scaling, scaled_means: np.ndarray
) -> set[tuple[str, str]]:
    """Find identical features: take pairs with equal range and mean, then drop any that differ, in a single pass."""
    feature_stats = zip(scaling.names, zip(scaling.lows, scaling.highs), scaled_means)
    candidate_pairs = {
        (a, b)
        for (a, range_a, mean_a), (b, range_b, mean_b) in combinations(feature_stats, 2)
        if range_a == range_b and abs(mean_a - mean_b) < 1e-6
    }
    names = sorted({name for pair in candidate_pairs for name in pair})
    index_pairs = array_literal(
        [{"a": names.index(a), "b": names.index(b)} for a, b in candidate_pairs],
        "struct<a:int,b:int>",
    )
    mismatches = F.filter(
        index_pairs, lambda pair: get("features", pair.a) != get("features", pair.b)
    )
    mismatched_pairs = (
        Scaling.identity(names)
        .apply(games)
        .select(inline(mismatches))
        .distinct()
        .collect()
    )
    return candidate_pairs - {(names[a], names[b]) for a, b in mismatched_pairs}
