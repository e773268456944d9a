"""Walk-forward backtests: each season is predicted by a model trained only on earlier seasons."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from courtform.functions.vectors import expand_vector
from courtform.models.blocks import Blocks
from courtform.models.folds import (
    FIRST_TESTED_SEASON,
    distinct_seasons,
    walk_forward_splits,
)
from courtform.models.linear import Learner, with_prediction_by_part
from courtform.models.ridge import Ridge
from courtform.operators.timeline import NO_NEXT_GAME
from courtform.runtime import cached, checkpoint_to_shared_folder


def backtest(
    examples: DataFrame,
    model: Learner | Estimator = Ridge(),
    start: int = FIRST_TESTED_SEASON,
    step: int = 1,
    seasons: Sequence[int] | None = None,
    cache: bool = True,
) -> DataFrame:
    """Return the examples of the test seasons with their ``actual`` target and ``prediction``, without features.

    ``Ridge`` and ``Logistic`` fit all seasons in shared passes and also add a ``score``. Any ``pyspark.ml``
    classifier is supported too, and is fitted once per season. The result is empty if there are too few seasons.
    If omitted, ``seasons`` is collected eagerly from the examples. Set ``cache=False`` if they are already cached.
    """
    with cached(examples) if cache else nullcontext(examples) as df:
        splits = walk_forward_splits(
            distinct_seasons(df) if seasons is None else seasons, start, step
        )
        if isinstance(model, Estimator):
            predictions = _backtest_with_estimator(
                expand_vector(df, "features"), model, splits
            )
        else:
            season = col("season")
            predictions = with_prediction_by_part(
                df, season, model.fit_each(Blocks.of(df, season), splits)
            )
        return checkpoint_to_shared_folder(
            predictions.withColumnRenamed("target", "actual")
        )


def accuracy_aggregates() -> list[Column]:
    """Return the aggregates ``n_predictions``, ``n_correct`` and ``accuracy_pct``, ignoring rows with no next game."""
    has_next_game = col("actual") != NO_NEXT_GAME
    n_predictions = count_if(has_next_game)
    n_correct = count_if(has_next_game & (col("prediction") == col("actual")))
    return [
        n_predictions.alias("n_predictions"),
        n_correct.alias("n_correct"),
        try_divide(100 * n_correct, n_predictions).alias("accuracy_pct"),
    ]


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return the accuracy per season, plus an overall row whose ``scope`` is 'all'."""
    report_df = predictions.rollup("season").agg(*accuracy_aggregates())
    return report_df.select(
        coalesce(col("season").cast("string"), lit("all")).alias("scope"), "*"
    ).drop("season")


def _backtest_with_estimator(
    df: DataFrame, estimator: Estimator, splits: dict[int, list[int]]
) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name != "features"]
    ml_df = df.select(
        *passthrough_cols,
        array_to_vector(col("features")).alias("features"),
        col("target").alias("label")
    )
    season_predictions = [
        estimator.fit(ml_df.filter(col("season") < season))
        .transform(ml_df.filter(col("season") == season))
        .select(*passthrough_cols, col("prediction").cast("int"))
        for season in splits
    ]
    empty_df = df.select(*passthrough_cols, lit(0).alias("prediction")).filter(
        lit(False)
    )
    return reduce(DataFrame.unionByName, season_predictions, empty_df)
