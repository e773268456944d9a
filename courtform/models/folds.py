"""Time-based train/test splits: a model is only tested on rows that come after its training rows."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from courtform.layout import GAME_KEY
from courtform.operators.ordering import compute_equal_block_boundaries

# Sort key that defines a total chronological order over team-games.
CHRONOLOGICAL_ORDER = ("date", "game_id", "home", "team")
FOLD_COUNT = 3
FIRST_TESTED_SEASON = 2


class Fold(NamedTuple):
    """The training and test part IDs of one cross-validation fold."""

    train: frozenset[int]
    test: frozenset[int]


def assign_time_block(df: DataFrame, n_folds: int = FOLD_COUNT) -> Column | None:
    """Return a column with each row's chronological block index, 0 to ``n_folds``, or None if there are too few rows.

    Blocks 1 and up are equal in size and block 0 takes the remainder, so a boundary may split a game's two rows.
    """
    boundaries = compute_equal_block_boundaries(df, CHRONOLOGICAL_ORDER, n_folds + 1)
    return boundaries.slice_of_row() if boundaries.keys else None


def expanding_folds(n_folds: int = FOLD_COUNT) -> list[Fold]:
    """Return expanding-window folds over ``assign_time_block``: each tests one block and trains on all earlier ones."""
    return [
        Fold(frozenset(range(block)), frozenset([block]))
        for block in range(1, n_folds + 1)
    ]


def assign_fold_roles(games: DataFrame, n_folds: int = FOLD_COUNT) -> DataFrame:
    """Return one row per ``fold`` and distinct team-game in that fold, with its ``role``: 'train' or 'test'."""
    block = assign_time_block(games, n_folds)
    block_df = games.dropDuplicates(GAME_KEY).withColumn(
        "block", lit(None).cast("int") if block is None else block
    )
    fold_df = block_df.withColumn(
        "fold", explode(sequence("block", lit(n_folds)))
    ).filter(col("fold") > 0)
    return fold_df.withColumn(
        "role", when(col("block") == col("fold"), "test").otherwise("train")
    ).drop("block")


def build_date_folds(games: DataFrame, n_folds: int = FOLD_COUNT) -> DataFrame:
    """Build expanding-window folds of near-equal test size, aligned to date boundaries so that no game is split.

    Games are aggregated by day first. That leaves at most one row per date, so exact quantiles are cheap to compute.
    """
    daily_df = (
        games.select(*GAME_KEY, "date")
        .distinct()
        .groupBy("date")
        .agg(count("*").alias("n"))
    )
    running_total = F.sum("n").over(Window.orderBy("date"))
    daily_df = daily_df.withColumns(
        {
            "n_train": running_total - col("n"),
            "n_all": F.sum("n").over(Window.partitionBy()),
        }
    )
    quantile_rank = floor(col("fold") * col("n_all") / (n_folds + 1))
    fold_starts = daily_df.withColumn(
        "fold", explode(sequence(lit(1), lit(n_folds)))
    ).filter(quantile_rank.between(col("n_train"), col("n_train") + col("n") - 1))
    test_end = coalesce(lead("n_train").over(Window.orderBy("fold")), "n_all")
    return fold_starts.select(
        "fold",
        col("date").alias("test_from"),
        "n_train",
        (test_end - col("n_train")).alias("n_test"),
    )


def distinct_seasons(df: DataFrame) -> list[int]:
    """Return the distinct seasons in ascending order."""
    return sorted(row.season for row in df.select("season").distinct().collect())


def walk_forward_splits(
    seasons: Iterable[int], start: int = FIRST_TESTED_SEASON, step: int = 1
) -> dict[int, list[int]]:
    """Map each test season to all earlier seasons. ``start`` and ``step`` count the seasons present, not years."""
    if start < 1 or step < 1:
        raise ValueError("start and step must be at least 1")
    sorted_seasons = sorted(seasons)
    return {
        sorted_seasons[index]: sorted_seasons[:index]
        for index in range(start, len(sorted_seasons), step)
    }


def season_splits(
    examples: DataFrame, start: int = FIRST_TESTED_SEASON, step: int = 1
) -> DataFrame:
    """Report whether each season is backtested, with row and win counts for that season and for all earlier ones."""
    season_counts = examples.groupBy("season").agg(
        count("*").alias("n_test"), count_if(col("target") == 1).alias("n_test_wins")
    )
    season_window = Window.orderBy("season")
    season_idx = row_number().over(season_window) - 1
    return season_counts.select(
        "season",
        season_idx.alias("season_idx"),
        ((season_idx >= start) & ((season_idx - start) % step == 0)).alias("tested"),
        (F.sum("n_test").over(season_window) - col("n_test")).alias("n_train"),
        (F.sum("n_test_wins").over(season_window) - col("n_test_wins")).alias(
            "n_train_wins"
        ),
        "n_test",
        "n_test_wins",
    )
