"""Streaming jobs over pages and results that maintain the team-game table, labels, current form and predictions.

The state store holds only keys. Game histories live in the output tables, where long ones can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from courtform.functions.vectors import get_element_names, vector_field
from courtform.layout import GAME_KEY, measure_names
from courtform.models.linear import with_prediction
from courtform.operators.form import form_from_recent_games
from courtform.operators.timeline import (
    FORM_GAMES,
    PLAYING_ORDER,
    history_window,
    drop_overlap_rows,
    build_team_timelines,
    with_target,
)
from courtform.plans.features import load_scaling
from courtform.plans.games import append_new_pages
from courtform.plans.prediction import load_model
from courtform.runtime import broadcast_if_small, cached
from courtform.sources.tables import Table
from courtform.streaming.runner import writer_for

_RESULT = ("game_id", "team", "season", "date", "won")
_LABEL = ("label_date", "label_game_id")
_LABEL_SCHEMA = (
    "game_id string, team string, season int, date date, won boolean, label_game_id string, label_date date, "
    "target int, period int"
)
# Sentinel ``period`` partition for a team's first and last game of each calendar year. Other games use their year.
_YEAR_ENDS = 0
_FORM_SCHEMA = (
    "team string, season int, n_games long, game_id string, date date, batch_id long, "
    "recent array<struct<date: date, game_id: string, measures: array<double>>>"
)
_PREDICTION_SCHEMA = (
    "game_id string, team string, date date, score double, prediction int"
)
_TEAM_SEASON = ["team", "season"]


def labels_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of all team-games seen so far and their labels.

    A game's previous and next games are in the same year or at a year boundary, so a lookup reads only two partitions.
    """
    return Table(
        spark,
        f"{folder}/labels",
        StructType.fromDDL(_LABEL_SCHEMA),
        GAME_KEY,
        {"period": "period"},
        "team",
    )


def current_form_table(
    spark: SparkSession, folder: str, measures: Sequence[str] = tuple(measure_names())
) -> Table:
    """Return the table of each team-season's latest game and current form."""
    schema = StructType.fromDDL(_FORM_SCHEMA).add(vector_field("form", measures))
    return Table(
        spark,
        f"{folder}/current_form",
        schema,
        _TEAM_SEASON,
        {"season": "season"},
        bucket_by="team",
    )


def read_live_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written by ``predict_arrivals``."""
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{folder}/live_predictions")


def parse_arrivals(pages: DataFrame, folder: str) -> DataStreamWriter:
    """Parse incoming box scores, append their games to the team-game table, and quarantine malformed pages."""
    return writer_for(pages, folder, "games").foreachBatch(
        lambda batch_df, batch_id: append_new_pages(batch_df, folder, batch_id)
    )


def label_arrivals(games: DataFrame, folder: str) -> DataStreamWriter:
    """Label each game with the team's next result, and relabel the preceding game when a game arrives late."""

    def upsert_labels(batch_df: DataFrame, _batch_id: int) -> None:
        table = labels_table(batch_df.sparkSession, folder)
        periods_df = batch_df.select(
            "team", explode(array(F.year("date"), lit(_YEAR_ENDS))).alias("period")
        )
        partition_filter = table.partitions_of(periods_df)
        with cached(
            _union_adjacent_games(batch_df, table.read(partition_filter))
        ) as candidates_df:
            table.upsert(_compute_label_updates(candidates_df), partition_filter)

    return writer_for(games.select(*_RESULT), folder, "labels").foreachBatch(
        upsert_labels
    )


def track_form(
    games: DataFrame, folder: str, form_games: int = FORM_GAMES
) -> DataStreamWriter:
    """Maintain each team-season's form. Each row stores its most recent games, and late games are merged in order."""
    measures = get_element_names(games, "measures")

    def upsert_form(batch_df: DataFrame, batch_id: int) -> None:
        table = current_form_table(batch_df.sparkSession, folder, measures)
        with cached(batch_df), cached(
            batch_df.groupBy(*_TEAM_SEASON).agg(F.count("*").alias("n_games"))
        ) as game_counts_df:
            partition_filter = table.partitions_of(game_counts_df)
            incoming_df = _collect_recent_games(
                batch_df, game_counts_df, form_games
            ).withColumn("batch_id", lit(batch_id).cast("long"))
            merged_df = _union_stored_games(
                incoming_df,
                table.rows_for(game_counts_df.select(*_TEAM_SEASON), partition_filter),
            )
            recent_games_desc = F.slice(sort_array("recent", asc=False), 1, form_games)
            last_game = element_at("recent", -1)
            form = form_from_recent_games(col("recent"), measures, form_games)
            updates_df = merged_df.withColumn("recent", reverse(recent_games_desc))
            table.upsert(
                updates_df.select(
                    "*",
                    last_game.game_id.alias("game_id"),
                    last_game.date.alias("date"),
                    form,
                ),
                partition_filter,
            )

    deduplicated_df = games.select(
        *_TEAM_SEASON, *PLAYING_ORDER, "measures"
    ).dropDuplicates(GAME_KEY)
    return writer_for(deduplicated_df, folder, "current_form").foreachBatch(upsert_form)


def predict_arrivals(
    games: DataFrame, folder: str, season: int | None
) -> DataStreamWriter:
    """Score each game of ``season`` exactly once, using the scaler and model saved in ``folder``."""
    spark = games.sparkSession
    features_df = load_scaling(spark, folder).apply(
        games.filter(col("season") == season)
    )
    predictions_df = with_prediction(features_df, load_model(spark, folder)).select(
        *GAME_KEY, "date", "score", "prediction"
    )
    writer = writer_for(
        predictions_df.dropDuplicates(GAME_KEY), folder, "live_predictions"
    )
    return writer.format("parquet").option("path", f"{folder}/live_predictions")


def _union_adjacent_games(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union incoming games with the stored games that may be adjacent to them, keeping stored values in ``before``."""
    first_dates_df = incoming_df.groupBy("team", F.year("date").alias("period")).agg(
        F.min("date").alias("since")
    )
    year_boundaries_df = incoming_df.select(
        "team", lit(_YEAR_ENDS).alias("period")
    ).distinct()
    lookup_keys_df = broadcast_if_small(
        first_dates_df.unionByName(year_boundaries_df, allowMissingColumns=True)
    )
    adjacent_df = stored_df.join(lookup_keys_df, ["team", "period"]).filter(
        isnull("since") | (col("label_date") >= col("since"))
    )
    existing_df = adjacent_df.select(
        *_RESULT, struct(*_LABEL, "target", "period").alias("before")
    )
    return existing_df.unionByName(incoming_df, allowMissingColumns=True)


def _compute_label_updates(candidates_df: DataFrame) -> DataFrame:
    """Return the incoming games, plus stored games whose label changed or that are no longer at a year boundary."""
    year = F.year("date")
    is_within_year = (lag(year).over(history_window()) == year) & (
        lead(year).over(history_window()) == year
    )
    timelines_df = with_target(build_team_timelines(candidates_df, reach=1))
    labeled_df = drop_overlap_rows(
        timelines_df.withColumn(
            "period", when(is_within_year, year).otherwise(_YEAR_ENDS)
        )
    )
    # A stored game's actual next game may not have been read, so keep its label unless an incoming game comes earlier.
    old_label = struct(*(f"before.{name}" for name in _LABEL))
    new_label = struct(*_LABEL)
    keep_old_label = isnotnull("before.label_date") & (
        isnull("label_date") | (old_label <= new_label)
    )
    label_cols = {
        name: when(keep_old_label, col(f"before.{name}")).otherwise(col(name))
        for name in (*_LABEL, "target")
    }
    return labeled_df.withColumns(label_cols).filter(
        ~equal_null("before", struct(*_LABEL, "target", "period"))
    )


def _union_stored_games(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Merge stored games into the incoming rows, skipping team-seasons that processed this batch before a restart."""
    previous_df = stored_df.select(
        *_TEAM_SEASON, struct("recent", "n_games", "batch_id").alias("before")
    )
    return (
        incoming_df.join(previous_df, _TEAM_SEASON, "left")
        .filter(isnull("before") | (col("before.batch_id") < col("batch_id")))
        .withColumn("recent", concat("recent", coalesce("before.recent", array())))
        .withColumn("n_games", col("n_games") + zeroifnull("before.n_games"))
        .drop("before")
    )


def _collect_recent_games(
    games: DataFrame, team_seasons_df: DataFrame, count: int
) -> DataFrame:
    """Add each team-season's latest ``count`` games as ``recent``. Each task applies the rank limit before the shuffle."""
    recency_window = Window.partitionBy(*_TEAM_SEASON).orderBy(
        *map(desc, PLAYING_ORDER)
    )
    latest_df = games.withColumn("age", row_number().over(recency_window)).filter(
        col("age") <= count
    )
    recent_df = latest_df.groupBy(*_TEAM_SEASON).agg(
        collect_list(struct(*PLAYING_ORDER, "measures")).alias("recent")
    )
    return recent_df.join(team_seasons_df, _TEAM_SEASON)
