"""Feature jobs that write ``matchups``, ``scaling``, ``rolling_form`` and ``latest_form`` to their output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, lit, when
from pyspark.sql.types import StructType

from courtform.functions.vectors import get_element_names, vector_field
from courtform.layout import GAME_KEY, measure_names, require_columns
from courtform.operators.form import (
    COPARTITION_JOIN_SETTING,
    compute_changed_form,
    latest_form,
    rolling_form,
)
from courtform.operators.matchups import build_matchup_examples, drop_warmup_games
from courtform.operators.scaling import Scaling, fit_past_scalings, fit_scaling
from courtform.operators.team_games import METADATA_COLUMNS
from courtform.operators.timeline import FORM_GAMES
from courtform.runtime import cached, filter_by_keys, session_setting, create_small_df
from courtform.sources.tables import Table, publish

_FORM_SCHEMA = (
    "game_id string, team string, season int, date date, since_game_id string"
)


def build_matchups(
    games: DataFrame, folder: str, form_games: int = FORM_GAMES
) -> DataFrame:
    """Write and return the matchup table. Also write its ``candidate_names`` and the fitted ``scaling``."""
    require_columns(games, [*METADATA_COLUMNS, "measures"])
    spark = games.sparkSession
    scaling = fit_scaling(games)
    save_scaling(spark, scaling, folder)
    matchups = build_matchup_examples(games, scaling, form_games).withColumnRenamed(
        "features", "candidates"
    )
    candidate_names = create_small_df(
        spark,
        enumerate(get_element_names(matchups, "candidates")),
        "pos int, candidate string",
    )
    publish(candidate_names, f"{folder}/candidate_names")
    return publish(matchups, f"{folder}/matchups")


def save_scaling(spark: SparkSession, scaling: Scaling, folder: str) -> None:
    """Write each feature's name, minimum and maximum."""
    publish(scaling.to_frame(spark).coalesce(1), f"{folder}/scaling")


def load_scaling(spark: SparkSession, folder: str) -> Scaling:
    """Load the scaling most recently saved in ``folder``."""
    return Scaling.from_rows(spark.read.parquet(f"{folder}/scaling").collect())


def fit_on_past_seasons(games: DataFrame, folder: str) -> int | None:
    """Fit and save the scaling on all seasons before the latest one.

    Return the latest season, or None if there is no earlier season to fit on.
    """
    scalings = fit_past_scalings(games)
    latest_season = max(scalings, default=None)
    save_scaling(
        games.sparkSession, scalings.get(latest_season, Scaling([], [], [])), folder
    )
    return latest_season


def scale_with_saved(games: DataFrame, folder: str) -> DataFrame:
    """Deduplicate games and apply the saved scaling. ``n_outside`` counts each row's out-of-range features."""
    scaling = load_scaling(games.sparkSession, folder)
    return scaling.apply(
        games.dropDuplicates(GAME_KEY).withColumn(
            "n_outside", scaling.count_outside(games)
        )
    )


def publish_latest_form(
    games: DataFrame, folder: str, form_games: int = FORM_GAMES
) -> DataFrame:
    """Write and return one row per team with its current form, overwriting the output of earlier runs."""
    return publish(latest_form(games, form_games), f"{folder}/latest_form")


def form_table(
    spark: SparkSession, folder: str, measures: Sequence[str] = tuple(measure_names())
) -> Table:
    """Return the form table: team-games with a complete window, partitioned by season and bucketed by team."""
    schema = (
        StructType.fromDDL(_FORM_SCHEMA)
        .add(vector_field("form", measures))
        .add("change", "string")
    )
    return Table(
        spark,
        f"{folder}/rolling_form",
        schema,
        GAME_KEY,
        {"season": "season"},
        bucket_by="team",
    )


def build_form(games: DataFrame, folder: str, form_games: int = FORM_GAMES) -> None:
    """Rebuild the form table from scratch."""
    rows = _select_complete_windows(
        rolling_form(games, form_games), form_games
    ).withColumn("change", lit("unchanged"))
    form_table(
        games.sparkSession, folder, get_element_names(games, "measures")
    ).replace(rows)


def refresh_form(
    games: DataFrame, new_games: DataFrame, folder: str, form_games: int = FORM_GAMES
) -> None:
    """Incrementally update the form table after ``new_games``, which may be late-arriving, were added to ``games``.

    Only the affected seasons are read, and only the affected team-seasons are recomputed. Upserted rows have
    ``change`` set to 'inserted' or 'updated'. Adding a game to a window frame evicts the oldest one, so a frame has
    changed if and only if its oldest game has.
    """
    table = form_table(games.sparkSession, folder, get_element_names(games, "measures"))
    change_type = when(isnull("stored_since"), "inserted").otherwise("updated")
    with cached(new_games.select("team", "season").distinct()) as affected_keys:
        seasons = affected_keys.agg(collect_set("season")).first()[0]
        stored = table.rows_for(affected_keys).select(
            *GAME_KEY, col("since_game_id").alias("stored_since")
        )
        with cached(
            filter_by_keys(games.filter(col("season").isin(seasons)), affected_keys)
        ) as affected_games:
            changed = _select_complete_windows(
                compute_changed_form(affected_games, stored, form_games), form_games
            )
            with session_setting(games.sparkSession, *COPARTITION_JOIN_SETTING):
                table.upsert(changed.withColumn("change", change_type))


def _select_complete_windows(form_df: DataFrame, form_games: int) -> DataFrame:
    return drop_warmup_games(form_df, form_games).drop("game_no")
