"""Window operations over each team's games in playing order: game numbers, labels, next games and rolling means.

Partitioning by team alone is prone to skew, since one team code can account for a third of all rows.
``build_team_timelines`` therefore splits long histories into slices, each padded with the few *overlap* rows on either
side that its windows need. The other steps are plain windows over ``(team, slice)`` and share one shuffle::

    labelled = drop_overlap_rows(with_target(build_team_timelines(games)))
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    equal_null,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from courtform.functions.compact import Coding, Slot
from courtform.functions.vectors import (
    get_vector_coding,
    from_matrix,
    get_element_names,
    to_matrix,
    vector_field,
)
from courtform.layout import GAME_KEY
from courtform.operators.ordering import SliceBoundaries, compute_slice_boundaries
from courtform.operators.scaling import Scaling
from courtform.runtime import (
    broadcast_if_small,
    cached,
    checkpoint_to_shared_folder,
    limit_arrow_batch_size,
    get_task_count,
)

FORM_GAMES = 10
# Target value for a team's last game. Otherwise the target is 0 for a loss or draw and 1 for a win.
NO_NEXT_GAME = 2

PLAYING_ORDER = ("date", "game_id")

# Each task sorts its games three times (by season, full history, then season again) and holds all three copies at once.
GAMES_PER_TASK = 50_000
# Compact vectors grow to many times their size when unpacked, so limit the number of rows unpacked at a time.
UNPACKED_ROWS = 1_024


class TimelineKeys(NamedTuple):
    """Inputs for planning slices: each row's team, season and ordering columns, plus the total row count."""

    rows: DataFrame
    total: int


@contextmanager
def held_keys(games: DataFrame) -> Iterator[TimelineKeys]:
    """Yield the key columns of ``games``, read in one pass and cached without the measures."""
    with cached(games.select("team", "season", *PLAYING_ORDER)) as rows:
        yield TimelineKeys(rows, rows.count())


def build_team_timelines(
    games: DataFrame, reach: int = FORM_GAMES, keys: TimelineKeys | None = None
) -> DataFrame:
    """Deduplicate and partition team-games for windows that look at most ``reach`` games back or ahead in a season.

    Adds ``game_no``, the 1-based position in the team's season, and the helper columns ``slice`` and ``borrowed``
    (true for overlap rows). Slices are planned eagerly, in up to three passes over ``games`` or, if given, ``keys``.
    The result does not depend on the cached keys, so they can be unpersisted immediately.
    """
    if reach < 1:
        raise ValueError("A window must span at least one game")
    key_rows, total = keys or TimelineKeys(games, games.count())
    num_tasks = max(get_task_count(games.sparkSession), ceil(total / GAMES_PER_TASK))
    boundaries = _compute_skewed_team_boundaries(key_rows, total, num_tasks)
    if boundaries.has_flood:
        games = games.dropDuplicates(GAME_KEY)
        key_rows = key_rows.dropDuplicates(GAME_KEY)
    if boundaries.keys:
        sliced = _assign_overlapping_slices(games, key_rows, boundaries, reach)
        first_game_no = coalesce(
            first("known_no").over(
                season_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
            lit(1),
        )
    else:
        sliced = games.withColumns({"slice": lit(0), "borrowed": lit(False)})
        first_game_no = lit(1)
    # Without an explicit count, Spark coalesces partitions by compressed size, which only suits small tables.
    partition_args = [num_tasks] if total > GAMES_PER_TASK else []
    numbered = sliced.repartition(*partition_args, "team", "slice").withColumns(
        {
            "game_no": first_game_no.cast("bigint")
            + dense_rank().over(season_window())
            - 1,
            "is_copy": equal_null("game_id", lag("game_id").over(season_window())),
        }
    )
    return numbered.filter(~col("is_copy")).drop("is_copy", "known_no")


def history_window() -> WindowSpec:
    """Return a window over a team slice in playing order, across seasons."""
    return Window.partitionBy("team", "slice").orderBy(*PLAYING_ORDER)


def season_window() -> WindowSpec:
    """Return a window over one season of a team slice in playing order."""
    return Window.partitionBy("team", "slice", "season").orderBy(*PLAYING_ORDER)


def drop_overlap_rows(timelines: DataFrame) -> DataFrame:
    """Drop overlap rows and helper columns after the last timeline step, leaving one row per team-game."""
    return timelines.filter(~col("borrowed")).drop("slice", "borrowed")


def with_target(timelines: DataFrame) -> DataFrame:
    """Add ``target``, the result of the team's next game in any season, along with that game's ID and date."""
    return timelines.withColumns(
        {
            "label_game_id": lead("game_id").over(history_window()),
            "label_date": lead("date").over(history_window()),
            "target": lead(col("won").cast("int"), default=NO_NEXT_GAME).over(
                history_window()
            ),
        }
    )


def with_next_game(
    timelines: DataFrame, columns: Sequence[str], form_games: int = FORM_GAMES
) -> DataFrame:
    """Add ``<column>_next`` to each game past its season's warm-up period, taken from the team's next such game.

    For a season's last game, that is game number ``form_games`` of a later season, not the game used for the label.
    """
    is_past_warmup = col("game_no") >= form_games
    next_game = expr("lead(upcoming) IGNORE NULLS").over(history_window())
    return (
        timelines.withColumn("upcoming", when(is_past_warmup, struct(*columns)))
        .withColumn("upcoming", when(is_past_warmup, next_game))
        .withColumns({f"{name}_next": col(f"upcoming.{name}") for name in columns})
        .drop("upcoming")
    )


def with_form(
    timelines: DataFrame, form_games: int = FORM_GAMES, scaling: Scaling | None = None
) -> DataFrame:
    """Replace ``measures`` with ``form``, their rolling mean over the current and preceding games of the season.

    ``form`` is null before game number ``form_games``, and an element is null unless all its inputs are finite.
    If ``scaling`` is given, the mean is computed over the scaled ``features``, which are also returned.
    Call this after the window steps, because Spark loses track of the partitioning afterwards.
    """
    measures = get_element_names(timelines, "measures")
    scale = scaling.for_matrices(measures) if scaling else None
    output_vectors = (
        {"features": scaling.names, "form": scaling.names}
        if scaling
        else {"form": measures}
    )
    schema = StructType(
        [
            *timelines.drop("measures").schema,
            *(vector_field(*vector) for vector in output_vectors.items()),
        ]
    )

    def add_rolling_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in batches:
            values = to_matrix(batch["measures"], len(measures))
            output_batch = batch.drop_columns("measures")
            if scale:
                values = scale(values)
                output_batch = output_batch.append_column(
                    "features", from_matrix(values)
                )
            sums, carryover = _compute_rolling_sums(values, carryover, form_games)
            is_warmup = batch["game_no"].to_numpy() < form_games
            yield output_batch.append_column(
                "form", from_matrix(sums / form_games, absent=is_warmup)
            )

    return _sort_for_rolling_window(timelines).mapInArrow(add_rolling_means, schema)


def with_compact_form(
    timelines: DataFrame,
    form_games: int = FORM_GAMES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_form``, for compact ``features``. ``form`` is also compact, with ``extra_columns`` appended to it."""
    feature_coding = get_vector_coding(timelines, "features")
    form_coding = Coding.of(
        [slot.averaged(form_games) for slot in feature_coding.slots]
        + [Slot()] * len(extra_columns)
    )
    names = [*get_element_names(timelines, "features"), *extra_columns]
    schema = StructType([*timelines.schema, vector_field("form", names, form_coding)])

    def add_rolling_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in _split_batches(batches, UNPACKED_ROWS):
            values = feature_coding.numbers(feature_coding.to_words(batch["features"]))
            sums, carryover = _compute_rolling_sums(values, carryover, form_games)
            extra_values = (
                batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
                for name in extra_columns
            )
            form_vectors = form_coding.vectors(
                np.column_stack([sums, *extra_values])
            ).cast(batch["features"].type)
            yield batch.append_column(
                "form",
                pc.if_else(
                    batch["game_no"].to_numpy() < form_games, None, form_vectors
                ),
            )

    return _sort_for_rolling_window(timelines).mapInArrow(add_rolling_means, schema)


def _sort_for_rolling_window(timelines: DataFrame) -> DataFrame:
    """Sort partitions so each post-warm-up game follows rows of its own season, letting tasks ignore group boundaries."""
    return limit_arrow_batch_size(
        timelines.sortWithinPartitions("team", "slice", "season", *PLAYING_ORDER)
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    )


def _compute_rolling_sums(
    values: np.ndarray, carryover: np.ndarray | None, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling sums over ``length`` rows, and the trailing rows to pass as the next batch's ``carryover``."""
    padded = np.concatenate(
        [
            np.zeros((length - 1, values.shape[1])) if carryover is None else carryover,
            values,
        ]
    )
    padded[np.isinf(padded)] = np.nan
    total = padded[: len(values)].copy()
    for offset in range(1, length):
        total += padded[offset : offset + len(values)]
    return total, padded[len(values) :]


def _compute_skewed_team_boundaries(
    games: DataFrame, total: int, num_tasks: int
) -> SliceBoundaries:
    """Return slice boundaries for teams that fill at least one whole slice. Other teams are not split."""
    boundaries = compute_slice_boundaries(
        games, ["team", *PLAYING_ORDER], total, num_tasks
    )
    boundary_counts = Counter(key["team"] for key in boundaries.keys)
    return replace(
        boundaries,
        keys=[key for key in boundaries.keys if boundary_counts[key["team"]] > 1],
    )


def _assign_overlapping_slices(
    games: DataFrame, key_rows: DataFrame, boundaries: SliceBoundaries, reach: int
) -> DataFrame:
    is_skewed = col("team").isin(sorted({key["team"] for key in boundaries.keys}))
    primary_slice = when(is_skewed, boundaries.slice_of_row()).otherwise(0)
    sliced_games, sliced_keys = (
        df.withColumn("own_slice", primary_slice) for df in (games, key_rows)
    )
    edges = broadcast_if_small(
        checkpoint_to_shared_folder(
            _compute_slice_edges(
                sliced_keys.filter(is_skewed), len(boundaries.keys) + 1, reach
            )
        )
    )
    target_slices = sequence(
        coalesce("first_slice", "own_slice"), coalesce("last_slice", "own_slice")
    )
    return (
        sliced_games.join(edges, GAME_KEY, "left")
        .withColumn("slice", explode(target_slices))
        .select(
            *games.columns,
            "slice",
            (col("slice") != col("own_slice")).alias("borrowed"),
            "known_no",
        )
    )


def _compute_slice_edges(
    sliced_keys: DataFrame, num_slices: int, reach: int
) -> DataFrame:
    """Return the first and last ``reach`` games per season and slice, with game numbers and the slices that need them.

    These few keys per slice are the only rows ever sorted across an entire team.
    """
    keys = (
        sliced_keys.repartition(num_slices, "own_slice")
        .select("team", "season", "own_slice", *PLAYING_ORDER)
        .distinct()
    )
    slice_window = Window.partitionBy("team", "season", "own_slice").orderBy(
        *PLAYING_ORDER
    )
    edges = (
        keys.withColumns(
            {
                "place": row_number().over(slice_window),
                "ahead": lead("date", reach).over(slice_window),
            }
        )
        .filter((col("place") <= reach) | col("ahead").isNull())
        .repartition("team")
    )
    team_window = Window.partitionBy("team")
    team_season_window = Window.partitionBy("team", "season").orderBy(*PLAYING_ORDER)
    games_since_previous_edge = col("place") - lag("place", default=0).over(
        slice_window
    )
    return edges.withColumn("step", games_since_previous_edge).select(
        *GAME_KEY,
        F.sum("step").over(team_season_window).alias("known_no"),
        coalesce(
            lag("own_slice", reach).over(team_season_window),
            F.min("own_slice").over(team_window),
        ).alias("first_slice"),
        coalesce(
            lead("own_slice", reach).over(team_season_window),
            F.max("own_slice").over(team_window),
        ).alias("last_slice"),
    )
