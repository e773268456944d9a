"""Data quality checks for the team-game table and the output of the feature job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lag,
    lead,
    lit,
    posexplode_outer,
    sha2,
    spark_partition_id,
    transform,
    unhex,
    when,
)

from courtform.functions.vectors import get_element_names
from courtform.layout import GAME_KEY
from courtform.operators.matchups import (
    next_opponent,
    build_lookahead_schedule,
    with_next_opponent,
)
from courtform.operators.scaling import measure_name_at_pos, profile_measures
from courtform.operators.timeline import (
    FORM_GAMES,
    history_window,
    drop_overlap_rows,
    build_team_timelines,
)
from courtform.runtime import create_small_df

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# A KLL sketch is exact up to this many values. Beyond that, its rank error is typically under 0.04%.
SKETCH_SIZE = 8192
# Number of tasks per first-stage merge. After that stage, each measure's sketches are shuffled separately.
TASKS_PER_MERGE = 8


def profile_columns(games: DataFrame) -> DataFrame:
    """Run ``profile_measures`` on the deduplicated games, returning a row per measure even if the input is empty."""
    measures = create_small_df(
        games.sparkSession,
        enumerate(get_element_names(games, "measures")),
        "pos int, measure string",
    )
    report = measures.join(
        profile_measures(games.dropDuplicates(GAME_KEY)), ["measure", "pos"], "left"
    )
    return report.fillna({"n_null": 0, "kept": True})


def find_mirror_violations(games: DataFrame) -> DataFrame:
    """Check that each game has two consistent, mirrored rows, and return one row per team-game and ``problem`` found.

    The problems are 'repeated', 'no_twin', 'mirror_mismatch', 'wrong_won' and 'same_day'.
    Measures are compared by their SHA-256 hash, so that only narrow rows are sorted and shuffled.
    """
    measure_names = get_element_names(games, "measures")
    n_own = len(measure_names) // 2
    if measure_names[n_own:] != [f"{name}_opp" for name in measure_names[:n_own]]:
        raise ValueError(
            "The measures must be a team's own, followed by the same ones ending in _opp"
        )
    total, total_opp = (
        get("measures", measure_names.index(name)) for name in ("total", "total_opp")
    )
    wrong_won = col("won") != coalesce(total > total_opp, lit(False))
    own_hash, opp_hash = (
        _hash_vector(F.slice("measures", start, n_own)) for start in (1, n_own + 1)
    )
    team_df = (
        games.select(
            *GAME_KEY,
            "team_opp",
            wrong_won.alias("wrong_won"),
            opp_hash.alias("claimed"),
        )
        .groupBy(*GAME_KEY, "team_opp", "wrong_won")
        .agg(count("*").alias("copies"), first("claimed").alias("claimed"))
    )
    opponent_df = games.select(
        "game_id", col("team").alias("team_opp"), own_hash.alias("actual")
    )
    # Force a sort-merge join: both sides have a row per team-game, so neither should be broadcast, whatever Spark estimates.
    joined_df = team_df.join(
        opponent_df.dropDuplicates(["game_id", "team_opp"]).hint("merge"),
        ["game_id", "team_opp"],
        "left",
    )
    checks = {
        "repeated": col("copies") > 1,
        "no_twin": col("actual").isNull(),
        "mirror_mismatch": col("actual") != col("claimed"),
        "wrong_won": col("wrong_won"),
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    return joined_df.select(*GAME_KEY, explode(problems).alias("problem")).unionByName(
        _find_same_day_games(games)
    )


def row_attrition_report(games: DataFrame, form_games: int = FORM_GAMES) -> DataFrame:
    """Count the rows remaining per season after each step from the input table to the matchups."""
    game_no = col("game_no")
    schedule = build_lookahead_schedule(games, form_games).withColumn(
        "opponent", next_opponent(["team"])
    )
    step_counts = schedule.groupBy("season").agg(
        count("*").alias("n_distinct"),
        count_if(game_no >= form_games).alias("n_with_form"),
        count("date_next").alias("n_with_next"),
        count("opponent").alias("n_matched"),
        (count_if(game_no == 1) - count_if(game_no == form_games)).alias(
            "n_short_teams"
        ),
    )
    return (
        games.groupBy("season")
        .agg(count("*").alias("n_delivered"))
        .join(step_counts, "season")
    )


def find_mislabelled_matchups(games: DataFrame) -> DataFrame:
    """Find matchups whose label and next-game features come from different games, as happens at the end of a season."""
    matchups = with_next_opponent(build_lookahead_schedule(games), ["team"])
    won_next = col("won_next").cast("int")
    return matchups.filter(col("label_game_id") != col("game_id_next")).select(
        *GAME_KEY,
        "season",
        "label_game_id",
        "game_id_next",
        "target",
        won_next.alias("won_next"),
        (col("target") != won_next).alias("label_differs"),
    )


def season_quantiles(games: DataFrame) -> DataFrame:
    """Count each measure's finite values per season and estimate their ``QUANTILES`` with mergeable KLL sketches."""
    # A single SQL expression is much faster to build than one Column per measure.
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(if(abs(measures[{pos}]) < double('inf'), measures[{pos}], NULL), {SKETCH_SIZE})"
        for pos in range(len(get_element_names(games, "measures")))
    )
    salted_df = games.dropDuplicates(GAME_KEY).withColumn(
        "salt", floor(spark_partition_id() / TASKS_PER_MERGE)
    )
    partial_sketches = salted_df.groupBy("season", "salt").agg(
        expr(f"array({sketches_sql})").alias("sketches")
    )
    n_values = kll_sketch_get_n_double("sketch")
    estimates = kll_sketch_get_quantile_double("sketch", lit(list(QUANTILES.values())))
    return (
        partial_sketches.select(
            "season", posexplode_outer("sketches").alias("pos", "sketch")
        )
        .groupBy("season", "pos")
        .agg(kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .filter(n_values > 0)
        .select(
            "season",
            measure_name_at_pos(games),
            n_values.alias("n_values"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def _hash_vector(values: Column) -> Column:
    """Return the SHA-256 of a vector cast to string. Nulls and NaN keep their positions, and -0.0 hashes as 0.0."""
    return unhex(sha2(transform(values, lambda value: value + 0.0).cast("string"), 256))


def _find_same_day_games(games: DataFrame) -> DataFrame:
    adjacent_dates = (
        window_fn("date").over(history_window()) for window_fn in (lag, lead)
    )
    timelines = build_team_timelines(games.select(*GAME_KEY, "season", "date"), reach=1)
    same_day_df = drop_overlap_rows(
        timelines.withColumn("crowded", col("date").isin(*adjacent_dates))
    ).filter("crowded")
    return same_day_df.select(*GAME_KEY, lit("same_day").alias("problem"))
