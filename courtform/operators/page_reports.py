"""Data quality reports on box-score pages. Each reduces the data within a page first to minimize the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    equal_null,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_concat,
    posexplode,
    when,
)

from courtform.functions.text import mask_digits
from courtform.operators.box_scores import (
    deduplicate_stat_columns,
    filter_game_pages,
    extract_player_values,
    extract_stat_cells,
    stat_tables,
    team_total,
    with_calendar,
)

# Stats whose team total is the sum of the player values.
ADDITIVE_STATS = (
    "fg",
    "fga",
    "fg3",
    "fg3a",
    "ft",
    "fta",
    "orb",
    "drb",
    "trb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "pts",
)


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count the tables with and without each stat, and report its column index range, per season and table kind."""
    tables = stat_tables(with_calendar(filter_game_pages(pages))).filter(
        isnotnull("season")
    )
    headers = tables.select("season", "kind", col("columns.stat").alias("stats"))
    schema_counts = (
        headers.groupBy("season", "kind", "stats")
        .count()
        .filter(exists("stats", isnotnull))
    )
    # A sentinel at position 0 represents the table itself, so one aggregate yields both total and per-stat table counts.
    stat_positions = schema_counts.select(
        "*", posexplode(array_prepend("stats", lit(""))).alias("col_idx", "stat")
    )
    is_first_occurrence = array_position("stats", col("stat")) == col("col_idx")
    stat_counts = stat_positions.groupBy("season", "kind", "stat").agg(
        F.sum(when(is_first_occurrence, col("count"))).alias("n_tables"),
        F.min("col_idx").alias("min_col"),
        F.max("col_idx").alias("max_col"),
    )
    missing_count = F.max("n_tables").over(Window.partitionBy("season", "kind")) - col(
        "n_tables"
    )
    drift = stat_counts.select(
        "season",
        "kind",
        "stat",
        "n_tables",
        missing_count.alias("n_lacking"),
        "min_col",
        "max_col",
    )
    return drift.filter(col("stat") != "")


def count_coerced_cells(pages: DataFrame) -> DataFrame:
    """Count the stat cells that numeric parsing coerces to null, grouped by their digit-masked text (``shape``)."""
    coerced_cells = extract_stat_cells(pages).filter(
        isnotnull("stat") & isnotnull("text") & isnull("value")
    )
    return coerced_cells.groupBy(
        "stat", "is_total", mask_digits(col("text")).alias("shape")
    ).agg(count("*").alias("n_cells"), count_distinct("game_id").alias("n_games"))


def find_unreconciled_totals(pages: DataFrame) -> DataFrame:
    """Find basic-table totals that differ from the sum of player values or, for points, from the line score."""
    basic_tables = stat_tables(filter_game_pages(pages)).filter(col("kind") == "basic")
    columns = basic_tables.select(
        "game_id", "team", "total", inline(deduplicate_stat_columns(col("columns")))
    )
    stat, cells = col("stat"), col("cells")
    player_sum_check = create_map(stat, _sum_non_null(extract_player_values(cells)))
    line_score_check = create_map(lit("line_score"), col("total").cast("double"))
    checks = when(
        stat == "pts", map_concat(player_sum_check, line_score_check)
    ).otherwise(player_sum_check)
    comparisons = (
        columns.filter(stat.isin(*ADDITIVE_STATS))
        .withColumn("stated", team_total(cells))
        .select(
            "game_id", "team", "stated", explode(checks).alias("check_name", "expected")
        )
    )
    mismatches = comparisons.filter(~equal_null("stated", "expected"))
    return mismatches.select("game_id", "team", "check_name", "stated", "expected")


def _sum_non_null(values: Column) -> Column:
    return aggregate(
        values,
        lit(None).cast("double"),
        lambda acc, value: coalesce(acc + value, acc, value),
    )
