"""Reader for legacy team-game CSV files: unquoted, with '%' and duplicate names in their headers, and no game id.

Columns vary between files, so each line is parsed using its own file's header. Lines are represented as a table of
``file_name``, ``line_no`` and ``line``, which lets many tasks process one large file in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    dense_rank,
    exists,
    explode,
    floor,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from courtform.functions.text import (
    DECIMAL_PATTERN,
    is_full_match,
    normalize_percent_header,
    to_count,
    to_iso_date,
)
from courtform.functions.vectors import array_literal, alias_vector, get_element_names
from courtform.layout import STATS, measure_names, infer_stat_names
from courtform.operators.team_games import METADATA_COLUMNS

REQUIRED_FIELDS = ("team", "team_opp", "home", "home_opp", "season", "date", "won")

# Each header takes about 2 KB, including its field positions.
MAX_BROADCAST_FILES = 20_000
# Above the broadcast limit, salt the join by replicating each header per bucket of this many lines to avoid skew.
LINES_PER_STRETCH = 10_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with line numbers. Lines are numbered per file split, then offset by the preceding splits."""
    split_key = ["file_name", "offset"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    split_sizes = lines.groupBy(*split_key).agg(
        count("*").alias("n"), F.min("serial").alias("first_serial")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("offset")
    ) - col("n")
    shifts = split_sizes.select(
        *split_key, (lines_before - col("first_serial")).alias("shift")
    )
    return lines.join(shifts, split_key).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def validate_lines(
    lines: DataFrame,
    stats: Sequence[str] = STATS,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Parse each data line into typed fields, adding a rejection ``reason`` and the raw text for invalid lines.

    Pass the result to ``select_valid_rows`` and ``rejected_lines``.
    """
    measures = measure_names(stats)
    field_names = [*REQUIRED_FIELDS, *measures]
    split_df = _with_header(lines, field_names, max_broadcast_files).withColumn(
        "fields", split("line", ",")
    )
    ordered_fields = transform(
        "positions", lambda pos: coalesce(get("fields", pos), lit(""))
    )
    # The explode blocks pushdown of filters on the reason, which would otherwise re-split the line for every field.
    projected_df = split_df.withColumn("picked", explode(array(ordered_fields)))
    required_cols = {
        name: get("picked", index) for index, name in enumerate(REQUIRED_FIELDS)
    }
    raw_measures = F.slice("picked", len(REQUIRED_FIELDS) + 1, len(measures))
    typed_df = projected_df.withColumns(
        {
            "n_fields": size("fields"),
            "row_index": to_count(get("fields", 0)).cast("bigint"),
            "team": required_cols["team"],
            "team_opp": required_cols["team_opp"],
            "season": to_count(required_cols["season"]),
            "date": to_iso_date(required_cols["date"]),
            "won": when(
                required_cols["won"].isin("True", "False"),
                required_cols["won"] == "True",
            ),
        }
    )
    has_invalid_measure = exists(
        raw_measures, lambda text: ~is_full_match(text, f"(?:{DECIMAL_PATTERN})?")
    )
    reason = (
        when(isnull("header"), "no_header")
        .when(col("line") == col("header"), "repeated_header")
        .when(col("n_fields") != col("n_columns"), "field_count")
        .when(array_contains(array(*required_cols.values()), ""), "missing_key")
        .when(isnull("date"), "bad_date")
        .when(
            isnull("row_index")
            | isnull("season")
            | isnull("won")
            | has_invalid_measure,
            "bad_value",
        )
    )
    parsed_measures = transform(
        raw_measures, lambda text: when(text != "", text.try_cast("double"))
    )
    return typed_df.withColumn("reason", reason).select(
        *(
            "file_name",
            "line_no",
            "reason",
            "n_fields",
            "row_index",
            "team",
            "team_opp",
            "season",
            "date",
            "won",
        ),
        alias_vector(when(isnull("reason"), parsed_measures), "measures", measures),
        when(isnotnull("reason"), col("line")).alias("line"),
    )


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows."""
    return validated_df.filter(isnull("reason")).drop("reason", "n_fields", "line")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason and raw text."""
    return validated_df.filter(isnotnull("reason")).select(
        "file_name", "line_no", "reason", "n_fields", "line"
    )


def infer_stats_from_header(lines: DataFrame) -> list[str]:
    """Infer the stat names from the header of the first file."""
    header = (
        lines.filter(col("line_no") == 0)
        .agg(min_by(normalize_percent_header(col("line")), "file_name"))
        .first()[0]
    )
    return infer_stat_names((header or "").split(","))


def to_team_games(imported_df: DataFrame) -> DataFrame:
    """Convert imported rows to a packed team-game table, deduplicating by keeping the last line of the last file.

    A game is identified by its date, home team, away team and sequence number among those teams' games that day.
    Within a file, a game's two rows have the indexes 2k and 2k + 1, which determines the sequence number. After the
    files are merged, games get ids in the source site's format: the date, the zero-based index of the home team's
    game that day in order of first appearance, and the home team.
    """
    measures = get_element_names(imported_df, "measures")
    home = get("measures", measures.index("home")).try_cast("int")
    team_cols = {
        "host": when(home == 1, col("team")).otherwise(col("team_opp")),
        "visitor": when(home == 1, col("team_opp")).otherwise(col("team")),
    }
    day_key = ["date", "host"]
    game_key = ["date", "host", "visitor", "meeting"]
    lines = (
        imported_df.withColumns(
            {"home": home, "pair": floor(col("row_index") / 2), **team_cols}
        )
        .groupBy(*day_key, "visitor", "file_name", "pair", "team")
        .agg(
            max_by(
                struct("team_opp", "home", "season", "won", "measures"), "line_no"
            ).alias("line")
        )
        .repartition(*day_key)
        .withColumn(
            "meeting",
            dense_rank().over(
                Window.partitionBy(*day_key, "visitor", "file_name").orderBy("pair")
            ),
        )
        .withColumn(
            "first_seen",
            F.min(struct("file_name", "pair", "visitor")).over(
                Window.partitionBy(*game_key)
            ),
        )
        .withColumn(
            "game_of_day",
            dense_rank().over(Window.partitionBy(*day_key).orderBy("first_seen")) - 1,
        )
    )
    deduplicated_df = lines.groupBy(*day_key, "game_of_day", "team").agg(
        max_by("line", "file_name").alias("line")
    )
    game_id = format_string(
        "%s%d%s", date_format("date", "yyyyMMdd"), "game_of_day", "host"
    )
    games = deduplicated_df.select("*", "line.*", game_id.alias("game_id"))
    return games.select(
        *METADATA_COLUMNS, alias_vector(col("measures"), "measures", measures)
    )


def _with_header(
    lines: DataFrame, field_names: Sequence[str], max_broadcast_files: int
) -> DataFrame:
    """Join each data line to its file's header and the ``positions`` of ``field_names`` in it (-1 if absent)."""

    def find_position(name: Column) -> Column:
        return (array_position("names", name) - 1).cast("int")

    header_lines = lines.filter(col("line_no") == 0)
    headers = header_lines.withColumn(
        "names", split(normalize_percent_header(col("line")), ",")
    ).select(
        "file_name",
        col("line").alias("header"),
        size("names").alias("n_columns"),
        transform(array_literal(field_names, "string"), find_position).alias(
            "positions"
        ),
    )
    data_lines = lines.filter((col("line_no") > 0) & (col("line") != ""))
    if header_lines.count() <= max_broadcast_files:
        return data_lines.join(broadcast(headers), "file_name", "left")
    salt = floor(col("line_no") / LINES_PER_STRETCH).alias("stretch")
    salted_headers = (
        lines.select("file_name", salt).distinct().join(headers, "file_name")
    )
    return data_lines.select("*", salt).join(
        salted_headers, ["file_name", "stretch"], "left"
    )
