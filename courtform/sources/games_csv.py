"""Lossless CSV export and import of the wide team-game table. Each file has a header and a leading unnamed index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from courtform.layout import STATS, require_columns, infer_stat_names, team_game_schema
from courtform.operators.ordering import with_row_index
from courtform.operators.team_games import quoted
from courtform.sources.tables import list_folder_entries, require_replaceable

# Use RFC 4180 quoting and disable Spark's default whitespace trimming.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# Limit the file size: multiline CSV files are not splittable, so each is read by a single task.
_WRITE_OPTIONS = {"lineSep": "\n", "maxRecordsPerFile": "200000"}
_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# SQL formatting expressions for the types that Spark serializes differently from this file format.
_FORMAT_EXPR_BY_TYPE = {
    BooleanType(): "initcap(string({}))",
    DoubleType(): "nanvl({}, NULL)",
}
# Spark's default name for an unnamed first column.
_UNNAMED_INDEX_COLUMN = "_c0"


def write_games_csv(wide_df: DataFrame, path: str, mark_success: bool = True) -> None:
    """Export each distinct row, with a game's rows side by side, visitor first. This replaces any earlier export."""
    require_replaceable(wide_df.sparkSession, path)
    format_exprs = (
        f"{_FORMAT_EXPR_BY_TYPE.get(f.dataType, '{}').format(quoted(f.name))} AS {quoted(f.name)}"
        for f in wide_df.schema
    )
    rows = with_row_index(wide_df, ["game_id", "home", "team"]).selectExpr(
        "row_index AS ``", *format_exprs
    )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    )
    writer.options(**_CSV_DIALECT, **_WRITE_OPTIONS).csv(path, mode="overwrite")


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide table from a CSV file or folder written by any tool, including ``row_index`` if present.

    The schema is derived from the stats named in the header. Other columns are dropped, and blank strings are read
    as ''. A missing column, a malformed line or a file with a different header is an error.
    """
    hidden_files = [
        name
        for name in list_folder_entries(spark, path)
        if name[0] in "_." and name.lower().endswith(".csv")
    ]
    if hidden_files:
        raise ValueError(
            f"Spark does not read files whose names start with '_' or '.'; rename {hidden_files[0]!r}"
        )
    header = spark.read.options(**_CSV_DIALECT, **_READ_OPTIONS).csv(path)
    stats = infer_stat_names(header.columns)
    # Feature order breaks ties in selection, so keep the default stats in canonical order regardless of the file's.
    target_schema = team_game_schema(STATS if set(stats) == set(STATS) else stats)
    require_columns(header, target_schema.names)

    # Read integers as doubles, because other tools write them as '90.0' when the column contains nulls.
    read_types = {
        f.name: DoubleType() if f.dataType == IntegerType() else f.dataType
        for f in target_schema
    }
    fields = [
        StructField(
            name.replace(_UNNAMED_INDEX_COLUMN, ""), read_types.get(name, StringType())
        )
        for name in header.columns
    ]
    rows = spark.read.options(**_CSV_DIALECT, **_READ_OPTIONS).csv(
        path, StructType(fields), enforceSchema=False
    )
    index_exprs = (
        ["try_cast(`` AS bigint) AS row_index"]
        if _UNNAMED_INDEX_COLUMN in header.columns
        else []
    )
    cast_exprs = (
        f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in target_schema
    )
    return rows.selectExpr(*index_exprs, *cast_exprs).fillna("")
