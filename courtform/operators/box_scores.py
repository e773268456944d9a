"""Parse box-score pages into tables, line scores, per-team stat columns, dates and seasons.

Pages are rows with ``name`` and ``html``. Each page contains all the data for its game, so every transformation here
is row-local and needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from courtform.functions.elements import inner_html
from courtform.functions.grids import html_tables
from courtform.functions.markup import anchor_hrefs
from courtform.functions.text import (
    leading_date,
    normalize_percent_header,
    to_count,
    to_number,
    to_year,
)
from courtform.functions.urls import (
    game_id_from_filename,
    is_box_score_file,
    page_name_from_url,
)
from courtform.runtime import limit_arrow_batch_size

# CSS classes of the header rows to skip, and ids of the elements to parse.
REPEATED_HEADER_CLASSES = ("over_header", "thead")
LINE_SCORE_ID = "line_score"
STAT_TABLE_ID = "box-%s-game-%s"
STAT_TABLE_KINDS = ("basic", "advanced")
NAVIGATION_SELECTOR = "#bottom_nav_container"
# Stats whose name contains this substring appear on only some pages, so summaries exclude them.
EXCLUDED_STAT = "bpm"


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per data cell position of every HTML table that has an id."""
    tables = limit_arrow_batch_size(pages).select(
        "name", inline(html_tables(col("html"), REPEATED_HEADER_CLASSES))
    )
    columns = tables.select("name", "table_id", inline("columns"))
    columns = columns.withColumn(
        "col_idx", explode(_position_range(col("first"), col("width")))
    )
    cells = columns.select("*", posexplode("cells").alias("row_idx", "text"))
    header = _null_if_empty("header").alias("header")
    text = _null_if_empty("text").alias("text")
    return cells.select("name", "table_id", "row_idx", "col_idx", header, text)


def filter_game_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages with a box-score filename and add their ``game_id``."""
    return pages.filter(is_box_score_file(col("name"))).withColumn(
        "game_id", game_id_from_filename(col("name"))
    )


def with_calendar(pages: DataFrame) -> DataFrame:
    """Add ``date``, parsed from the page name's prefix, and ``season``, parsed from the second navigation link."""
    season_link = get(
        anchor_hrefs(inner_html(col("html"), lit(NAVIGATION_SELECTOR))), 1
    )
    with_season = limit_arrow_batch_size(pages).withColumn(
        "season", substring_index(page_name_from_url(season_link), "_", 1)
    )
    return with_season.withColumns(
        {"season": to_year(col("season")), "date": leading_date(col("name"))}
    )


def with_sides(pages: DataFrame) -> DataFrame:
    """Add ``sides``, an array of the away and home teams, or null unless the line score lists two distinct teams.

    Each side is a struct of ``team``, ``home``, ``total``, ``n_periods`` and ``tables`` (its available stat tables).
    """
    parsed = limit_arrow_batch_size(pages).withColumn(
        "page_tables", html_tables(col("html"), REPEATED_HEADER_CLASSES)
    )
    parsed = parsed.withColumn("page_tables", map_from_entries("page_tables"))
    line_score = try_element_at("page_tables", lit(LINE_SCORE_ID))
    teams = get(line_score, 0).cells
    total_column = try_element_at(line_score, lit(-1))

    def get_stat_table(team: Column, kind: str) -> Column:
        columns = try_element_at(
            "page_tables", format_string(STAT_TABLE_ID, team, lit(kind))
        )
        return struct(lit(kind).alias("kind"), columns.alias("columns"))

    def build_side(team: Column, home: Column) -> Column:
        stat_tables = array(*(get_stat_table(team, kind) for kind in STAT_TABLE_KINDS))
        return struct(
            team.alias("team"),
            home.alias("home"),
            to_count(get(total_column.cells, home)).alias("total"),
            greatest(total_column["first"] + total_column.width - 2, lit(0))
            .try_cast("int")
            .alias("n_periods"),
            F.filter(stat_tables, lambda table: table.columns.isNotNull()).alias(
                "tables"
            ),
        )

    has_two_teams = (size(teams) == 2) & (
        size(array_except(teams, array(lit("")))) == 2
    )
    return parsed.withColumn(
        "sides", when(has_two_teams, transform(teams, build_side))
    ).drop("page_tables")


def line_scores(pages: DataFrame) -> DataFrame:
    """Return one row per game and team, with the opponent, both final scores and a ``won`` flag."""

    def build_row(side: Column, opponent: Column) -> Column:
        return struct(
            *(
                side[name].alias(name)
                for name in ("team", "home", "total", "n_periods")
            ),
            opponent.team.alias("team_opp"),
            opponent.total.alias("total_opp"),
            is_winner(side, opponent).alias("won"),
        )

    return with_sides(filter_game_pages(pages)).select(
        "game_id", inline(map_both_sides(col("sides"), build_row))
    )


def map_both_sides(sides: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(side, opponent)`` to the away team, then to the home team."""
    return zip_with(sides, reverse(sides), func)


def is_winner(side: Column, opponent: Column) -> Column:
    """Return whether ``side`` outscored ``opponent``. False for a tie or if either total is null."""
    return coalesce(side.total > opponent.total, lit(False))


def stat_columns(table: Column) -> Column:
    """Return the columns after the player names as structs with ``kind``, ``col_idx``, ``stat`` and ``cells``.

    Adjacent columns made identical by spanning cells share one entry, whose ``width`` is the number of columns.
    """

    def to_stat_column(column: Column) -> Column:
        start_idx = greatest(column["first"], lit(1))
        return struct(
            table.kind.alias("kind"),
            start_idx.alias("col_idx"),
            (column["first"] + column.width - start_idx).alias("width"),
            when(
                column.header != "", normalize_percent_header(lower(column.header))
            ).alias("stat"),
            column.cells.alias("cells"),
        )

    first_stat_pos = when(get(table.columns, 0).width > 1, 1).otherwise(2)
    return transform(
        F.slice(table.columns, first_stat_pos, size(table.columns)), to_stat_column
    )


def expand_stat_columns(columns: Column) -> Column:
    """Expand the output of ``stat_columns`` to one entry per column index."""

    def expand_span(column: Column) -> Column:
        return transform(
            _position_range(column.col_idx, column.width),
            lambda idx: column.withField("col_idx", idx),
        )

    return flatten(transform(columns, expand_span))


def deduplicate_stat_columns(columns: Column) -> Column:
    """Deduplicate ``stat_columns`` by stat name, keeping the first occurrence and dropping unnamed columns."""

    def keep_first_occurrences(stat_names: Column) -> Column:
        return F.filter(
            columns,
            lambda column, index: array_position(stat_names, column.stat) == index + 1,
        )

    # Wrap the names in a single-element array so that Spark evaluates them once instead of once per column.
    return flatten(transform(array(columns.stat), keep_first_occurrences))


def team_total(cells: Column) -> Column:
    """Parse the team total from a column's last row. It is never recomputed from the player values."""
    return to_number(try_element_at(cells, lit(-1)))


def extract_player_values(cells: Column) -> Column:
    """Parse a column's cells as numbers, excluding the final totals row."""
    return transform(F.slice(cells, 1, size(cells) - 1), to_number)


def stat_tables(pages: DataFrame) -> DataFrame:
    """Return one row per stat table, with its ``team``, ``total``, ``players`` and expanded ``stat_columns``."""
    passthrough_columns = [name for name in pages.columns if name != "html"]
    sides = with_sides(pages).select(
        *passthrough_columns, inline(_avoid_reevaluation("sides"))
    )
    table = col("table")
    return sides.withColumn("table", explode("tables")).select(
        *passthrough_columns,
        "team",
        "total",
        "table.kind",
        get(table.columns, 0).cells.alias("players"),
        expand_stat_columns(stat_columns(table)).alias("columns"),
    )


def extract_stat_cells(pages: DataFrame) -> DataFrame:
    """Return one row per stat table cell, with its raw ``text`` and numeric ``value``."""
    columns = stat_tables(filter_game_pages(pages)).select(
        "game_id", "team", "players", inline(_avoid_reevaluation("columns"))
    )
    cells = columns.select("*", posexplode("cells").alias("row_idx", "text"))
    return cells.select(
        "game_id",
        "team",
        "kind",
        "row_idx",
        "col_idx",
        _null_if_empty(get("players", "row_idx")).alias("player"),
        "stat",
        (col("row_idx") == size("cells") - 1).alias("is_total"),
        to_number(col("text")).alias("value"),
        _null_if_empty("text").alias("text"),
    )


def team_summaries(pages: DataFrame) -> DataFrame:
    """Return one row per game, team and included stat, with the team total and the maximum player value."""
    return build_side_summaries(pages).select(
        "game_id", "team", inline(_avoid_reevaluation("summary"))
    )


def build_side_summaries(pages: DataFrame) -> DataFrame:
    """Like ``team_summaries``, but with each side's stats nested in a ``summary`` array in page order."""

    def summarize_column(column: Column) -> Column:
        return struct(
            column.stat.alias("stat"),
            column.kind.alias("kind"),
            team_total(column.cells).alias("total_value"),
            array_max(extract_player_values(column.cells)).alias("max_value"),
        )

    def is_included(column: Column) -> Column:
        return ~column.stat.contains(EXCLUDED_STAT)

    def with_stat_columns(side: Column) -> Column:
        return side.withField(
            "columns",
            F.filter(flatten(transform(side.tables, stat_columns)), is_included),
        )

    sides = with_sides(filter_game_pages(pages)).select(
        "game_id", inline(transform("sides", with_stat_columns))
    )
    summary = transform(deduplicate_stat_columns(col("columns")), summarize_column)
    return sides.filter(size("columns") > 0).select(
        "game_id", "team", "home", summary.alias("summary")
    )


def _position_range(start: Column, width: Column) -> Column:
    return sequence(start.cast("int"), (start + width - 1).cast("int"))


def _avoid_reevaluation(column_name: str) -> Column:
    """Wrap an array column to explode. On a bare column, Spark infers a size filter and evaluates it three times."""
    return array_compact(column_name)


def _null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))
