"""Parse box-score pages into team-game rows. Each page yields two rows or is rejected with a reason.

A page with a missing stat is rejected rather than null-filled, since a single null drops that feature for all games.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    col,
    concat,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from courtform.functions.text import leading_date
from courtform.functions.urls import box_score_filename
from courtform.functions.vectors import array_literal, alias_vector, get_element_names
from courtform.layout import STATS, measure_names
from courtform.operators.box_scores import (
    STAT_TABLE_KINDS,
    is_winner,
    map_both_sides,
    filter_game_pages,
    extract_player_values,
    build_side_summaries,
    stat_columns,
    team_total,
    with_calendar,
    with_sides,
)
from courtform.operators.team_games import METADATA_COLUMNS

# Number of earliest pages to parse in each successive attempt to find the first valid game.
_PAGES_TRIED = (20, 400, 8_000)


def parse_pages(pages: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Return one row per box score, with either its two ``sides`` or its rejection ``reason`` and ``html``.

    Other columns are passed through. Pass the result to ``build_accepted_games`` and ``select_rejected_pages``.
    """
    required_stats = array_literal(stats, "string")

    def with_stat_columns(side: Column) -> Column:
        return side.withField("columns", flatten(transform(side.tables, stat_columns)))

    def with_stat_names(side: Column) -> Column:
        return side.withField("stats", side.columns.stat)

    def with_required_cells(side: Column) -> Column:
        cells = transform(
            required_stats,
            lambda stat: get(side.columns, _index_of(side.stats, stat)).cells,
        )
        return (
            side.withField("cells", cells)
            .withField("tables", size(side.tables))
            .dropFields("columns", "stats")
        )

    def with_measures(side: Column) -> Column:
        measures = concat(
            transform(side.cells, team_total),
            transform(
                side.cells, lambda cells: array_max(extract_player_values(cells))
            ),
            array(side.total.cast("double"), side.home.cast("double")),
        )
        return struct(
            *(side[name].alias(name) for name in ("team", "home", "total")),
            measures.alias("figures"),
        )

    sides = col("sides")
    for step in (with_stat_columns, with_stat_names, with_required_cells):
        sides = transform(sides, step)
    reason = (
        when(isnull("date"), "bad_date")
        .when(isnull("sides"), "bad_line_score")
        .when(
            exists("sides", lambda side: side.tables < len(STAT_TABLE_KINDS)),
            "missing_table",
        )
        .when(exists("sides", lambda side: exists(side.cells, isnull)), "missing_stat")
        .when(isnull("season"), "bad_season")
    )
    validated = (
        with_sides(with_calendar(filter_game_pages(pages)))
        .withColumn("sides", sides)
        .withColumn("reason", reason)
    )
    is_valid = isnull("reason")
    return validated.select(
        *(name for name in validated.columns if name not in ("sides", "html")),
        alias_vector(
            when(is_valid, transform("sides", with_measures)),
            "sides",
            measure_names(stats),
        ),
        when(~is_valid, col("html")).alias("html"),
    )


def build_accepted_games(parsed_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Build packed team-game rows from the accepted pages, with the team's measures followed by its opponent's."""

    def build_row(side: Column, opponent: Column) -> Column:
        return struct(
            side.team.alias("team"),
            opponent.team.alias("team_opp"),
            side.home.alias("home"),
            is_winner(side, opponent).alias("won"),
            concat(side.figures, opponent.figures).alias("measures"),
        )

    rows = parsed_pages.select(
        "game_id",
        "season",
        "date",
        *extra_columns,
        inline(map_both_sides(col("sides"), build_row)),
    )
    return rows.select(
        *METADATA_COLUMNS,
        *extra_columns,
        alias_vector(
            col("measures"), "measures", get_element_names(parsed_pages, "sides")
        ),
    )


def select_rejected_pages(parsed_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected pages with their rejection reason and HTML."""
    return parsed_pages.filter(isnotnull("reason")).select(
        "name", *extra_columns, "reason", "html"
    )


def pages_to_games(pages: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Parse all valid pages into the packed team-game table."""
    return build_accepted_games(parse_pages(pages.select("name", "html"), stats))


def infer_stat_list(pages: DataFrame, required: Sequence[str] = STATS) -> list[str]:
    """Return the visitor's stat names from the first valid game in page order, or an empty list if there is none.

    That game is nearly always among the first few pages, so later pages are parsed only as needed, in increasingly
    large batches. Pages without a valid date in their name are never parsed.
    """
    game_pages = filter_game_pages(pages.select("name", "html")).filter(
        isnotnull(leading_date(col("name")))
    )

    def get_earliest_pages(count: int) -> DataFrame:
        max_game_id = (
            game_pages.select("game_id")
            .orderBy("game_id")
            .limit(count)
            .agg(F.max("game_id"))
            .first()[0]
        )
        return game_pages.filter(col("game_id") <= max_game_id)

    def find_first_valid_game_id(candidates: DataFrame) -> str | None:
        return (
            parse_pages(candidates, required)
            .filter(isnull("reason"))
            .agg(F.min("game_id"))
            .first()[0]
        )

    batch_results = (
        find_first_valid_game_id(get_earliest_pages(count)) for count in _PAGES_TRIED
    )
    first_game_id = next(filter(None, batch_results), None) or find_first_valid_game_id(
        game_pages
    )
    first_page = pages.filter(col("name") == box_score_filename(lit(first_game_id)))
    visitor = build_side_summaries(first_page).filter(col("home") == 0)
    return [row.stat for row in visitor.select(inline("summary")).collect()]


def conform_to_stats(pages: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Project each side's summary onto ``stats``, and list its ``missing`` and ``ignored`` stats."""
    expected_stats = array_literal(stats, "string")
    sides = build_side_summaries(pages).withColumn("present", col("summary.stat"))
    ordered_summary = transform(
        expected_stats, lambda stat: get("summary", _index_of(col("present"), stat))
    )
    sides = sides.withColumns(
        {"missing": array_except(expected_stats, "present"), "summary": ordered_summary}
    )
    return sides.filter(lit(bool(stats))).select(
        "game_id",
        "team",
        "missing",
        sort_array(array_except("present", expected_stats)).alias("ignored"),
        when(
            size("missing") == 0, concat("summary.total_value", "summary.max_value")
        ).alias("summary"),
    )


def _index_of(values: Column, value: Column) -> Column:
    return (array_position(values, value) - 1).cast("int")
