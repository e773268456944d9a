"""Jobs that maintain the team-game table.

The output folder holds ``games``, with its measures packed into one column, and the rejected inputs with their
rejection reasons: ``rejected_pages``, ``rejected_fetches`` and ``rejected_lines``. A site with custom stats also has
a ``stat_list``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from courtform.functions.text import leading_date
from courtform.functions.urls import box_score_filename
from courtform.functions.vectors import vector_field
from courtform.layout import BOX_SCORE, GAME_KEY, STATS, measure_names
from courtform.operators.box_scores import filter_game_pages
from courtform.operators.fetches import (
    fetch_order,
    get_latest_fetches,
    filter_successful_fetches,
)
from courtform.operators.parsing import (
    build_accepted_games,
    parse_pages,
    select_rejected_pages,
)
from courtform.runtime import (
    broadcast_if_small,
    cached,
    checkpoint_to_shared_folder,
    filter_by_keys,
    create_small_df,
)
from courtform.sources.legacy_csv import (
    to_team_games,
    validate_lines,
    select_valid_rows,
    rejected_lines,
)
from courtform.sources.tables import Table, exists, is_published, publish

_GAME_SCHEMA = (
    "game_id string, team string, team_opp string, home int, season int, date date, won boolean, "
    "run int, fetch_id long, fetched_at timestamp, change string"
)
_PARSED_VALUE_COLUMNS = ("team_opp", "season", "date", "won", "measures")


def games_table(spark: SparkSession, folder: str) -> Table:
    """Return the team-game table. Each row records the ``run`` that appended it or the fetch it was merged from.

    The table is keyed by ``game_id``, so both rows of a game are always replaced together. The id encodes the date.
    """
    schema = StructType.fromDDL(_GAME_SCHEMA).add(
        vector_field("measures", measure_names(load_stat_list(spark, folder)))
    )
    return Table(
        spark,
        f"{folder}/games",
        schema,
        ["game_id"],
        {"year": "year(date)"},
        bucket_by="game_id",
    )


def read_games(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of the team-game table."""
    return games_table(spark, folder).read()


def load_stat_list(spark: SparkSession, folder: str) -> Sequence[str]:
    """Load the stat list saved in ``folder``, falling back to the default ``STATS``."""
    path = f"{folder}/stat_list"
    return (
        [row.stat for row in sorted(spark.read.parquet(path).collect())]
        if is_published(spark, path)
        else STATS
    )


def freeze_stat_list(spark: SparkSession, stats: Sequence[str], folder: str) -> None:
    """Save the stat list that every game in ``folder`` must conform to. It cannot change once games are stored."""
    if not exists(spark, f"{folder}/games"):
        publish(
            create_small_df(spark, enumerate(stats), "pos int, stat string"),
            f"{folder}/stat_list",
        )
    elif list(stats) != list(load_stat_list(spark, folder)):
        raise ValueError(
            f"The games in {folder} have other stats; use a new folder for this list"
        )


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of pages that could not be parsed into a valid game."""
    return Table(
        spark,
        f"{folder}/rejected_pages",
        StructType.fromDDL("name string, reason string, html string"),
    )


def find_unprocessed_names(incoming: DataFrame, folder: str) -> DataFrame:
    """Return the rows of ``incoming`` whose pages are neither parsed nor quarantined.

    ``incoming`` must have each page's ``name`` and ``game_id``. The tables are filtered by the incoming keys, so a
    small batch scans only the matching partitions and does not shuffle them.
    """
    spark = incoming.sparkSession
    parsed = games_table(spark, folder).rows_for(
        incoming.select("game_id", leading_date(col("name")).alias("date"))
    )
    quarantined = filter_by_keys(
        quarantine_table(spark, folder).read(), incoming.select("name")
    )
    processed = parsed.select(box_score_filename(col("game_id")).alias("name")).union(
        quarantined.select("name")
    )
    return incoming.join(processed, "name", "left_anti")


def select_pages_by_name(pages: DataFrame, names: DataFrame) -> DataFrame | None:
    """Return the pages listed in ``names``, or None if ``names`` is empty.

    Filtering on ``saved_at`` avoids reading HTML saved before the oldest requested page.
    """
    count, min_saved_at = names.agg(
        F.count("*"), F.min(unix_micros("saved_at"))
    ).first()
    is_recent = isnull("saved_at") | (
        col("saved_at") >= timestamp_micros(lit(min_saved_at).cast("long"))
    )
    join_keys = broadcast_if_small(names.select("name"), count)
    return (
        pages.filter(is_recent)
        .select("name", "html")
        .join(join_keys, "name", "left_semi")
        if count
        else None
    )


def append_new_pages(pages: DataFrame, folder: str, run: int | None = None) -> None:
    """Parse the pages that no earlier run has processed and append their games, tagged with the ``run`` number.

    The job is idempotent because the games and quarantine tables themselves track the processed pages. If a run
    fails between the two writes, the next run completes it without duplicating a page in either table.
    """
    spark = pages.sparkSession
    with cached(
        filter_game_pages(pages).select("name", "game_id", "saved_at")
    ) as incoming:
        new_pages = select_pages_by_name(
            pages, checkpoint_to_shared_folder(find_unprocessed_names(incoming, folder))
        )
    if new_pages is not None:
        with cached(parse_pages(new_pages, load_stat_list(spark, folder))) as parsed:
            games_table(spark, folder).append(
                build_accepted_games(parsed).withColumn("run", lit(run).cast("int"))
            )
            quarantine_table(spark, folder).append(select_rejected_pages(parsed))


def upsert_refetched(fetch_log: DataFrame, folder: str) -> None:
    """Upsert the latest valid version of each fetched box score into the team-game table.

    Invalid fetches go to ``rejected_fetches`` and never overwrite a game. Each upserted row has ``change`` set to
    'inserted', 'updated' or 'unchanged'.
    """
    spark = fetch_log.sparkSession
    pages = filter_successful_fetches(fetch_log, BOX_SCORE).select(
        "name", col("fragment").alias("html"), "fetch_id", "fetched_at"
    )
    games = games_table(spark, folder)
    with cached(parse_pages(pages, load_stat_list(spark, folder))) as parsed:
        valid = parsed.filter(isnull("reason"))
        games.upsert(
            _find_newer_versions(valid, games.rows_for(valid.select("game_id", "date")))
        )
        rejected = select_rejected_pages(parsed, "fetch_id").dropDuplicates(
            ["fetch_id"]
        )
        Table(
            spark,
            f"{folder}/rejected_fetches",
            rejected.schema,
            ["fetch_id"],
            bucket_by="fetch_id",
        ).upsert(rejected)


def validate_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Revalidate all pages, then write and return the rejected ones."""
    parsed = parse_pages(
        pages.select("name", "html"), load_stat_list(pages.sparkSession, folder)
    )
    return publish(select_rejected_pages(parsed), f"{folder}/rejected_pages")


def validate_legacy_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write and return the invalid lines of legacy CSV files."""
    validated = validate_lines(lines, load_stat_list(lines.sparkSession, folder))
    return publish(rejected_lines(validated), f"{folder}/rejected_lines")


def import_legacy_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write and return the typed rows of legacy CSV files as ``imported_games``, quarantining invalid lines."""
    with cached(
        validate_lines(lines, load_stat_list(lines.sparkSession, folder))
    ) as validated:
        publish(rejected_lines(validated), f"{folder}/rejected_lines")
        return publish(select_valid_rows(validated), f"{folder}/imported_games")


def merge_legacy_lines(lines: DataFrame, folder: str) -> None:
    """Import legacy CSV files and upsert their games into the team-game table."""
    spark = lines.sparkSession
    games_table(spark, folder).upsert(to_team_games(import_legacy_lines(lines, folder)))


def _find_newer_versions(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of each game's latest fetch with their ``change`` type.

    A game is skipped if that fetch or a later one has already been merged.
    """
    latest = get_latest_fetches(
        fetched, ["game_id"], "season", "date", "sides", "fetch_id", "fetched_at"
    )
    last_merged = (
        stored.filter(isnotnull("fetch_id"))
        .groupBy("game_id")
        .agg(F.max(fetch_order()).alias("merged"))
    )
    newer = latest.join(last_merged, "game_id", "left").filter(
        isnull("merged") | (fetch_order() > col("merged"))
    )
    previous_values = stored.select(
        *GAME_KEY, struct(*_PARSED_VALUE_COLUMNS).alias("before")
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") != struct(*_PARSED_VALUE_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    rows = build_accepted_games(newer, "fetch_id", "fetched_at").join(
        previous_values, GAME_KEY, "left"
    )
    return rows.withColumn("change", change_type).drop("before")
