"""Run a single job. Inputs are Parquet tables unless noted otherwise; outputs are written to the --out directory."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.functions.urls import HOST
from courtform.layout import BOX_SCORE, require_columns
from courtform.models.folds import FIRST_TESTED_SEASON
from courtform.models.selection import FEATURES_TO_SELECT
from courtform.operators.links import SEASONS, filter_by_kind
from courtform.operators.parsing import infer_stat_list
from courtform.operators.team_games import pack_measures, unpack_measures
from courtform.operators.timeline import FORM_GAMES
from courtform.plans import crawl, end_to_end, features, games, prediction
from courtform.runtime import build_session
from courtform.sources.games_csv import read_games_csv, write_games_csv
from courtform.sources.legacy_csv import infer_stats_from_header, read_lines
from courtform.sources.page_files import read_page_files
from courtform.sources.recording import RecordedSite
from courtform.sources.tables import exists
from courtform.sources.web import Fetcher
from courtform.streaming import crawl as crawl_streams
from courtform.streaming import games as game_streams
from courtform.streaming.runner import (
    run_available_now,
    start_with_interval,
    read_arrivals,
)

Job = Callable[[SparkSession, argparse.Namespace], None]

STREAMS = (
    "page-store",
    "frontier",
    "fetch-health",
    "games",
    "labels",
    "form",
    "predictions",
)

_COMPACTABLE_TABLES = {"pages": crawl.pages_table, "games": games.games_table}
_OPTIONS = {
    "--leagues": {"required": True, "help": "table of the leagues to crawl"},
    "--fetch-log": {"required": True, "help": "table of fetch attempts"},
    "--store": {"help": "folder of the crawl that holds the pages (default: --out)"},
    "--files": {"required": True, "help": "file or folder to read"},
    "--games": {
        "help": "team-game table, wide or packed (default: the one under --out)"
    },
    "--games-csv": {"help": "CSV file, or folder of them, to read in place of --games"},
    "--seasons": {
        "type": int,
        "nargs": "+",
        "default": list(SEASONS),
        "help": "seasons, by the year they end in",
    },
    "--host": {"default": HOST, "help": "scheme and host of the site"},
    "--recording": {
        "help": "table of the site's recorded answers, to crawl in place of the network"
    },
    "--connections": {
        "type": int,
        "default": 1,
        "help": "requests that the site sees at a time",
    },
    "--waits": {
        "type": float,
        "nargs": "+",
        "default": Fetcher.waits,
        "help": "seconds to pause before each attempt",
    },
    "--own-stats": {
        "action": "store_true",
        "help": "on the first run: take the stat list from the first game or file",
    },
    "--form-games": {
        "type": int,
        "default": FORM_GAMES,
        "help": "games that a team's form is taken over",
    },
    "--since": {"help": "refresh only what the rows loaded from this time on touch"},
    "--alpha": {"type": float, "default": 1.0, "help": "ridge penalty"},
    "--features": {
        "type": int,
        "default": FEATURES_TO_SELECT,
        "help": "number of features to select",
    },
    "--start": {
        "type": int,
        "default": FIRST_TESTED_SEASON,
        "help": "place of the first tested season, from 0",
    },
    "--step": {"type": int, "default": 1, "help": "test every n-th season"},
    "--run-name": {"required": True, "help": "use a name again to resume that run"},
    "--stages": {
        "nargs": "+",
        "choices": end_to_end.STAGES,
        "default": end_to_end.STAGES,
        "help": "stages to run",
    },
    "table": {"choices": STREAMS, "help": "the table to keep current"},
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--files-per-batch": {
        "type": int,
        "help": "most files to take into one micro-batch (default: all that are new)",
    },
    "--season": {"type": int, "help": "season to predict, for 'predictions'"},
    "name": {"choices": list(_COMPACTABLE_TABLES), "help": "the table to compact"},
    "--every": {
        "help": "keep running at an interval such as '1 minute' (default: catch up and stop)"
    },
}
_STREAM_OPTIONS = ("--inbox", "--files-per-batch", "--every")
_GAMES_INPUT_OPTIONS = ("--games", "--games-csv")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job in the session provided by spark-submit."""
    parser = argparse.ArgumentParser(prog="courtform", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--out", required=True, help="folder of the tables that the job maintains"
        )
        subparser.add_argument(
            "--master",
            help="where to run, such as 'local[8]' (default: as spark-submit says)",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("courtform").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(args.master), args)


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch and store every page of the site that is not stored yet."""
    if args.recording:
        fetcher = RecordedSite(spark.read.parquet(args.recording), args.waits)
    else:
        fetcher = Fetcher(args.connections, args.waits)
    crawl.crawl_site(
        spark.read.parquet(args.leagues), args.out, args.seasons, args.host, fetcher
    )


def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """List linked pages that are not stored yet, for use with an external fetcher."""
    leagues = spark.read.parquet(args.leagues)
    log = spark.read.parquet(args.fetch_log)
    crawl.discover(
        leagues,
        log,
        crawl.read_store(spark, args.store or args.out),
        args.out,
        args.seasons,
        args.host,
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the schedules and box scores from a fetch log."""
    crawl.collect_pages(spark.read.parquet(args.fetch_log), args.out)


def _load_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pages from the 'standings' and 'scores' subdirectories into the page store."""
    crawl.store_pages(read_page_files(spark, args.files), args.out)


def _parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally parse stored box scores and append their games."""
    pages = filter_by_kind(crawl.read_store(spark, args.store or args.out), BOX_SCORE)
    if args.own_stats:
        games.freeze_stat_list(spark, infer_stat_list(pages, required=()), args.out)
    games.append_new_pages(pages, args.out)


def _merge_refetched(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new and corrected box scores from a fetch log into the team-game table."""
    games.upsert_refetched(spark.read.parquet(args.fetch_log), args.out)


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge legacy CSV files into the team-game table."""
    lines = read_lines(spark, args.files)
    if args.own_stats:
        games.freeze_stat_list(spark, infer_stats_from_header(lines), args.out)
    games.merge_legacy_lines(lines, args.out)


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the team-game table as CSV."""
    write_games_csv(
        unpack_measures(_read_team_games(spark, args)), f"{args.out}/games_csv"
    )


def _build_matchups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the matchup table."""
    features.build_matchups(_read_team_games(spark, args), args.out, args.form_games)


def _build_form(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or refresh the rolling form table, and publish each team's latest form."""
    df = _read_team_games(spark, args)
    if args.since:
        require_columns(df, ["loaded_at"])
        features.refresh_form(
            df, df.filter(col("loaded_at") >= args.since), args.out, args.form_games
        )
    else:
        features.build_form(df, args.out, args.form_games)
    features.publish_latest_form(df, args.out, args.form_games)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select features, backtest them season by season, and report the accuracy."""
    report = prediction.evaluate(
        _read_team_games(spark, args),
        args.out,
        args.alpha,
        args.features,
        args.start,
        args.step,
    )
    report.orderBy("scope").show(1000)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict each team's next unplayed game."""
    prediction.forecast(_read_team_games(spark, args), args.out, args.alpha)


def _predict_fixtures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the winner of every unplayed game in the stored schedules."""
    prediction.forecast_fixtures(
        crawl.read_store(spark, args.store or args.out),
        args.out,
        args.alpha,
        args.features,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on all seasons before the latest and save it for 'stream predictions'."""
    prediction.train_for_newest_season(
        _read_team_games(spark, args), args.out, args.alpha
    )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, parse and predict in sequence, skipping stages that this run has already completed."""
    end_to_end.run_stages(
        spark.read.parquet(args.fetch_log), args.out, args.run_name, args.stages
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table incrementally from a stream of fetches, pages or team-games."""
    stream_df = read_arrivals(
        spark, args.inbox, spark.read.parquet(args.inbox).schema, args.files_per_batch
    )
    match args.table:
        case "page-store":
            writer = crawl_streams.store_fetches(stream_df, args.out)
        case "frontier":
            store = crawl.read_store(spark, args.store or args.out)
            writer = crawl_streams.track_frontier(stream_df, store, args.out, args.host)
        case "fetch-health":
            writer = crawl_streams.track_health(stream_df, args.out)
        case "games":
            writer = game_streams.parse_arrivals(stream_df, args.out)
        case "labels":
            writer = game_streams.label_arrivals(stream_df, args.out)
        case "form":
            writer = game_streams.track_form(
                _ensure_packed(stream_df), args.out, args.form_games
            )
        case "predictions" if args.season:
            writer = game_streams.predict_arrivals(
                _ensure_packed(stream_df), args.out, args.season
            )
        case _:
            raise SystemExit("courtform stream predictions: --season is required")
    if args.every:
        start_with_interval(writer, args.every).awaitTermination()
    else:
        run_available_now(writer)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files into fewer, larger ones. Run only while no job is writing to the table."""
    _COMPACTABLE_TABLES[args.name](spark, args.out).compact()


def _read_team_games(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.games_csv:
        return pack_measures(read_games_csv(spark, args.games_csv))
    if args.games:
        return _ensure_packed(spark.read.parquet(args.games))
    if not exists(spark, f"{args.out}/games"):
        raise SystemExit(
            f"courtform: {args.out} holds no games; parse or import some, or give --games or --games-csv"
        )
    return games.read_games(spark, args.out)


def _ensure_packed(df: DataFrame) -> DataFrame:
    return df if "measures" in df.columns else pack_measures(df)


_JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "crawl": (
        _crawl,
        ["--leagues", "--seasons", "--host", "--recording", "--connections", "--waits"],
    ),
    "discover": (
        _discover,
        ["--leagues", "--fetch-log", "--store", "--seasons", "--host"],
    ),
    "collect": (_collect, ["--fetch-log"]),
    "load-pages": (_load_pages, ["--files"]),
    "parse": (_parse, ["--store", "--own-stats"]),
    "merge-refetched": (_merge_refetched, ["--fetch-log"]),
    "import-csv": (_import_csv, ["--files", "--own-stats"]),
    "export-csv": (_export_csv, _GAMES_INPUT_OPTIONS),
    "matchups": (_build_matchups, [*_GAMES_INPUT_OPTIONS, "--form-games"]),
    "form": (_build_form, [*_GAMES_INPUT_OPTIONS, "--form-games", "--since"]),
    "evaluate": (
        _evaluate,
        [*_GAMES_INPUT_OPTIONS, "--alpha", "--features", "--start", "--step"],
    ),
    "forecast": (_forecast, [*_GAMES_INPUT_OPTIONS, "--alpha"]),
    "fixtures": (_predict_fixtures, ["--store", "--alpha", "--features"]),
    "train": (_train, [*_GAMES_INPUT_OPTIONS, "--alpha"]),
    "run": (_run_pipeline, ["--fetch-log", "--run-name", "--stages"]),
    "stream": (
        _run_stream,
        ["table", *_STREAM_OPTIONS, "--store", "--host", "--form-games", "--season"],
    ),
    "compact": (_compact, ["name"]),
}
