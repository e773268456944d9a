"""Idempotency and crash recovery tests: rerun or restarted jobs must produce the same tables as one clean run."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from courtform.plans import crawl, end_to_end, features, games, prediction
from courtform.queries.crawl import html_digest
from courtform.queries.features import FIRST_FORM_AT
from courtform.queries.games import GAME_COLUMNS
from courtform.runtime import session_setting
from courtform.sources import datasets
from courtform.sources.recording import RecordedSite
from courtform.sources.tables import BUCKETS_SETTING, Table
from courtform.streaming import crawl as crawl_streams
from courtform.streaming import games as game_streams
from courtform.streaming.runner import (
    run_available_now,
    start_with_interval,
    read_arrivals,
    replay,
)
from tests.compare import assert_same_rows
from tests.plain import Tables
from tests.plain import crawl as plain_crawl
from tests.plain import features as plain_features
from tests.plain import games as plain_games
from tests.plain import models as plain_models
from tests.plain import pages as plain_pages


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_after_writing(table_name):
    """Inject a crash right after the first write to the given table and assert that the enclosed job fails."""

    def with_crash(write):
        def write_and_crash(table, *args):
            write(table, *args)
            if table.path.endswith(f"/{table_name}"):
                raise SimulatedCrash("stopped by the test")

        return write_and_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="by the test"
    ):
        patch.setattr(Table, "append", with_crash(Table.append))
        patch.setattr(Table, "upsert", with_crash(Table.upsert))
        yield


@pytest.fixture(autouse=True)
def several_buckets(spark):
    with session_setting(spark, BUCKETS_SETTING, "2"):
        yield


@pytest.fixture(scope="module")
def expected(awkward_dataset):
    return Tables(awkward_dataset)


@pytest.fixture
def table(spark, awkward_dataset):
    return lambda name: datasets.table(spark, awkward_dataset, name)


@pytest.fixture
def team_games(spark, awkward_dataset):
    return datasets.team_games(spark, awkward_dataset)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def test_collect_pages_resumes_and_shrinks_frontier(
    spark, awkward_dataset, table, expected, folder
):
    def get_pending_names():
        frontier_df = crawl.discover(
            table("leagues"),
            table("fetch_log"),
            crawl.read_store(spark, folder),
            folder,
        )
        return {row.name for row in frontier_df.collect()}

    crawl.store_pages(datasets.load_stored_pages(spark, awkward_dataset), folder)
    pending_before = get_pending_names()
    with stopped_after_writing("pages"):
        crawl.collect_pages(table("fetch_log"), folder)
    crawl.collect_pages(table("fetch_log"), folder)
    store_df = crawl.read_store(spark, folder).select(
        "kind", "name", html_digest(), "fetch_id"
    )
    assert_same_rows(store_df, plain_crawl.collect_pages(expected))
    assert (
        get_pending_names()
        == pending_before - {"L1_2020_games-march.html", "202001010BBB.html"}
        and "latest.html" in pending_before
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/failed_schedules").select("url"),
        [(f"{plain_crawl.HOST}/leagues/never.html",)],
    )


def test_parsing_resumes_and_skips_processed_pages(spark, table, expected, folder):
    with stopped_after_writing("games"):
        games.append_new_pages(table("score_pages"), folder)
    games.append_new_pages(table("score_pages"), folder)
    games.append_new_pages(
        table("score_pages").withColumn("html", lit("would be rejected")), folder
    )
    assert_same_rows(
        games.read_games(spark, folder).select(*GAME_COLUMNS),
        plain_games.parsed_games(expected),
    )
    assert_same_rows(
        games.quarantine_table(spark, folder).read().drop("html"),
        plain_pages.rejected_pages(expected),
    )


def test_upsert_is_idempotent_and_ignores_stale_fetches(spark, table, expected, folder):
    games.append_new_pages(table("score_pages"), folder)
    with stopped_after_writing("games"):
        games.upsert_refetched(table("fetch_log"), folder)
    games.upsert_refetched(table("fetch_log"), folder)
    games.upsert_refetched(table("fetch_log").filter("fetch_id = 11"), folder)
    merged_df = games.read_games(spark, folder).select(
        *GAME_COLUMNS, "fetch_id", coalesce("change", lit("unchanged"))
    )
    assert_same_rows(merged_df, plain_games.games_upsert_refetched(expected))
    quarantine_df = spark.read.parquet(f"{folder}/rejected_fetches")
    assert_same_rows(
        quarantine_df.select("fetch_id", "reason"),
        [(13, "bad_line_score"), (18, "bad_date")],
    )


def test_repeated_form_refresh_writes_no_files(spark, team_games, expected, folder):
    is_initial_load = col("loaded_at") < FIRST_FORM_AT
    files_per_run = []
    features.build_form(team_games.filter(is_initial_load), folder)
    for _ in range(2):
        features.refresh_form(team_games, team_games.filter(~is_initial_load), folder)
        form_df = features.form_table(spark, folder).read()
        files_per_run.append(sorted(form_df.inputFiles()))
    assert_same_rows(
        form_df.drop("since_game_id"), plain_features.form_refresh_late_games(expected)
    )
    assert files_per_run[0] == files_per_run[1]


def test_crawl_resumes_and_skips_stored_pages(
    spark, awkward_dataset, table, expected, folder
):
    crawl.store_pages(datasets.load_stored_pages(spark, awkward_dataset), folder)
    site = RecordedSite(table("site_pages"))
    with stopped_after_writing("pages"):
        crawl.crawl_site(table("leagues"), folder, site=site)
    crawl.crawl_site(table("leagues"), folder, site=site)
    fetched_df = (
        crawl.read_store(spark, folder)
        .filter("url IS NOT NULL")
        .select("kind", "name", "url", html_digest())
    )
    assert_same_rows(
        fetched_df, [row for row in plain_crawl.crawl_site(expected) if row[2]]
    )
    request_counts = dict(
        spark.read.parquet(f"{folder}/fetch_log")
        .filter("attempt = 1")
        .groupBy("url")
        .count()
        .collect()
    )
    assert request_counts[f"{plain_crawl.HOST}/leagues/L1_2020_games-march.html"] == 1
    assert not {plain_crawl.name_of(url) for url in request_counts} & {
        name for _, name in plain_crawl.store(expected)
    }
    failed_names = {
        plain_crawl.name_of(row.url)
        for row in spark.read.parquet(f"{folder}/failed_urls").collect()
    }
    assert {
        "gone.html",
        "Ü_2021_games.html",
    } < failed_names and "L1_2020_games.html" not in failed_names


def test_restart_skips_completed_stages(spark, table, folder):
    fetch_log_df = table("fetch_log")
    with stopped_after_writing("games"):
        end_to_end.run_stages(fetch_log_df, folder, "monday")
    assert end_to_end.run_stages(fetch_log_df, folder, "monday") == ["parse", "predict"]
    assert end_to_end.run_stages(fetch_log_df, folder, "monday") == []
    assert end_to_end.run_stages(fetch_log_df, folder, "tuesday", ["parse"]) == [
        "parse"
    ]
    assert games.read_games(spark, folder).count() == 6


def test_replay_keeps_pages_with_null_timestamps(spark, table, expected, folder):
    pages_df = table("score_pages").withColumn(
        "saved_at", when(col("name") > "2023", col("saved_at"))
    )
    replay(
        pages_df,
        "saved_at",
        lambda stream_df: game_streams.parse_arrivals(stream_df, folder),
    )
    assert_same_rows(
        games.read_games(spark, folder).select(*GAME_COLUMNS),
        plain_games.parsed_games(expected),
    )


def test_stream_processes_one_file_per_micro_batch(
    spark, team_games, expected, folder, tmp_path
):
    team_games.repartition(3).write.parquet(str(tmp_path / "inbox"))
    stream_df = read_arrivals(
        spark, str(tmp_path / "inbox"), team_games.schema, files_per_batch=1
    )
    query = start_with_interval(
        game_streams.track_form(stream_df, folder), "10 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    form_table = game_streams.current_form_table(spark, folder)
    assert form_table.read().agg(F.max("batch_id")).first()[0] == 2
    columns = "team", "season", "n_games", "game_id", "date", "form"
    assert_same_rows(
        form_table.read().select(*columns), plain_features.stream_rolling_form(expected)
    )


class TestStreams:
    @pytest.fixture
    def deliver(self, spark, tmp_path):
        """Stream rows in two overlapping, out-of-order batches, optionally crashing once per batch before commit."""

        def run_stream(df, job, crash_after_table=None):
            input_dir = str(tmp_path / "inbox")
            bucket = pmod(xxhash64(*df.columns[:2]), 5)
            for batch_filter in (bucket < 3, bucket > 1):
                df.filter(batch_filter).write.mode("append").parquet(input_dir)
                if crash_after_table:
                    with stopped_after_writing(crash_after_table):
                        run_available_now(
                            job(read_arrivals(spark, input_dir, df.schema))
                        )
                run_available_now(job(read_arrivals(spark, input_dir, df.schema)))

        return run_stream

    def test_page_store(self, spark, deliver, table, expected, folder):
        deliver(
            table("fetch_log"),
            lambda stream_df: crawl_streams.store_fetches(stream_df, folder),
            "failed_fetches",
        )
        fetches = [
            row
            for row in plain_crawl.fetches(expected)
            if row["kind"] in ("standings", "scores")
        ]
        stored_keys = {
            (row["kind"], row["name"]) for row in fetches if row["fragment"] is not None
        }
        assert_same_rows(
            crawl.read_store(spark, folder).select("kind", "name"), stored_keys
        )
        failed_ids = [(row["fetch_id"],) for row in fetches if row["fragment"] is None]
        assert_same_rows(
            crawl_streams.failures_table(spark, folder).read().select("fetch_id"),
            failed_ids,
        )

    def test_frontier(self, spark, awkward_dataset, deliver, table, expected, folder):
        store_df = datasets.load_stored_pages(spark, awkward_dataset)
        deliver(
            table("fetch_log"),
            lambda stream_df: crawl_streams.track_frontier(stream_df, store_df, folder),
            "live_frontier",
        )
        assert_same_rows(
            crawl_streams.frontier_table(spark, folder).read(),
            plain_crawl.stream_frontier(expected),
        )

    def test_fetch_health(self, spark, deliver, table, expected, folder):
        deliver(
            table("fetch_log"),
            lambda stream_df: crawl_streams.track_health(stream_df, folder),
            "fetch_health",
        )
        assert_same_rows(
            crawl_streams.health_table(spark, folder).read(),
            plain_crawl.stream_fetch_health(expected),
        )

    def test_games(self, spark, deliver, table, expected, folder):
        deliver(
            table("score_pages"),
            lambda stream_df: game_streams.parse_arrivals(stream_df, folder),
            "games",
        )
        assert_same_rows(
            games.read_games(spark, folder).select(*GAME_COLUMNS),
            plain_games.parsed_games(expected),
        )

    def test_labels(self, spark, deliver, team_games, expected, folder):
        deliver(
            team_games,
            lambda stream_df: game_streams.label_arrivals(stream_df, folder),
            "labels",
        )
        labels_df = (
            game_streams.labels_table(spark, folder)
            .read()
            .select("game_id", "team", "label_game_id", "target")
        )
        assert_same_rows(labels_df, plain_features.stream_next_game_labels(expected))

    def test_form(self, spark, deliver, team_games, expected, folder):
        deliver(
            team_games,
            lambda stream_df: game_streams.track_form(stream_df, folder),
            "current_form",
        )
        form_df = game_streams.current_form_table(spark, folder).read()
        columns = "team", "season", "n_games", "game_id", "date", "form"
        assert_same_rows(
            form_df.select(*columns), plain_features.stream_rolling_form(expected)
        )

    def test_predictions(self, spark, deliver, team_games, expected, folder):
        season = prediction.train_for_newest_season(team_games, folder)
        deliver(
            team_games,
            lambda stream_df: game_streams.predict_arrivals(stream_df, folder, season),
        )
        assert_same_rows(
            game_streams.read_live_predictions(spark, folder),
            plain_models.stream_predictions(expected),
            1e-8,
        )
