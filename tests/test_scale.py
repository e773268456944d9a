"""Scalability tests covering physical plans and the code paths that only large tables trigger."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from courtform import runtime
from courtform.functions.vectors import alias_vector
from courtform.operators import audits, crawl_reports, links, parsing
from courtform.operators.box_scores import filter_game_pages
from courtform.operators.matchups import build_matchup_examples
from courtform.operators.scaling import Scaling
from courtform.operators.team_games import pack_measures
from courtform.plans import features as feature_jobs
from courtform.plans import games as game_jobs
from courtform.queries import crawl, features, games
from courtform.sources import datasets, legacy_csv
from tests import samples
from tests.compare import assert_same_rows
from tests.plain import Tables
from tests.plain import features as plain_features
from tests.plain import games as plain_games


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_pages_to_games_uses_one_scan_and_no_shuffle(spark, crawled_dataset, plan):
    plan_text = plan(
        parsing.pages_to_games(datasets.table(spark, crawled_dataset, "score_pages"))
    )
    assert (
        count_shuffles(plan_text),
        plan_text.count("FileScan"),
        plan_text.count("ArrowEvalPython [read("),
    ) == (0, 1, 1)
    assert "StringEndsWith(name,.html)" in plan_text


def test_link_extraction_uses_no_python_udf(spark, crawled_dataset, plan):
    assert "Python" not in plan(crawl.box_score_links(spark, crawled_dataset))


@pytest.mark.parametrize(
    ("flood_of_copies", "expected_shuffles"), [(False, 2), (True, 3)]
)
def test_skewed_team_matchups_use_two_shuffles_or_three_with_many_duplicates(
    frame, tiny_slices, plan, flood_of_copies, expected_shuffles
):
    rows = samples.make_edge_case_team_games()
    deduplicated_rows = list(
        {(row["game_id"], row["team"]): row for row in rows}.values()
    )
    packed_df = pack_measures(
        frame("team_games", rows if flood_of_copies else deduplicated_rows)
    )
    plan_text = plan(build_matchup_examples(packed_df, Scaling.identity(["fg"])))
    assert "own_slice" in plan_text
    assert (count_shuffles(plan_text), plan_text.count("MapInArrow")) == (
        expected_shuffles,
        1,
    )


@pytest.mark.parametrize(
    "query",
    [features.matchup_keys, features.chronological_index, features.time_series_folds],
)
def test_key_queries_prune_measure_columns_and_avoid_single_partition(
    spark, crawled_dataset, tiny_slices, plan, query
):
    plan_text = plan(query(spark, crawled_dataset))
    assert "fga" not in plan_text and "SinglePartition" not in plan_text


def test_rejected_lines_filter_splits_each_line_once(spark, crawled_dataset, plan):
    validated_df = legacy_csv.validate_lines(
        datasets.table(spark, crawled_dataset, "game_csv_lines")
    )
    assert plan(legacy_csv.rejected_lines(validated_df)).count("split(line#") == 1


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (features.form_refresh_late_games, plain_features.form_refresh_late_games),
        (games.games_upsert_refetched, plain_games.games_upsert_refetched),
    ],
)
def test_results_are_unchanged_when_join_inputs_exceed_broadcast_limit(
    spark, awkward_dataset, tiny_slices, monkeypatch, plan, query, expected
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    with runtime.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = query(spark, awkward_dataset)
        assert "Broadcast" not in plan(result_df)
        assert_same_rows(result_df, expected(Tables(awkward_dataset)))


@pytest.fixture
def only_checked_broadcasts(spark):
    with runtime.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_full_read_avoids_shuffle_and_incremental_read_prunes_partitions(
    spark, awkward_dataset, only_checked_broadcasts, plan, tmp_path
):
    team_games_df = datasets.team_games(spark, awkward_dataset)
    feature_jobs.build_form(team_games_df.filter("day(date) > 3"), str(tmp_path))
    feature_jobs.refresh_form(
        team_games_df, team_games_df.filter("season = 2020"), str(tmp_path)
    )
    table = feature_jobs.form_table(spark, str(tmp_path))
    assert "Exchange" not in plan(table.read())
    pruned_df = table.read(table.partitions_of(team_games_df.filter("season = 2020")))
    assert re.search(r"PartitionFilters: \[array_contains", plan(pruned_df))
    assert pruned_df.select("season").distinct().collect() == [(2020,)]


def test_small_batch_does_not_shuffle_html_or_stored_names(
    spark, awkward_dataset, only_checked_broadcasts, plan, tmp_path
):
    pages_df = datasets.table(spark, awkward_dataset, "score_pages")
    game_jobs.append_new_pages(pages_df.filter("name < '2023'"), str(tmp_path))
    names_df = game_jobs.find_unprocessed_names(
        filter_game_pages(pages_df).drop("html"), str(tmp_path)
    )
    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plan(names_df))) == 2
    assert (
        count_shuffles(
            plan(
                game_jobs.select_pages_by_name(
                    pages_df, runtime.checkpoint_to_shared_folder(names_df)
                )
            )
        )
        == 0
    )


@pytest.mark.parametrize(
    "report",
    [
        lambda seeds_df, log_df, store_df: links.with_stored_flag(
            links.extract_index_links(log_df),
            links.filter_by_kind(store_df, "standings"),
        ),
        lambda seeds_df, log_df, store_df: crawl_reports.compute_crawl_coverage(
            store_df, log_df
        ),
        crawl_reports.reachability,
    ],
    ids=["stored flag", "coverage", "reachability"],
)
def test_heavily_linked_page_triggers_aqe_skew_join(
    spark, frame, only_checked_broadcasts, plan, report
):
    leagues = [f"L{i}" for i in range(5000)]
    hot_link_html = samples.make_links_html("/boxscores/L0_2020_may.html")
    seeds_df = links.build_seed_urls(
        frame("leagues", [(league, None) for league in leagues]), [2020]
    )
    index_fetches = [
        samples.fetch(0, "index", f"/leagues/{league}_2020_games.html", hot_link_html)
        for league in leagues
    ]
    schedules_df = frame(
        "standings_pages",
        [(f"{league}_2020_may.html", hot_link_html, None) for league in leagues],
    )
    store_df = schedules_df.withColumn(
        "kind", explode(array(lit("standings"), lit("scores")))
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with ExitStack() as stack:
        for setting in skew_join_settings.items():
            stack.enter_context(runtime.session_setting(spark, *setting))
        result_df = report(seeds_df, frame("fetch_log", index_fetches), store_df)
        assert len(result_df.collect()) >= len(leagues)
    assert "skew=true" in plan(result_df)


def test_large_season_quantiles_are_merged_in_stages_within_rank_error_bound(
    spark, plan
):
    n_rows = 400_000
    ranks = alias_vector(
        array((col("id") * 7919 % n_rows + 1).cast("double")), "measures", ["rank"]
    )
    team_games_df = spark.range(n_rows).select(
        col("id").alias("game_id"), lit("A").alias("team"), ranks
    )
    quantiles_df = audits.season_quantiles(
        team_games_df.withColumn("season", floor(col("game_id") / n_rows))
    )
    assert not re.search(r"hashpartitioning\(season#\w+, \d", plan(quantiles_df))
    [(_, _, n_values, *estimates)] = quantiles_df.collect()
    assert n_values == n_rows
    assert estimates == pytest.approx(
        [probability * n_rows for probability in (0.01, 0.5, 0.99)],
        abs=0.001 * n_rows + 1,
    )


def test_infer_stat_list_uses_first_valid_game_after_many_invalid_pages(frame):
    invalid_pages = [
        (f"20190101{i}.html", "", samples.BASE_TIMESTAMP) for i in range(50)
    ]
    valid_pages = [
        (
            f"2020010{day}.html",
            samples.make_box_score_html(basic=["FG", stat], advanced=["MP"]),
            samples.BASE_TIMESTAMP,
        )
        for day, stat in ((2, "Later"), (1, "First"))
    ]
    assert parsing.infer_stat_list(
        frame("score_pages", invalid_pages + valid_pages), ["fg"]
    ) == ["fg", "first", "mp"]


@pytest.mark.parametrize(
    ("broken_day", "most_parsed"), [("20190230", 20), ("20190228", 420)]
)
def test_infer_stat_list_avoids_full_parse_when_early_pages_are_invalid(
    frame, monkeypatch, broken_day, most_parsed
):
    original_parse_pages = parsing.parse_pages
    parsed_counts = []

    def count_and_parse(pages_df, stats):
        parsed_counts.append(pages_df.count())
        return original_parse_pages(pages_df, stats)

    monkeypatch.setattr(parsing, "parse_pages", count_and_parse)
    days = [broken_day] * 30 + ["20210101"] * 1000
    empty_pages = [
        (f"{day}{i}.html", "", samples.BASE_TIMESTAMP) for i, day in enumerate(days)
    ]
    valid_page = (
        "20200101.html",
        samples.make_box_score_html(basic=["FG"], advanced=["MP"]),
        samples.BASE_TIMESTAMP,
    )
    assert parsing.infer_stat_list(
        frame("score_pages", [*empty_pages, valid_page]), ["fg"]
    ) == ["fg", "mp"]
    assert sum(parsed_counts) <= most_parsed


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    assert (
        runtime.spread(spark.range(9, numPartitions=1), "id").rdd.getNumPartitions()
        == 4
    )
    many_partitions_df = spark.range(9, numPartitions=50)
    assert runtime.spread(many_partitions_df, "id") is many_partitions_df


def test_checkpoints_are_written_to_shared_folder(spark):
    runtime.checkpoint_to_shared_folder(spark.range(3).select(col("id") + 1))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)
