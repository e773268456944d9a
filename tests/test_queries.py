"""Check queries against their brute-force and SQL references, and approximate queries against their error bounds."""

from bisect import bisect_left, bisect_right
from functools import cache

import duckdb
import pytest

from courtform.queries import (
    crawl,
    crawl_sql,
    features,
    features_sql,
    games,
    games_sql,
    models,
    models_sql,
    pages,
    streams,
    streams_sql,
)
from tests import samples
from tests.columns import EXPECTED_SCHEMAS
from tests.compare import assert_same_rows, to_row_tuples
from tests.plain import Tables, group_by
from tests.plain import crawl as plain_crawl
from tests.plain import features as plain_features
from tests.plain import games as plain_games
from tests.plain import models as plain_models
from tests.plain import pages as plain_pages

load_tables_cached = cache(Tables)


def collect_public_definitions(*modules):
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if getattr(value, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_definitions(crawl, pages, games, features, models, streams)
BRUTE_FORCE = collect_public_definitions(
    plain_crawl, plain_pages, plain_games, plain_features, plain_models
)
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in (crawl_sql, games_sql, features_sql, models_sql, streams_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if name in BRUTE_FORCE]


def run(spark, name, dataset):
    result_df = QUERIES[name](spark, dataset)
    assert (
        ", ".join(" ".join(column) for column in result_df.dtypes)
        == EXPECTED_SCHEMAS[name]
    )
    return result_df


def assert_matches_brute_force(spark, name, dataset):
    is_model_query = BRUTE_FORCE[name].__module__ == plain_models.__name__
    tolerance = (
        1e-4 if name == "backtest_logistic" else 1e-8 if is_model_query else 1e-12
    )
    assert_same_rows(
        run(spark, name, dataset),
        BRUTE_FORCE[name](load_tables_cached(dataset)),
        tolerance,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force_on_edge_cases(
    spark, awkward_dataset, tiny_slices, name
):
    assert BRUTE_FORCE[name](
        load_tables_cached(awkward_dataset)
    ), "the sample must exercise the query"
    assert_matches_brute_force(spark, name, awkward_dataset)


@pytest.mark.parametrize(
    "name",
    [
        "page_titles",
        "pages_to_games",
        "rejected_pages",
        "conform_stats",
        "schedule_games",
        "crawl_site",
        "forecast_fixtures",
        "games_to_matchups",
        "ridge_fit",
        "games_to_accuracy",
    ],
)
def test_query_matches_brute_force_on_crawled_data(spark, crawled_dataset, name):
    assert_matches_brute_force(spark, name, crawled_dataset)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_on_crawled_data(spark, crawled_dataset, name):
    with duckdb.connect() as connection:
        for table in samples.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{crawled_dataset}/{table}.parquet'"
            )
        expected = connection.sql(SQL_QUERIES[name]).to_arrow_table()
    result_df = QUERIES[name](spark, crawled_dataset)
    assert result_df.columns == expected.column_names
    assert_same_rows(
        result_df,
        zip(*(column.to_pylist() for column in expected.columns)),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "name",
    [
        "pages_to_accuracy",
        "games_to_accuracy",
        "crawl_frontier",
        "crawl_site",
        "forecast_fixtures",
        "form_refresh_late_games",
        "page_folder_scan",
        "conform_stats",
        "scale_on_past_seasons",
        "time_series_folds",
        "feature_correlations",
        "approx_distinct_links",
        "ridge_predict",
        "cv_score",
        "backtest_logistic",
        "backtest_without_leakage",
        "stream_rolling_form",
        "stream_predictions",
    ],
)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dataset, name):
    assert QUERIES[name](spark, empty_dataset).isEmpty()


def test_column_profile_covers_every_measure_on_empty_table(spark, empty_dataset):
    assert_matches_brute_force(spark, "column_profile", empty_dataset)


@pytest.mark.parametrize("dataset", ["awkward_dataset", "crawled_dataset"])
class TestEstimates:
    @pytest.fixture
    def tables(self, request, dataset):
        return load_tables_cached(request.getfixturevalue(dataset))

    def test_distinct_link_counts_are_within_five_percent(self, spark, tables):
        approx_rows = sorted(
            to_row_tuples(run(spark, "approx_distinct_links", tables.folder))
        )
        exact_rows = sorted(plain_crawl.exact_distinct_links(tables))
        assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
        assert [row[2] for row in approx_rows] == pytest.approx(
            [row[2] for row in exact_rows], rel=0.05
        )

    def test_quantiles_are_observed_values_within_rank_error_bound(self, spark, tables):
        observations = [
            (row["season"], name, value)
            for row in plain_features.team_games(tables)
            for name, value in zip(plain_pages.MEASURES, row["values"])
            if value is not None
        ]
        groups = group_by(observations, lambda observation: observation[:2])
        actual = to_row_tuples(run(spark, "approx_feature_quantiles", tables.folder))
        assert sorted(row[:2] for row in actual) == sorted(groups)
        for season, measure, count, *estimates in actual:
            values = sorted(observation[2] for observation in groups[season, measure])
            assert count == len(values) and estimates == sorted(estimates)
            for probability, estimate in zip((0.01, 0.5, 0.99), estimates):
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                tolerance = 0.001 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= probability * count
                    <= max_rank + tolerance
                )

    def test_date_folds_start_at_quartiles_with_exact_counts(self, spark, tables):
        dates = [row["date"] for row in plain_features.team_games(tables)]
        start_dates = [dates[fold * len(dates) // 4] for fold in (1, 2, 3)]
        offsets = [*(bisect_left(dates, start) for start in start_dates), len(dates)]
        expected = [
            (fold + 1, start, offsets[fold], offsets[fold + 1] - offsets[fold])
            for fold, start in enumerate(start_dates)
        ]
        assert_same_rows(run(spark, "approx_fold_boundaries", tables.folder), expected)


def test_stream_page_store_keeps_one_successful_fetch_per_new_page(
    spark, awkward_dataset
):
    tables = load_tables_cached(awkward_dataset)
    allowed_rows = {
        (*key, False, None, plain_crawl.sha256_hex(page))
        for key, page in plain_crawl.store(tables).items()
    }
    allowed_rows |= {
        (
            row["kind"],
            row["name"],
            True,
            row["fetch_id"],
            plain_crawl.sha256_hex(row["fragment"]),
        )
        for row in plain_crawl.get_successful_fetches(tables, "standings", "scores")
        if (row["kind"], row["name"]) not in plain_crawl.store(tables)
    }
    actual = to_row_tuples(run(spark, "stream_page_store", awkward_dataset))
    assert set(actual) <= allowed_rows
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in plain_crawl.collect_pages(tables)
    )
