"""The expected output schema of each query, which downstream consumers depend on."""

from tests.plain.pages import SIDE

_SIDE_COLUMNS = [
    *(f"{name}{{0}} double" for name in SIDE[:-2]),
    "team{0} string",
    "total{0} int",
    "home{0} int",
]
_BOTH_SIDES_SCHEMA = ", ".join(
    column.format(suffix) for suffix in ("", "_opp") for column in _SIDE_COLUMNS
)

EXPECTED_SCHEMAS = {
    "approx_distinct_links": "scope string, n_links bigint, n_names bigint",
    "approx_feature_quantiles": "season int, measure string, n_values bigint, p01 double, p50 double, p99 double",
    "approx_fold_boundaries": "fold int, test_from date, n_train bigint, n_test bigint",
    "backtest_logistic": "game_id string, team string, season int, actual int, probability double, prediction int",
    "backtest_predictions": "game_id string, team string, season int, actual int, score double, prediction int",
    "backtest_stepped": (
        "season int, n_train bigint, n_unlabelled bigint, n_predictions bigint, n_correct bigint, accuracy_pct double"
    ),
    "backtest_without_leakage": (
        "season int, selected array<string>, n_train bigint, n_predictions bigint, n_correct bigint, "
        "accuracy_pct double"
    ),
    "baseline_accuracy": "rule string, season int, n_predictions bigint, n_correct bigint, accuracy_pct double",
    "box_score_links": "url string, name string, n_links bigint, n_pages bigint, stored boolean",
    "candidate_ranking": "feature string, pos int, n_correct bigint, accuracy double, place int",
    "chronological_index": "game_id string, team string, date date, home int, row_index bigint",
    "coerced_cell_report": "stat string, is_total boolean, shape string, n_cells bigint, n_games bigint",
    "collect_pages": "kind string, name string, html_sha256 string, fetch_id bigint",
    "column_profile": "measure string, pos int, n_null bigint, min_value double, max_value double, kept boolean",
    "conform_stats": "game_id string, team string, missing array<string>, ignored array<string>, summary array<double>",
    "crawl_coverage": (
        "league string, season int, n_schedules bigint, n_linked bigint, n_stored bigint, n_fetched bigint, "
        "n_pending bigint"
    ),
    "crawl_frontier": "kind string, name string, url string",
    "crawl_reachability": "kind string, name string, n_seeds bigint, first_seed string",
    "crawl_site": "kind string, name string, url string, html_sha256 string",
    "csv_path_to_predictions": "game_id string, team string, season int, actual int, score double, prediction int",
    "cv_score": "feature_set string, fold int, n_train bigint, n_test bigint, n_correct bigint, mean_accuracy double",
    "failed_fetches": (
        "kind string, url string, n_timeouts bigint, n_unusable bigint, n_given_up bigint, first_at timestamp, "
        "last_at timestamp"
    ),
    "feature_correlations": "feature_a string, feature_b string, correlation double, identical boolean",
    "fetch_frontier_pages": (
        "kind string, name string, url string, attempt int, wait_seconds int, status string, html_sha256 string"
    ),
    "forecast_fixtures": (
        "league string, season int, date date, visitor string, host string, game_no int, host_score double, "
        "visitor_score double, pick string"
    ),
    "forecast_next_games": "team string, game_id string, date date, score double, prediction int",
    "form_refresh_late_games": "game_id string, team string, season int, date date, form array<double>, change string",
    "form_window_search": "n_games int, n_matchups bigint, n_predictions bigint, n_correct bigint, accuracy_pct double",
    "forward_select_base": "step int, feature string, pos int, n_correct bigint, accuracy double",
    "forward_select_matchups": "step int, feature string, pos int, n_correct bigint, accuracy double",
    "game_calendar": "game_id string, date date, season int",
    "games_append_new_pages": (
        "game_id string, team string, team_opp string, season int, date date, won boolean, measures array<double>, "
        "run int"
    ),
    "games_csv_export": (
        "row_index bigint, game_id string, team string, team_opp string, season int, date date, won boolean, "
        "measures array<double>"
    ),
    "games_csv_import": (
        "file_name string, line_no bigint, row_index bigint, team string, team_opp string, season int, date date, "
        "won boolean, measures array<double>"
    ),
    "games_csv_rejects": "file_name string, line_no bigint, reason string, n_fields int",
    "games_to_accuracy": "scope string, n_predictions bigint, n_correct bigint, accuracy_pct double",
    "games_to_matchups": (
        "game_id string, team string, season int, date date, home int, target int, game_id_next string, "
        "date_next date, home_next int, team_opp_next string, candidates array<double>"
    ),
    "games_upsert_refetched": (
        "game_id string, team string, team_opp string, season int, date date, won boolean, measures array<double>, "
        "fetch_id bigint, change string"
    ),
    "html_table_cells": "name string, table_id string, row_idx int, col_idx int, header string, text string",
    "label_boundary_audit": (
        "game_id string, team string, season int, label_game_id string, game_id_next string, target int, "
        "won_next int, label_differs boolean"
    ),
    "latest_team_form": (
        "team string, game_id string, season int, date date, won boolean, n_games bigint, form array<double>"
    ),
    "league_standings": (
        "league string, season int, team string, n_games bigint, n_wins bigint, n_losses bigint, points_for bigint, "
        "points_against bigint, place int"
    ),
    "legacy_csv_to_accuracy": "scope string, n_predictions bigint, n_correct bigint, accuracy_pct double",
    "line_scores": (
        "game_id string, team string, home int, total int, n_periods int, team_opp string, total_opp int, won boolean"
    ),
    "matchup_keys": (
        "game_id_x string, team_x string, game_id_y string, team_y string, game_id_next string, date_next date"
    ),
    "mirror_audit": "game_id string, team string, problem string",
    "next_game_columns": (
        "game_id string, team string, season int, date date, game_id_next string, date_next date, home_next int, "
        "team_opp_next string"
    ),
    "next_game_target": (
        "game_id string, team string, season int, date date, won boolean, label_game_id string, target int"
    ),
    "page_folder_scan": "kind string, name string, n_bytes bigint, html_sha256 string",
    "page_fragments": "fetch_id bigint, kind string, fragment string",
    "page_links": "name string, pos int, href string",
    "page_name_collisions": "name string, n_urls bigint, kept_url string, lost_urls array<string>",
    "page_titles": "fetch_id bigint, url string, title string",
    "pages_to_accuracy": "scope string, n_predictions bigint, n_correct bigint, accuracy_pct double",
    "pages_to_games": f"game_id string, {_BOTH_SIDES_SCHEMA}, season int, date date, won boolean",
    "prediction_agreement": (
        "game_id_next string, team_x string, team_y string, prediction_x int, prediction_y int, consistent boolean, "
        "pick string, pick_won boolean"
    ),
    "rejected_pages": "name string, reason string",
    "ridge_alpha_search": "log10_alpha int, n_test bigint, n_correct bigint, accuracy double, best boolean",
    "ridge_fit": "feature string, pos int, weight double",
    "ridge_fit_three_class": "target_class int, feature string, pos int, weight double",
    "ridge_predict": "game_id string, team string, actual int, prediction int, score double",
    "rolling_form": "game_id string, team string, season int, date date, game_no bigint, form array<double>",
    "row_attrition": (
        "season int, n_delivered bigint, n_distinct bigint, n_with_form bigint, n_with_next bigint, n_matched bigint, "
        "n_short_teams bigint"
    ),
    "scale_on_past_seasons": "game_id string, team string, features array<double>, n_outside int",
    "scaled_features": "game_id string, team string, season int, features array<double>",
    "schedule_contradictions": (
        "league string, season int, date date, visitor string, host string, game_no int, visitor_points int, "
        "host_points int, problem string"
    ),
    "schedule_games": (
        "league string, season int, date date, visitor string, host string, game_no int, visitor_points int, "
        "host_points int, played boolean"
    ),
    "schedule_links": "index_url string, pos int, url string, name string, stored boolean",
    "score_calibration": "bin int, n_predictions bigint, n_wins bigint, win_rate double, mean_score double",
    "season_splits": (
        "season int, season_idx int, tested boolean, n_train bigint, n_train_wins bigint, n_test bigint, "
        "n_test_wins bigint"
    ),
    "seed_urls": "league string, season int, url string, n_attempts bigint, loaded boolean",
    "stale_schedules": "schedule_name string, game_name string, fetch_id bigint, stored boolean",
    "stat_schema_drift": (
        "season int, kind string, stat string, n_tables bigint, n_lacking bigint, min_col int, max_col int"
    ),
    "stat_tables": (
        "game_id string, team string, kind string, row_idx int, col_idx int, player string, stat string, "
        "is_total boolean, value double"
    ),
    "stream_fetch_health": (
        "kind string, hour_start timestamp, n_attempts bigint, n_timeouts bigint, n_retries bigint, n_given_up bigint"
    ),
    "stream_frontier": "kind string, name string, discovered_at timestamp, status string",
    "stream_next_game_labels": "game_id string, team string, label_game_id string, target int",
    "stream_page_store": "kind string, name string, is_new boolean, fetch_id bigint, html_sha256 string",
    "stream_pages_to_games": (
        "game_id string, team string, team_opp string, season int, date date, won boolean, measures array<double>"
    ),
    "stream_predictions": "game_id string, team string, date date, score double, prediction int",
    "stream_rolling_form": "team string, season int, n_games bigint, game_id string, date date, form array<double>",
    "team_summaries": "game_id string, team string, stat string, kind string, total_value double, max_value double",
    "time_series_folds": "fold int, game_id string, team string, date date, role string",
    "totals_reconciliation": "game_id string, team string, check_name string, stated double, expected double",
}
