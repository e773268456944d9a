"""Test that an incremental refresh detects changed form vectors in the partitions that compute them."""

from courtform.operators.form import compute_changed_form
from courtform.plans.features import build_form, form_table, refresh_form
from courtform.runtime import session_setting
from courtform.sources import datasets
from courtform.sources.tables import Table
from tests.compare import assert_same_rows
from tests.passes import make_team_game, make_packed_df, track_evaluations


def collect_shuffled_columns(node):
    node_columns = (
        set(node.schema().names()) if node.nodeName() == "Exchange" else set()
    )
    return node_columns.union(
        *(
            collect_shuffled_columns(node.children().apply(i))
            for i in range(node.children().size())
        )
    )


def test_change_detection_does_not_shuffle_form_column(
    spark, awkward_dataset, tiny_slices, tmp_path, monkeypatch
):
    games_df = datasets.team_games(spark, awkward_dataset)
    shuffled_columns = set()
    build_form(games_df.filter("day(date) > 3"), str(tmp_path))

    def record_shuffled_columns(table, df):
        shuffled_columns.update(
            collect_shuffled_columns(df._jdf.queryExecution().executedPlan())
        )

    monkeypatch.setattr(Table, "upsert", record_shuffled_columns)
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        refresh_form(games_df, games_df.filter("day(date) <= 3"), str(tmp_path))
    assert "measures" in shuffled_columns and "form" not in shuffled_columns


def test_build_scans_games_once_each_for_keys_and_measures(
    spark, tiny_slices, tmp_path
):
    games_df, get_scan_count = track_evaluations(
        make_packed_df(spark, [make_team_game(day) for day in range(60)])
    )
    build_form(games_df, str(tmp_path))
    assert form_table(spark, str(tmp_path)).read().count() == 51
    assert get_scan_count() == 2


def test_change_detection_adds_one_scan_to_partition_stored_keys(spark, tiny_slices):
    games_df, get_scan_count = track_evaluations(
        make_packed_df(spark, [make_team_game(day) for day in range(60)])
    )
    stored_df = spark.createDataFrame(
        [("2020-009", "A", "2020-000")], ["game_id", "team", "stored_since"]
    )
    assert (
        sum(
            row.form is not None
            for row in compute_changed_form(games_df, stored_df).collect()
        )
        == 50
    )
    assert get_scan_count() == 3


def test_refresh_handles_null_keys_duplicates_and_empty_input(
    spark, tiny_slices, tmp_path
):
    # Synthetic games. Rows with a null team or a null season are grouped separately and get their own form.
    null_key_rows = [
        row
        for day in (1, 2)
        for row in (
            make_team_game(day, team=None),
            make_team_game(day, "C", season=None),
        )
    ]
    existing_rows = (
        [make_team_game(day) for day in range(30) if day != 20]
        + [make_team_game(7)] * 20
        + null_key_rows
    )
    late_rows = [
        make_team_game(20),
        make_team_game(20),
        make_team_game(7),
        make_team_game(1, "D", game_id=None),
    ]
    build_form(make_packed_df(spark, existing_rows), str(tmp_path), form_games=2)
    for new_rows in ([], late_rows):
        refresh_form(
            make_packed_df(spark, existing_rows + new_rows),
            make_packed_df(spark, new_rows),
            str(tmp_path),
            form_games=2,
        )
    change_by_day = {20: "inserted", 21: "updated"}
    expected = [
        (f"2020-{day:03}", "A", [day - 0.5], change_by_day.get(day, "unchanged"))
        for day in range(1, 30)
    ]
    expected += [
        ("2020-002", None, [1.5], "unchanged"),
        ("None-002", "C", [1.5], "unchanged"),
    ]
    assert_same_rows(
        form_table(spark, str(tmp_path))
        .read()
        .select("game_id", "team", "form", "change"),
        expected,
    )
