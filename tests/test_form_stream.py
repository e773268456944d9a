"""Test merging micro-batches of game results into the current form table. All rows are synthetic."""

from contextlib import nullcontext
from types import SimpleNamespace

from courtform.runtime import cached
from courtform.streaming import games as streams
from courtform.streaming.runner import run_available_now, read_arrivals
from tests.compare import assert_same_rows
from tests.passes import make_team_game, make_packed_df, track_evaluations


def test_batch_is_scanned_once_each_for_counts_and_latest_games(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        streams,
        "writer_for",
        lambda *_: SimpleNamespace(foreachBatch=lambda batch_fn: batch_fn),
    )
    # Disable caching of the batch so that every scan is counted.
    monkeypatch.setattr(
        streams,
        "cached",
        lambda df: (nullcontext if "measures" in df.columns else cached)(df),
    )
    batch_df, get_scan_count = track_evaluations(
        make_packed_df(spark, [make_team_game(day) for day in range(1, 12)])
    )
    merge_batch = streams.track_form(batch_df, str(tmp_path))
    merge_batch(make_packed_df(spark, [make_team_game(0)]), 0)
    merge_batch(batch_df, 1)
    assert_same_rows(
        streams.current_form_table(spark, str(tmp_path))
        .read()
        .select("n_games", "form"),
        [(12, [6.5])],
    )
    assert get_scan_count() == 2


def test_stream_handles_null_keys_duplicates_and_empty_batches(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    partition_snapshots = []
    batches = [
        [
            make_team_game(1),
            make_team_game(3),
            make_team_game(3),
            make_team_game(1, "B"),
            make_team_game(1, team=None),
            make_team_game(2, season=None),
            make_team_game(1, season=2019),
        ],
        [],
        [
            make_team_game(3),
            make_team_game(2),
            make_team_game(2, "B", fg=None),
            make_team_game(1, "C", game_id=None),
            make_team_game(1, "C", game_id=None),
        ],
        [make_team_game(4, team=None), make_team_game(4, season=None)],
    ]
    for batch in batches:
        batch_df = make_packed_df(spark, batch)
        batch_df.write.mode("append").parquet(input_dir)
        run_available_now(
            streams.track_form(
                read_arrivals(spark, input_dir, batch_df.schema),
                output_dir,
                form_games=2,
            )
        )
        form_df = streams.current_form_table(spark, output_dir).read()
        partition_snapshots.append(
            {path for path in form_df.inputFiles() if "season=2019" in path}
        )
    expected = [
        ("A", 2019, 1, "2019-001", None),
        ("A", 2020, 3, "2020-003", [2.5]),
        ("B", 2020, 2, "2020-002", [None]),
        ("C", 2020, 1, None, None),
    ]
    assert_same_rows(
        form_df.select("team", "season", "n_games", "game_id", "form"), expected
    )
    assert partition_snapshots[0] and partition_snapshots[0] == partition_snapshots[-1]
