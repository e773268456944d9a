"""Tests for tables, page files, CSV import/export and the fetcher. All pages and corrupted files are synthetic."""

import csv
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_join, collect_list, sort_array

from courtform.operators.team_games import pack_measures
from courtform.runtime import session_setting, create_small_df
from courtform.sources import legacy_csv, tables
from courtform.sources.games_csv import read_games_csv, write_games_csv
from courtform.sources.page_files import read_page_files, write_page_files
from courtform.sources.tables import BUCKETS_SETTING, Table, publish
from courtform.sources.web import Fetcher, http_get
from tests import samples
from tests.compare import assert_same_rows, to_row_tuples


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def make_key_value_table(spark, path):
    return Table(
        spark,
        str(path),
        make_key_value_df(spark).schema,
        ["key"],
        {"initial": "left(key, 1)"},
        bucket_by="key",
    )


def test_results_and_tables_use_zstd_compression(spark, tmp_path):
    publish(make_key_value_df(spark, ("a", 1)), str(tmp_path / "result"))
    make_key_value_table(spark, tmp_path / "table").append(
        make_key_value_df(spark, ("a", 1))
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == ["ZSTD", "ZSTD"]


def test_table_applies_writes_in_order_and_is_readable_as_plain_parquet(
    spark, tmp_path
):
    assert make_key_value_table(spark, tmp_path).read().isEmpty()
    with session_setting(spark, BUCKETS_SETTING, "3"):
        make_key_value_table(spark, tmp_path).append(
            make_key_value_df(spark, ("gone", 0))
        )
    table = make_key_value_table(spark, tmp_path)
    table.replace(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3)))
    table.upsert(make_key_value_df(spark, ("a", 4), ("c", 5)))
    table.upsert(make_key_value_df(spark, ("c", 6)))
    table.append(make_key_value_df(spark, ("c", 7)).drop("value"))
    table.upsert(make_key_value_df(spark))
    table.compact()
    expected = [("a", 4), ("b", 3), ("c", 6), ("c", None)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        spark.read.parquet(table.path).drop("initial", "bucket_of_3"), expected
    )
    assert len(table.read().inputFiles()) == 3


def test_upsert_rewrites_only_affected_partitions_without_increasing_file_count(
    spark, tmp_path
):
    table = make_key_value_table(spark, tmp_path)
    table.append(make_key_value_df(spark, ("a", 0), ("b", 0), ("c", 0)))
    files_before = set(table.read().inputFiles())
    for value in range(4):
        table.upsert(make_key_value_df(spark, (f"a{value}", value)))
    files_after = set(table.read().inputFiles())
    assert (len(files_after), len(files_before & files_after)) == (3, 2)


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = make_key_value_table(spark, tmp_path)
    table.append(make_key_value_df(spark, ("a1", 1), ("a2", 2), ("b", 3)))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "touch", lambda *_: None)
        table.upsert(make_key_value_df(spark, ("a1", 4)))
    for partition_file in tmp_path.glob("bucket*/initial=a/*.parquet"):
        partition_file.unlink()
    table.upsert(make_key_value_df(spark, ("b", 5)))
    assert_same_rows(table.read(), [("a1", 4), ("a2", 2), ("b", 5)])


def test_publish_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    for value in (1, 2):
        publish(make_key_value_df(spark, ("a", value)), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", 2)])
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish(make_key_value_df(spark), str(tmp_path))


def test_page_files_round_trip(spark, tmp_path):
    expected = [
        ("scores", name, "é\r\n x\r")
        for name in ("_a.html", ".html", "a b:*[1]{2},%41?&.html")
    ]
    expected += [("standings", "a.html.gz", "text"), ("standings", "empty.html", "")]
    ignored_on_read = [
        ("scores", "a.html.bak", "x"),
        ("scores", "A.HTML", "x"),
        ("standings", "a.txt", "x"),
    ]
    schema = "kind string, name string, html string"
    invalid_df = create_small_df(
        spark, [("scores", "../outside.html", "x"), ("scores", "", "x")], schema
    )
    with pytest.raises(ValueError, match="2 pages .* '../outside.html'"):
        write_page_files(invalid_df, str(tmp_path))
    pages_df = create_small_df(spark, expected + ignored_on_read, schema)
    assert write_page_files(pages_df, str(tmp_path)) == len(expected + ignored_on_read)
    (tmp_path / "scores" / "folder.html").mkdir()
    (tmp_path / "scores" / "folder.html" / "deeper.html").write_text("x")
    assert_same_rows(
        read_page_files(spark, f"file:{tmp_path}").drop("saved_at"), expected
    )


def test_csv_export_preserves_special_characters_and_overwrites_on_rerun(
    spark, frame, tmp_path
):
    teams = [
        "",
        " a ",
        'say "x", y',
        "two\nlines",
        "cr\r\nlf",
        "cr\ralone",
        "\\",
        "#1",
        "null",
        '"',
        "Ž",
    ]
    rng = random.Random(0)
    game_date = date(2020, 2, 29)
    rows = [
        samples.make_game_rows(f"g{team}", game_date, 2020, "A", "B", rng)[0]
        | {"team": team, "fg": 0.1 + 0.2}
        for team in teams
    ]
    wide_df = frame("team_games", rows).drop("loaded_at")
    write_games_csv(wide_df.replace("B", "earlier export"), str(tmp_path))
    write_games_csv(wide_df, str(tmp_path))
    assert_same_rows(
        read_games_csv(spark, str(tmp_path)).drop("row_index"),
        to_row_tuples(wide_df.replace(float("nan"), None)),
        0,
    )
    csv_text = "".join(file.read_text() for file in tmp_path.rglob("*.csv"))
    assert "earlier export" not in csv_text
    assert (
        csv_text.startswith(",game_id,mp,") and ",2020,2020-02-29,False\n" in csv_text
    )


def test_reads_external_csv_from_file_or_directory(spark, frame, tmp_path):
    rows = samples.make_game_rows(
        "g", date(2020, 2, 29), 2020, "A", "B", random.Random(0)
    )

    def write_csv(filename, columns, *games):
        with (tmp_path / filename).open("w", newline="", encoding="utf-8-sig") as file:
            lines = [
                [float(row[name]) if name == "total" else row[name] for name in columns]
                for row in games
            ]
            csv.writer(file).writerows(
                [
                    columns,
                    *(
                        [cell if cell == cell else "" for cell in line]
                        for line in lines
                    ),
                ]
            )

    columns = sorted(rows[0])
    write_csv("first.txt", columns, rows[0])
    write_csv("second games.csv", columns, rows[1])
    expected = to_row_tuples(
        frame("team_games", rows).drop("loaded_at").replace(float("nan"), None)
    )
    assert_same_rows(read_games_csv(spark, str(tmp_path)), expected, 0)
    assert_same_rows(
        read_games_csv(spark, str(tmp_path / "first.txt")), expected[:1], 0
    )

    write_csv("reordered.csv", [columns[1], columns[0], *columns[2:]], rows[0])
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_games_csv(spark, str(tmp_path)).collect()
    write_csv("short.csv", [name for name in columns if name != "won"], rows[0])
    with pytest.raises(ValueError, match="required columns: won"):
        read_games_csv(spark, str(tmp_path / "short.csv"))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {number}" if number % 7 else "" for number in range(300)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        actual = to_row_tuples(legacy_csv.read_lines(spark, str(tmp_path)))
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name, lines in files.items()
        for line in enumerate(lines)
    ]
    assert_same_rows(actual, expected)


def test_header_join_gives_same_result_without_broadcast(frame, monkeypatch):
    monkeypatch.setattr(legacy_csv, "LINES_PER_STRETCH", 4)
    lines_df = frame("game_csv_lines", samples.make_edge_case_csv_lines())
    assert_same_rows(
        legacy_csv.validate_lines(lines_df, max_broadcast_files=0),
        to_row_tuples(legacy_csv.validate_lines(lines_df)),
    )


def import_team_games(frame, **files):
    """Import team-games from synthetic CSV files.

    Each keyword maps a file name to the away teams that play home team H, all on the same date.
    """
    lines = []
    for name, away_teams in files.items():
        team_fields = [
            fields
            for away_team in away_teams
            for fields in (f"{away_team},H,0,1", f"H,{away_team},1,0")
        ]
        rows = [
            f"{index},{fields},2020,2020-01-02,{name == 'b'}"
            for index, fields in enumerate(team_fields)
        ]
        lines += [
            (name, *line)
            for line in enumerate(
                [",team,team_opp,home,home_opp,season,date,won", *rows]
            )
        ]
    return legacy_csv.to_team_games(
        legacy_csv.select_valid_rows(
            legacy_csv.validate_lines(frame("game_csv_lines", lines))
        )
    )


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ({"a": "AA"}, [("A,H", False), ("A,H", False)]),
        ({"a": "A", "b": "B"}, [("A,H", False), ("B,H", True)]),
        ({"a": "A", "b": "A"}, [("A,H", True)]),
        ({"a": "ABA", "b": "BA"}, [("A,H", True), ("A,H", False), ("B,H", True)]),
    ],
)
def test_import_preserves_distinct_games_and_deduplicates_by_last_file(
    frame, files, expected
):
    games_df = import_team_games(frame, **files)
    assert (
        games_df.dtypes
        == pack_measures(frame("team_games", []).drop("loaded_at")).dtypes
    )
    teams = array_join(sort_array(collect_list("team")), ",")
    assert_same_rows(
        games_df.groupBy("game_id", "won")
        .agg(teams.alias("teams"))
        .select("teams", "won"),
        expected,
    )


def test_fetcher_makes_up_to_three_attempts_with_linear_backoff(spark, tmp_path):
    page = "<p id=content>"

    def fake_download(request):
        return (
            page
            if request["attempt"] == int(request["url"])
            else "Busy" if request["url"] == "2" else None
        )

    def record_pause(seconds):
        with (tmp_path / "pauses").open("a") as pause_log:
            pause_log.write(str(seconds))

    requests_df = create_small_df(
        spark,
        [("scores", success_attempt) for success_attempt in "124"],
        "kind string, url string",
    )
    fetch_log = (
        Fetcher(download=fake_download, pause=record_pause)
        .attempts(requests_df)
        .collect()
    )
    assert_same_rows(
        [(row.url, row.attempt, row.html) for row in fetch_log],
        [
            ("1", 1, page),
            ("2", 1, "Busy"),
            ("2", 2, page),
            ("4", 1, None),
            ("4", 2, None),
            ("4", 3, None),
        ],
    )
    assert len({row.fetch_id for row in fetch_log}) == 6
    assert sorted((tmp_path / "pauses").read_text().split("3")[1:]) == ["", "6", "69"]


def test_unreachable_url_is_treated_as_timeout(tmp_path):
    assert http_get({"url": (tmp_path / "absent.html").as_uri()}) is None
    assert http_get({"url": "no scheme"}) is None
