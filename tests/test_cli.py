"""End-to-end CLI tests, from crawling a synthetic site in a local directory to generating forecasts."""

import random
from itertools import count

import pytest

from courtform.cli import main
from courtform.functions.vectors import get_element_names
from courtform.plans import crawl
from courtform.sources import web
from tests import samples


@pytest.fixture
def site(tmp_path):
    """Build a local site with three 14-game seasons. Each schedule also has a broken link and an off-site link."""
    rng, root = random.Random(0), tmp_path / "site"

    def write_page(kind, path, fragment):
        (root / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (root / path[1:]).write_text(samples.fetch(0, kind, path, fragment)[-1])

    for season in (2021, 2022, 2023):
        schedule_path = f"/leagues/L1_{season}_games-january.html"
        game_paths = [f"/boxscores/{season}01{day:02}0.html" for day in range(1, 15)]
        write_page(
            "index",
            f"/leagues/L1_{season}_games.html",
            samples.make_links_html(schedule_path),
        )
        write_page(
            "standings",
            schedule_path,
            samples.make_links_html(
                "/boxscores/latest.html", "@away/boxscore.html", *game_paths
            ),
        )
        for path in game_paths:
            write_page(
                "scores",
                path,
                samples.make_box_score_html(
                    *rng.sample("CD", 2), season, rng.sample(range(200), 2), seed=path
                ),
            )
    return root.as_uri()


def test_end_to_end_from_crawl_to_forecast(
    spark, awkward_dataset, site, tmp_path, capsys
):
    output_dir = str(tmp_path / "out")

    def run_cli(command):
        main([*command.split(), "--out", output_dir])

    def read_table(name):
        return spark.read.parquet(f"{output_dir}/{name}")

    run_cli(
        f"crawl --leagues {awkward_dataset}/leagues.parquet --host {site} --waits 0 0 0 --connections 2"
    )
    assert dict(read_table("pages").groupBy("kind").count().collect()) == {
        "standings": 3,
        "scores": 42,
    }
    run_cli(
        f"discover --leagues {awkward_dataset}/leagues.parquet --fetch-log {output_dir}/fetch_log --host {site}"
    )
    assert {row.name for row in read_table("frontier").collect()} == {
        "latest.html",
        "boxscore.html",
    }
    assert read_table("fetch_log").filter("url LIKE '%@away%'").isEmpty()
    run_cli("parse")
    run_cli("export-csv")
    run_cli(f"matchups --games-csv {output_dir}/games_csv")
    assert read_table("matchups").count() == 28
    assert get_element_names(read_table("matchups"), "candidates") == [
        name for _, name in sorted(read_table("candidate_names").collect())
    ]
    run_cli(f"evaluate --games-csv {output_dir}/games_csv --features 3 --alpha 2")
    assert (
        read_table("selected_features").count(),
        read_table("predictions").count(),
    ) == (3, 8)
    assert "accuracy_pct" in capsys.readouterr().out
    run_cli("form")
    run_cli("form")
    run_cli("fixtures")
    run_cli("forecast")
    assert read_table("latest_form").count() == read_table("forecasts").count() == 2


def test_interrupted_crawl_resumes_without_refetching_pages(
    spark, awkward_dataset, site, tmp_path, monkeypatch
):
    command = f"crawl --leagues {awkward_dataset}/leagues.parquet --host {site} --waits 0 --out {tmp_path}/out".split()
    original_fetch = crawl.fetch
    call_counter = count(1)

    def fetch_with_interrupt(*args):
        if next(call_counter) == 4:
            raise KeyboardInterrupt
        return original_fetch(*args)

    def count_downloaded_box_scores():
        return (
            spark.read.parquet(f"{tmp_path}/out/fetch_log")
            .filter("kind = 'scores' AND html IS NOT NULL")
            .count()
        )

    monkeypatch.setattr(web, "PAGES_PER_INSTALMENT", 25)
    monkeypatch.setattr(crawl, "fetch", fetch_with_interrupt)
    with pytest.raises(KeyboardInterrupt):
        main(command)
    assert 0 < count_downloaded_box_scores() < 42
    main(command)
    assert count_downloaded_box_scores() == 42


def test_imports_legacy_csv_with_custom_stats(spark, tmp_path):
    header = (
        ",3p%,+/-,3p%_max,+/-_max,team,total,home,team_opp,home_opp,season,date,won"
    )
    (tmp_path / "old.csv").write_text(
        f"{header}\n0,0.5,-3,1,,A,90,0,B,1,2020,2020-01-02,False"
    )
    (tmp_path / "other.csv").write_text(header.replace("3p", "2p"))
    output_args = ["--out", str(tmp_path / "out")]
    main(
        [
            "import-csv",
            "--files",
            str(tmp_path / "old.csv"),
            "--own-stats",
            *output_args,
        ]
    )
    main(["import-csv", "--files", str(tmp_path / "old.csv"), *output_args])
    with pytest.raises(ValueError, match="other stats"):
        main(
            [
                "import-csv",
                "--files",
                str(tmp_path / "other.csv"),
                "--own-stats",
                *output_args,
            ]
        )
    main(["compact", "games", *output_args])
    main(["export-csv", *output_args])
    header, row = next(tmp_path.glob("out/games_csv/*.csv")).read_text().splitlines()
    assert header.startswith(",game_id,3p_pct,+/-,3p_pct_max,+/-_max,team,total,")
    assert row.startswith("0,202001020B,0.5,-3.0,1.0,,A,90,0,")


def test_parses_local_pages_with_custom_stats(spark, tmp_path):
    (tmp_path / "scores").mkdir()
    (tmp_path / "scores" / "202001020BBB.html").write_text(
        samples.make_box_score_html(basic=["MP", "3P"], advanced=["MP", "BPM"])
    )
    output_args = ["--out", str(tmp_path / "out")]
    main(["load-pages", "--files", str(tmp_path), *output_args])
    main(["parse", "--own-stats", *output_args])
    games_df = spark.read.parquet(str(tmp_path / "out" / "games"))
    assert games_df.count() == 2
    assert get_element_names(games_df, "measures")[:7] == [
        "mp",
        "3p",
        "mp_max",
        "3p_max",
        "total",
        "home",
        "mp_opp",
    ]


def test_stream_processes_all_available_input(spark, frame, tmp_path):
    frame("team_games", samples.make_edge_case_team_games()).write.parquet(
        str(tmp_path / "inbox")
    )
    output_args = ["--out", str(tmp_path / "out")]
    main(["train", "--games", str(tmp_path / "inbox"), *output_args])
    main(
        [
            "stream",
            "predictions",
            "--inbox",
            str(tmp_path / "inbox"),
            "--season",
            "2025",
            *output_args,
        ]
    )
    latest_season_keys = {
        (row["game_id"], row["team"])
        for row in samples.make_edge_case_team_games()
        if row["season"] == 2025
    }
    assert spark.read.parquet(
        str(tmp_path / "out" / "live_predictions")
    ).count() == len(latest_season_keys)
