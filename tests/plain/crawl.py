import hashlib
import re
from functools import cache

from tests.plain import group_by, html

HOST = "https://scores.example"
WANTED = {
    "index": ("content", "filter"),
    "standings": ("all_schedule",),
    "scores": ("content",),
}


def name_of(url):
    return url.rsplit("/", 1)[-1]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def fetches(t):
    """Return the fetch log deduplicated by ``fetch_id`` and sorted by time, with each extracted HTML fragment."""
    rows = {
        row["fetch_id"]: dict(row, name=name_of(row["url"])) for row in t["fetch_log"]
    }.values()
    for row in rows:
        can_extract = row["html"] is not None and row["kind"] in WANTED
        row["fragment"] = (
            html.extract_inner_html(row["html"], *WANTED[row["kind"]])
            if can_extract
            else None
        )
    return sorted(rows, key=lambda row: (row["fetched_at"], row["fetch_id"]))


def get_successful_fetches(t, *kinds):
    return [
        row
        for row in fetches(t)
        if row["kind"] in kinds and row["fragment"] is not None
    ]


@cache
def store(t):
    pages_by_kind = {"standings": t["standings_pages"], "scores": t["score_pages"]}
    return {
        (kind, page["name"]): page["html"]
        for kind, pages in pages_by_kind.items()
        for page in pages
    }


def extract_game_urls(page):
    return [
        HOST + href
        for href in html.extract_hrefs(page)
        if href and "boxscore" in href and ".html" in href
    ]


@cache
def game_links(t):
    pages = sorted(
        (page["name"], page["html"])
        for page in t["standings_pages"]
        if ".html" in page["name"]
    )
    return [(name, url) for name, page in pages for url in extract_game_urls(page)]


def seed_links(t):
    seeds = {row[2] for row in seed_urls(t)}
    return [
        (index_url, url)
        for index_url, _, url, _, _ in sorted(schedule_links(t))
        if index_url in seeds
    ]


def collect_pages(t):
    pages = {key: (sha256_hex(page), None) for key, page in store(t).items()}
    for row in get_successful_fetches(t, "standings", "scores"):
        pages.setdefault(
            (row["kind"], row["name"]), (sha256_hex(row["fragment"]), row["fetch_id"])
        )
    return [(*key, *page) for key, page in pages.items()]


def crawl_frontier(t):
    first_url_by_page = {}
    for kind, links in (("standings", seed_links(t)), ("scores", game_links(t))):
        for _, url in links:
            first_url_by_page.setdefault((kind, name_of(url)), url)
    return [
        (*key, url) for key, url in first_url_by_page.items() if key not in store(t)
    ]


@cache
def recorded(t):
    return {(row["url"], row["attempt"]): row["html"] for row in t["site_pages"]}


def simulate_request(t, kind, url):
    """Replay a request with retries and return ``(attempt, status, fragment)`` for each attempt."""
    attempts = []
    for attempt in (1, 2, 3):
        page = recorded(t).get((url, attempt))
        fragment = (
            None if page is None else html.extract_inner_html(page, *WANTED[kind])
        )
        attempts.append(
            (
                attempt,
                (
                    "timeout"
                    if page is None
                    else "no_fragment" if fragment is None else "ok"
                ),
                fragment,
            )
        )
        if fragment is not None:
            break
    return attempts


def fetch_frontier_pages(t):
    return [
        (
            kind,
            name,
            url,
            attempt,
            3 * attempt,
            status,
            None if fragment is None else sha256_hex(fragment),
        )
        for kind, name, url in crawl_frontier(t)
        for attempt, status, fragment in simulate_request(t, kind, url)
    ]


def crawl_site(t):
    stored_pages, crawled = dict(store(t)), {}

    def visit(kind, url):
        key = kind, name_of(url)
        if key not in stored_pages:
            fragment, crawled[key] = simulate_request(t, kind, url)[-1][-1], (
                None,
                None,
            )
            if fragment is not None:
                stored_pages[key], crawled[key] = fragment, (url, sha256_hex(fragment))

    for seed in sorted(row[2] for row in seed_urls(t)):
        for href in filter(
            None, html.extract_hrefs(simulate_request(t, "index", seed)[-1][-1] or "")
        ):
            visit("standings", HOST + href)
    for (kind, name), page in sorted(stored_pages.items()):
        for url in (
            extract_game_urls(page) if kind == "standings" and ".html" in name else []
        ):
            visit("scores", url)
    return [(*key, *outcome) for key, outcome in crawled.items()]


def page_folder_scan(t):
    return [
        (kind, name, len(page.encode()), sha256_hex(page))
        for (kind, name), page in store(t).items()
        if (".html" in name if kind == "standings" else name.endswith(".html"))
    ]


def seed_urls(t):
    attempts_by_url = group_by(
        (row for row in fetches(t) if row["kind"] == "index"), lambda row: row["url"]
    )
    rows = []
    for league in (row["league"] for row in t["leagues"]):
        for season in range(2018, 2026):
            url = f"{HOST}/leagues/{league}_{season}_games.html"
            attempts = attempts_by_url.get(url, [])
            rows.append(
                (
                    league,
                    season,
                    url,
                    len(attempts),
                    any(row["html"] is not None for row in attempts),
                )
            )
    return rows


def page_fragments(t):
    return [(row["fetch_id"], row["kind"], row["fragment"]) for row in fetches(t)]


def page_titles(t):
    return [
        (row["fetch_id"], row["url"], html.title(row["html"]))
        for row in fetches(t)
        if row["html"] is not None
    ]


def page_links(t):
    return [
        (page["name"], pos, href)
        for page in t["standings_pages"]
        for pos, href in enumerate(html.extract_hrefs(page["html"]))
    ]


def schedule_links(t):
    latest_fragments = {
        row["url"]: row["fragment"] for row in get_successful_fetches(t, "index")
    }
    return [
        (
            index_url,
            pos,
            HOST + href,
            name_of(HOST + href),
            ("standings", name_of(HOST + href)) in store(t),
        )
        for index_url, fragment in latest_fragments.items()
        for pos, href in enumerate(html.extract_hrefs(fragment))
        if href
    ]


def box_score_links(t):
    return [
        (
            url,
            name_of(url),
            len(links),
            len(set(links)),
            ("scores", name_of(url)) in store(t),
        )
        for url, links in group_by(game_links(t), lambda link: link[1]).items()
    ]


def failed_fetches(t):
    rows = []
    for key, attempts in group_by(
        fetches(t), lambda row: (row["kind"], row["url"])
    ).items():
        if all(row["fragment"] is None for row in attempts):
            timeouts = [row for row in attempts if row["html"] is None]
            exhausted_count = sum(row["attempt"] >= 3 for row in timeouts)
            time_range = attempts[0]["fetched_at"], attempts[-1]["fetched_at"]
            rows.append(
                (
                    *key,
                    len(timeouts),
                    len(attempts) - len(timeouts),
                    exhausted_count,
                    *time_range,
                )
            )
    return rows


def crawl_coverage(t):
    def parse_league_season(page):
        parts = page["name"].split("_")
        is_valid = (
            ".html" in page["name"]
            and len(parts) > 2
            and parts[0]
            and re.fullmatch("[0-9]{4}", parts[1])
        )
        return (parts[0], int(parts[1])) if is_valid else None

    stored = {page["name"] for page in t["score_pages"]}
    fetched = {row["name"] for row in get_successful_fetches(t, "scores")} - stored
    rows = []
    for key, pages in group_by(t["standings_pages"], parse_league_season).items():
        names = {
            name_of(url) for page in pages for url in extract_game_urls(page["html"])
        }
        if key:
            rows.append(
                (
                    *key,
                    len(pages),
                    *map(
                        len,
                        (
                            names,
                            names & stored,
                            names & fetched,
                            names - stored - fetched,
                        ),
                    ),
                )
            )
    return rows


def stale_schedules(t):
    versions = group_by(get_successful_fetches(t, "standings"), lambda row: row["name"])
    rows = []
    for page in t["standings_pages"]:
        for fetch in [
            row
            for row in versions.get(page["name"], [])
            if row["fetched_at"] > page["saved_at"]
        ][-1:]:
            missing_names = set(
                map(name_of, extract_game_urls(fetch["fragment"]))
            ) - set(map(name_of, extract_game_urls(page["html"])))
            rows += [
                (page["name"], name, fetch["fetch_id"], ("scores", name) in store(t))
                for name in missing_names
            ]
    return rows


def page_name_collisions(t):
    urls_by_name = group_by((url for _, url in game_links(t)), name_of)
    return [
        (name, len(set(urls)), urls[0], sorted(set(urls) - {urls[0]}))
        for name, urls in urls_by_name.items()
        if len(set(urls)) > 1
    ]


def crawl_reachability(t):
    seeds_by_page = {key: set() for key in store(t)}
    for seed, url in seed_links(t):
        seeds_by_page.get(("standings", name_of(url)), set()).add(seed)
    for schedule, url in game_links(t):
        seeds_by_page.get(("scores", name_of(url)), set()).update(
            seeds_by_page["standings", schedule]
        )
    return [
        (*key, len(seeds), min(seeds, default=None))
        for key, seeds in seeds_by_page.items()
    ]


def exact_distinct_links(t):
    def parse_season(link):
        parts = link[0].split("_")
        return (
            parts[1]
            if len(parts) > 2 and re.fullmatch("[0-9]{4}", parts[1])
            else "unknown"
        )

    links_by_scope = group_by(game_links(t), parse_season) | group_by(
        game_links(t), lambda link: "all"
    )
    return [
        (scope, len(links), len({name_of(url) for _, url in links}))
        for scope, links in links_by_scope.items()
    ]


def stream_frontier(t):
    discovered = {}
    for row in get_successful_fetches(t, "index", "standings"):
        if row["kind"] == "index":
            keys = [
                ("standings", name_of(HOST + href))
                for href in html.extract_hrefs(row["fragment"])
                if href
            ]
        else:
            keys = [
                ("scores", name_of(url)) for url in extract_game_urls(row["fragment"])
            ]
        for key in keys:
            discovered.setdefault(key, row["fetched_at"])
    fetched = {
        (row["kind"], row["name"])
        for row in get_successful_fetches(t, "standings", "scores")
    }
    return [
        (
            *key,
            discovered_at,
            "stored" if key in store(t) else "fetched" if key in fetched else "pending",
        )
        for key, discovered_at in discovered.items()
    ]


def stream_fetch_health(t):
    hourly_fetches = group_by(
        fetches(t),
        lambda row: (
            row["kind"],
            row["fetched_at"].replace(minute=0, second=0, microsecond=0),
        ),
    )
    return [
        (
            *key,
            len(rows),
            sum(row["html"] is None for row in rows),
            sum(row["attempt"] > 1 for row in rows),
            sum(row["html"] is None and row["attempt"] >= 3 for row in rows),
        )
        for key, rows in hourly_fetches.items()
    ]
