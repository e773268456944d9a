"""DuckDB SQL reference implementations of ``queries.crawl``.

Pages are tokenized with a single regex, and nesting depth is computed as a running sum. The only HTML entity that is
decoded is '&amp;'.
"""

_TOKEN = (
    r"""(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"""
    r"""|</?[a-z](?:"[^"]*"|''[^'']*''|[^>])*>|[^<]+|<"""
)


def _attribute_sql(name: str) -> str:
    return rf"""trim(regexp_extract_all(token, '(?is)\s{name}\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1)[1], '"''')"""


def _hrefs_sql(html: str) -> str:
    tokens = f"regexp_extract_all({html}, '{_TOKEN}')"
    anchors = (
        rf"list_filter({tokens}, lambda token: regexp_matches(token, '(?i)^<a[\s/>]'))"
    )
    return f"list_transform({anchors}, lambda token: replace({_attribute_sql('href')}, '&amp;', '&'))"


CRAWL = rf"""
store AS (
    SELECT 'standings' AS kind, * FROM standings_pages UNION ALL SELECT 'scores', * FROM score_pages
),
attempts AS (SELECT DISTINCT ON (fetch_id) *, split_part(url, '/', -1) AS name FROM fetch_log),
tokens AS (
    SELECT fetch_id, kind, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_extract_all(html, '{_TOKEN}') AS pieces FROM attempts)
),
tags AS (
    SELECT *, lower(regexp_extract(token, '^</?([a-zA-Z][^\s/>]*)', 1)) AS tag, token LIKE '</%' AS is_end,
           (sum(length(token)) OVER (PARTITION BY fetch_id ORDER BY place))::BIGINT AS through
    FROM tokens QUALIFY tag NOT IN ('', 'script', 'style')
),
nested AS (
    SELECT *, sum(1 - 2 * is_end::INT) OVER (PARTITION BY fetch_id, tag ORDER BY place) + is_end::INT AS depth FROM tags
),
elements AS (
    SELECT fetch_id, kind, {_attribute_sql("id")} AS id, {_attribute_sql("class")} AS classes, through + 1 AS first_char,
           coalesce(lead(through - length(token)) OVER (PARTITION BY fetch_id, tag, depth ORDER BY place), 2147483647)
               AS last_char
    FROM nested QUALIFY NOT is_end
),
wanted AS (
    SELECT * FROM elements WHERE (kind = 'standings' AND id = 'all_schedule') OR (kind = 'scores' AND id = 'content')
    UNION ALL
    SELECT child.* FROM elements child JOIN elements parent USING (fetch_id, kind)
    WHERE kind = 'index' AND parent.id = 'content' AND regexp_matches(child.classes, '(^|\s)filter(\s|$)')
      AND child.first_char - 1 BETWEEN parent.first_char AND parent.last_char
),
fetches AS (
    SELECT attempts.*, html[first_char:last_char] AS fragment
    FROM attempts LEFT JOIN (SELECT DISTINCT ON (fetch_id) * FROM wanted ORDER BY fetch_id, first_char) USING (fetch_id)
),
successes AS (
    SELECT *,
           row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS last_of_url,
           row_number() OVER (PARTITION BY kind, name ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS last_of_name,
           row_number() OVER (PARTITION BY kind, name ORDER BY fetched_at, fetch_id) = 1 AS first_of_name
    FROM fetches WHERE fragment IS NOT NULL
),
fetched_links AS (
    SELECT *, 'https://scores.example' || href AS link_url, split_part(link_url, '/', -1) AS link_name
    FROM (SELECT *, unnest(hrefs) AS href, (generate_subscripts(hrefs, 1) - 1)::INT AS pos
          FROM (SELECT * EXCLUDE (html, fragment), {_hrefs_sql("fragment")} AS hrefs FROM successes))
    WHERE (kind = 'index' AND href <> '')
       OR (kind = 'standings' AND contains(href, 'boxscore') AND contains(href, '.html'))
),
anchors AS (
    SELECT name, (generate_subscripts(hrefs, 1) - 1)::INT AS pos, unnest(hrefs) AS href
    FROM (SELECT name, {_hrefs_sql("html")} AS hrefs FROM standings_pages)
),
stored_links AS (
    SELECT name AS source, pos, 'https://scores.example' || href AS url, split_part(url, '/', -1) AS game_name
    FROM anchors WHERE contains(href, 'boxscore') AND contains(href, '.html')
),
game_links AS (SELECT source, pos, url, game_name AS name FROM stored_links WHERE contains(source, '.html')),
seeds AS (
    SELECT *, 'https://scores.example/leagues/' || league || '_' || season || '_games.html' AS url
    FROM (SELECT league, unnest(range(2018, 2026))::INT AS season FROM leagues)
),
seed_links AS (
    SELECT url AS source, pos, link_url AS url, link_name AS name
    FROM fetched_links WHERE kind = 'index' AND last_of_url AND fetched_links.url IN (SELECT url FROM seeds)
)"""

COLLECT_PAGES = f"""
WITH {CRAWL}
SELECT kind, name, sha256(html) AS html_sha256, NULL::BIGINT AS fetch_id FROM store
UNION ALL
SELECT kind, name, sha256(fragment), fetch_id
FROM successes ANTI JOIN store USING (kind, name) WHERE first_of_name AND kind <> 'index'
"""

CRAWL_FRONTIER = f"""
WITH {CRAWL},
links AS (SELECT 'standings' AS kind, * FROM seed_links UNION ALL SELECT 'scores', * FROM game_links)
SELECT kind, name, first(url ORDER BY source, pos) AS url FROM links ANTI JOIN store USING (kind, name) GROUP BY ALL
"""

PAGE_FOLDER_SCAN = """
SELECT 'standings' AS kind, name, strlen(html) AS n_bytes, sha256(html) AS html_sha256
FROM standings_pages WHERE contains(name, '.html')
UNION ALL
SELECT 'scores', name, strlen(html), sha256(html) FROM score_pages WHERE ends_with(name, '.html')
"""

SEED_URLS = f"""
WITH {CRAWL}
SELECT league, season, url, count(fetch_id) AS n_attempts, count(html) > 0 AS loaded
FROM seeds LEFT JOIN (SELECT * FROM attempts WHERE kind = 'index') USING (url) GROUP BY ALL
"""

PAGE_FRAGMENTS = f"WITH {CRAWL} SELECT fetch_id, kind, fragment FROM fetches"

PAGE_LINKS = f"WITH {CRAWL} SELECT * FROM anchors"

SCHEDULE_LINKS = f"""
WITH {CRAWL}
SELECT url AS index_url, pos, link_url AS url, link_name AS name,
       link_name IN (SELECT name FROM standings_pages) AS stored
FROM fetched_links WHERE kind = 'index' AND last_of_url
"""

BOX_SCORE_LINKS = f"""
WITH {CRAWL}
SELECT *, name IN (SELECT name FROM score_pages) AS stored
FROM (SELECT url, name, count(*) AS n_links, count(DISTINCT source) AS n_pages FROM game_links GROUP BY ALL)
"""

FAILED_FETCHES = f"""
WITH {CRAWL}
SELECT kind, url, count(*) - count(html) AS n_timeouts, count(html) AS n_unusable,
       count(*) FILTER (html IS NULL AND attempt >= 3) AS n_given_up,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM fetches GROUP BY kind, url HAVING count(fragment) = 0
"""

CRAWL_COVERAGE = f"""
WITH {CRAWL},
schedules AS (
    SELECT name AS source, split_part(name, '_', 1) AS league, split_part(name, '_', 2)::INT AS season
    FROM standings_pages WHERE contains(name, '.html') AND regexp_matches(name, '^[^_]+_[0-9]{{4}}_')
),
linked AS (
    SELECT *, CASE WHEN name IN (SELECT name FROM score_pages) THEN 'stored'
                   WHEN name IN (SELECT name FROM successes WHERE kind = 'scores') THEN 'fetched'
                   ELSE 'pending' END AS status
    FROM schedules LEFT JOIN game_links USING (source)
)
SELECT league, season, count(DISTINCT source) AS n_schedules, count(DISTINCT name) AS n_linked,
       count(DISTINCT name) FILTER (status = 'stored') AS n_stored,
       count(DISTINCT name) FILTER (status = 'fetched') AS n_fetched,
       count(DISTINCT name) FILTER (status = 'pending') AS n_pending
FROM linked GROUP BY league, season
"""

STALE_SCHEDULES = f"""
WITH {CRAWL}
SELECT DISTINCT name AS schedule_name, link_name AS game_name, fetch_id,
       link_name IN (SELECT name FROM score_pages) AS stored
FROM fetched_links JOIN standings_pages USING (name)
WHERE kind = 'standings' AND last_of_name AND fetched_at > saved_at
  AND NOT EXISTS (SELECT 1 FROM stored_links WHERE source = name AND stored_links.game_name = link_name)
"""

PAGE_NAME_COLLISIONS = f"""
WITH {CRAWL},
names AS (
    SELECT name, count(DISTINCT url) AS n_urls, first(url ORDER BY source, pos) AS kept_url
    FROM game_links GROUP BY name
)
SELECT name, n_urls, kept_url, list(DISTINCT url ORDER BY url) AS lost_urls
FROM names JOIN game_links USING (name) WHERE url <> kept_url GROUP BY ALL
"""

CRAWL_REACHABILITY = f"""
WITH {CRAWL},
paths AS (
    SELECT 'standings' AS kind, name, source AS seed FROM seed_links
    UNION ALL
    SELECT 'scores', game_links.name, seed_links.source
    FROM seed_links JOIN game_links ON game_links.source = seed_links.name
)
SELECT kind, name, count(DISTINCT seed) AS n_seeds, min(seed) AS first_seed
FROM store LEFT JOIN paths USING (kind, name) GROUP BY ALL
"""
