"""DuckDB SQL equivalents of the final tables in ``queries.streams``, computed as a single batch."""

from courtform.queries.crawl_sql import CRAWL
from courtform.queries.features_sql import NEXT_GAME_TARGET, ROLLING_FORM

STREAM_FRONTIER = f"""
WITH {CRAWL},
discovered AS (
    SELECT CASE kind WHEN 'index' THEN 'standings' ELSE 'scores' END AS kind, link_name AS name,
           min(fetched_at) AS discovered_at
    FROM fetched_links GROUP BY 1, 2
)
SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM store WHERE kind = discovered.kind AND name = discovered.name) THEN 'stored'
    WHEN EXISTS (SELECT 1 FROM successes WHERE kind = discovered.kind AND name = discovered.name) THEN 'fetched'
    ELSE 'pending' END AS status
FROM discovered
"""

STREAM_FETCH_HEALTH = """
SELECT kind, to_timestamp(floor(epoch_us(fetched_at) / 3600e6) * 3600) AS hour_start, count(*) AS n_attempts,
       count(*) - count(html) AS n_timeouts, count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (html IS NULL AND attempt >= 3) AS n_given_up
FROM (SELECT DISTINCT ON (fetch_id) * FROM fetch_log) GROUP BY ALL
"""

STREAM_NEXT_GAME_LABELS = (
    f"SELECT game_id, team, label_game_id, target FROM ({NEXT_GAME_TARGET})"
)

STREAM_ROLLING_FORM = f"""
SELECT team, season, game_no AS n_games, game_id, date, form
FROM ({ROLLING_FORM}) QUALIFY game_no = max(game_no) OVER (PARTITION BY team, season)
"""
