"""DuckDB SQL reference implementations of ``queries.features``, using plain windows over each team's full history."""

from courtform.layout import measure_names

MEASURES = f"[{', '.join(measure_names())}]::DOUBLE[]"

_GAMES = f"""
games AS (
    SELECT DISTINCT ON (game_id, team) game_id, team, team_opp, home, season, date, won, loaded_at,
           list_transform({MEASURES}, lambda v: CASE WHEN isfinite(v) THEN v END) AS measures
    FROM team_games
),
played AS (
    SELECT *,
           row_number() OVER (PARTITION BY team, season ORDER BY date, game_id) AS game_no,
           sum(won::INT) OVER (PARTITION BY team, season ORDER BY date, game_id ROWS 9 PRECEDING) AS wins,
           lead(game_id) OVER history AS label_game_id,
           coalesce(lead(won::INT) OVER history, 2) AS target
    FROM games WINDOW history AS (PARTITION BY team ORDER BY date, game_id)
)"""

_PROFILE = f"""{_GAMES},
cells AS (
    SELECT game_id, team, season, unnest(measures) AS delivered, unnest({measure_names()}) AS measure,
           (generate_subscripts(measures, 1) - 1)::INT AS pos
    FROM games
),
filled AS (
    SELECT *, CASE WHEN measure IN ('ft_pct', 'ft_pct_max', 'ft_pct_opp', 'ft_pct_max_opp')
                   THEN coalesce(delivered, 0) ELSE delivered END AS x
    FROM cells
),
profile AS (
    SELECT measure, pos, count(*) - count(delivered) AS n_null, min(x) AS min_value, max(x) AS max_value,
           count(x) = count(*) AS kept
    FROM filled GROUP BY measure, pos
)"""

_FORM = f"""{_GAMES},
frames AS (
    SELECT *, list(measures) OVER (PARTITION BY team, season ORDER BY date, game_id ROWS 9 PRECEDING) AS frame
    FROM played
),
forms AS (
    SELECT *, CASE WHEN game_no >= 10 THEN list_transform(
        list_reduce(frame, lambda totals, game: list_transform(list_zip(totals, game), lambda two: two[1] + two[2])),
        lambda total: total / 10) END AS form
    FROM frames
)"""

PAIRS = f"""{_GAMES},
surviving AS (
    SELECT *, lead(game_id) OVER history AS game_id_next, lead(date) OVER history AS date_next,
           lead(home) OVER history AS home_next, lead(team_opp) OVER history AS team_opp_next,
           lead(won::INT) OVER history AS won_next
    FROM played WHERE game_no >= 10 WINDOW history AS (PARTITION BY team ORDER BY date, game_id)
),
pairs AS (
    SELECT x.*, y.game_id AS game_id_y, y.wins AS wins_y, dense_rank() OVER (ORDER BY x.season) - 1 AS season_idx
    FROM surviving x JOIN surviving y
      ON x.game_id_next = y.game_id_next AND x.date_next = y.date_next
     AND x.team = y.team_opp_next AND y.team = x.team_opp_next
)"""

_POSITIONS = """
positions AS (
    SELECT *, row_number() OVER (ORDER BY date, game_id, home, team) - 1 AS row_index, count(*) OVER () AS n
    FROM (SELECT DISTINCT game_id, team, date, home FROM team_games)
)"""

COLUMN_PROFILE = f"WITH {_PROFILE} SELECT * FROM profile"

SCALED_FEATURES = f"""
WITH {_PROFILE}
SELECT game_id, team, season,
       list((x - min_value) / coalesce(nullif(max_value - min_value, 0), 1) ORDER BY pos) AS features
FROM filled JOIN profile USING (pos) WHERE kept GROUP BY game_id, team, season
"""

SCALE_ON_PAST_SEASONS = f"""
WITH {_PROFILE},
past AS (
    SELECT pos, min(x) AS low, max(x) AS high
    FROM filled JOIN profile USING (pos) WHERE kept AND season < (SELECT max(season) FROM games) GROUP BY pos
)
SELECT game_id, team, list((x - low) / coalesce(nullif(high - low, 0), 1) ORDER BY pos) AS features,
       (count(*) FILTER (x NOT BETWEEN low AND high))::INT AS n_outside
FROM filled JOIN past USING (pos) WHERE season = (SELECT max(season) FROM games) GROUP BY game_id, team
"""

NEXT_GAME_TARGET = f"WITH {_GAMES} SELECT game_id, team, season, date, won, label_game_id, target FROM played"

ROLLING_FORM = (
    f"WITH {_FORM} SELECT game_id, team, season, date, game_no, form FROM forms"
)

LATEST_TEAM_FORM = f"""
WITH {_FORM} SELECT team, game_id, season, date, won, game_no AS n_games, form FROM forms WHERE target = 2
"""

FORM_REFRESH_LATE_GAMES = f"""
WITH {_FORM},
arrivals AS (SELECT *, loaded_at >= TIMESTAMPTZ '2025-01-15 00:00:00+00' AS late FROM forms)
SELECT game_id, team, season, date, form,
       CASE WHEN late OR sum((NOT late)::INT) OVER (PARTITION BY team, season ORDER BY game_no) < 10 THEN 'inserted'
            WHEN bool_or(late) OVER (PARTITION BY team, season ORDER BY game_no ROWS 9 PRECEDING) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM arrivals QUALIFY game_no >= 10
"""

NEXT_GAME_COLUMNS = f"""
WITH {PAIRS} SELECT game_id, team, season, date, game_id_next, date_next, home_next, team_opp_next FROM surviving
"""

MATCHUP_KEYS = f"""
WITH {PAIRS}
SELECT game_id AS game_id_x, team AS team_x, game_id_y, team_opp_next AS team_y, game_id_next, date_next FROM pairs
"""

CHRONOLOGICAL_INDEX = (
    f"WITH {_POSITIONS} SELECT game_id, team, date, home, row_index FROM positions"
)

TIME_SERIES_FOLDS = f"""
WITH {_POSITIONS}
SELECT fold, game_id, team, date, CASE WHEN row_index < n - (4 - fold) * (n // 4) THEN 'train' ELSE 'test' END AS role
FROM positions JOIN (VALUES (1), (2), (3)) folds(fold) ON row_index < n - (3 - fold) * (n // 4)
WHERE n >= 4
"""

SEASON_SPLITS = f"""
WITH {PAIRS},
seasons AS (
    SELECT season, season_idx, count(*) AS n_test, count(*) FILTER (target = 1) AS n_test_wins FROM pairs GROUP BY ALL
)
SELECT season, season_idx::INT AS season_idx, season_idx >= 2 AS tested,
       (SELECT count(*) FROM pairs WHERE pairs.season < seasons.season) AS n_train,
       (SELECT count(*) FROM pairs WHERE pairs.season < seasons.season AND target = 1) AS n_train_wins,
       n_test, n_test_wins
FROM seasons
"""

ROW_ATTRITION = f"""
WITH {PAIRS},
short AS (SELECT season FROM games GROUP BY season, team HAVING count(*) < 10),
seasons AS (SELECT season, count(*) AS n_delivered FROM team_games GROUP BY season)
SELECT *,
       (SELECT count(*) FROM games WHERE season = seasons.season) AS n_distinct,
       (SELECT count(*) FROM surviving WHERE season = seasons.season) AS n_with_form,
       (SELECT count(date_next) FROM surviving WHERE season = seasons.season) AS n_with_next,
       (SELECT count(*) FROM pairs WHERE season = seasons.season) AS n_matched,
       (SELECT count(*) FROM short WHERE season = seasons.season) AS n_short_teams
FROM seasons
"""

LABEL_BOUNDARY_AUDIT = f"""
WITH {PAIRS}
SELECT game_id, team, season, label_game_id, game_id_next, target, won_next, target <> won_next AS label_differs
FROM pairs WHERE label_game_id <> game_id_next
"""
