"""DuckDB SQL equivalents of the queries in ``queries.games`` that do not parse HTML tables."""

from courtform.layout import measure_names, side_measure_names
from courtform.queries.features_sql import MEASURES

_CHECKED_LINES = rf"""
split_lines AS (
    SELECT body.*, head.line AS header, string_split(body.line, ',') AS fields,
           string_split(replace(head.line, '%', '_pct'), ',') AS names
    FROM game_csv_lines body LEFT JOIN game_csv_lines head ON head.file_name = body.file_name AND head.line_no = 0
    WHERE body.line_no > 0 AND body.line <> ''
),
picked AS (
    SELECT *,
           list_transform(['team', 'team_opp', 'season', 'date', 'won', 'home', 'home_opp'],
                          lambda name: coalesce(fields[list_position(names, name)], '')) AS required,
           list_transform({measure_names()},
                          lambda name: coalesce(fields[list_position(names, name)], '')) AS figures
    FROM split_lines
),
checked AS (
    SELECT *, CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN line = header THEN 'repeated_header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN list_contains(required, '') THEN 'missing_key'
        WHEN NOT regexp_full_match(required[4], '\d\d\d\d-\d\d-\d\d') OR required[4] < '0001'
          OR try_cast(required[4] AS DATE) IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(fields[1], '\d{{1,9}}') OR NOT regexp_full_match(required[3], '\d{{1,9}}')
          OR required[5] NOT IN ('True', 'False')
          OR NOT list_bool_and(list_transform(
              figures, lambda text: regexp_full_match(text, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')))
          THEN 'bad_value'
        END AS reason
    FROM picked
)"""

GAMES_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY game_id, home, team) - 1 AS row_index, game_id, team, team_opp, season, date, won,
       list_transform({MEASURES}, lambda v: CASE WHEN NOT isnan(v) THEN v END) AS measures
FROM (SELECT DISTINCT ON (game_id, team) * FROM team_games)
"""

GAMES_CSV_IMPORT = f"""
WITH {_CHECKED_LINES}
SELECT file_name, line_no, fields[1]::BIGINT AS row_index, required[1] AS team, required[2] AS team_opp,
       required[3]::INT AS season, required[4]::DATE AS date, required[5] = 'True' AS won,
       list_transform(figures, lambda text: nullif(text, '')::DOUBLE) AS measures
FROM checked WHERE reason IS NULL
"""

GAMES_CSV_REJECTS = f"""
WITH {_CHECKED_LINES}
SELECT file_name, line_no, reason, len(fields)::INT AS n_fields FROM checked WHERE reason IS NOT NULL
"""

_MISMATCH = " OR ".join(
    f"own.{name}_opp IS DISTINCT FROM twin.{name}" for name in side_measure_names()
)

MIRROR_AUDIT = f"""
WITH games AS (
    SELECT DISTINCT ON (game_id, team) *, count(*) OVER (PARTITION BY game_id, team) AS copies,
           count(DISTINCT game_id) OVER (PARTITION BY team, date) AS games_that_day
    FROM team_games
),
checks AS (
    SELECT own.game_id, own.team,
           unnest(['repeated', 'no_twin', 'mirror_mismatch', 'wrong_won', 'same_day']) AS problem,
           unnest([own.copies > 1, twin.team IS NULL, twin.team IS NOT NULL AND ({_MISMATCH}),
                   own.won <> coalesce(own.total > own.total_opp, false), own.games_that_day > 1]) AS applies
    FROM games own LEFT JOIN games twin ON twin.game_id = own.game_id AND twin.team = own.team_opp
)
SELECT game_id, team, problem FROM checks WHERE applies
"""
