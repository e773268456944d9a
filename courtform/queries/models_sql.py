"""DuckDB SQL equivalent of the query in ``queries.models`` that needs no fitted model."""

from courtform.queries.features_sql import PAIRS

BASELINE_ACCURACY = f"""
WITH {PAIRS},
calls AS (
    SELECT season, target, unnest(['home_side', 'last_result', 'more_wins']) AS rule,
           unnest([home_next = 1, won, wins > wins_y OR (wins = wins_y AND home_next = 1)])::INT AS prediction
    FROM pairs WHERE season_idx >= 2
)
SELECT rule, season, count(*) AS n_predictions, count(*) FILTER (prediction = target) AS n_correct,
       100 * n_correct / n_predictions AS accuracy_pct
FROM calls GROUP BY rule, season
"""
