import math
from datetime import UTC, datetime
from functools import cache
from itertools import combinations, pairwise

import numpy as np

from tests.plain import group_by
from tests.plain.pages import MEASURES

FILLED = ("ft_pct", "ft_pct_max", "ft_pct_opp", "ft_pct_max_opp")
NEXT_GAME = ("game_id_next", "date_next", "home_next", "team_opp_next")


def pick(row, *names):
    return tuple(row[name] for name in names)


def sort_chronologically(rows):
    return sorted(rows, key=lambda row: pick(row, "date", "game_id", "home", "team"))


@cache
def team_games(t):
    """Return deduplicated rows in time order, with cleaned ``values``, imputed ``filled`` values and labels."""
    rows = sort_chronologically(
        {pick(row, "game_id", "team"): dict(row) for row in t["team_games"]}.values()
    )
    for row in rows:
        row["values"] = [
            row[name] if row[name] is not None and math.isfinite(row[name]) else None
            for name in MEASURES
        ]
        row["filled"] = [
            0 if value is None and name in FILLED else value
            for name, value in zip(MEASURES, row["values"])
        ]
    for history in group_by(rows, lambda row: row["team"]).values():
        for row, next_row in pairwise([*history, None]):
            row.update(
                label_game_id=next_row and next_row["game_id"],
                target=int(next_row["won"]) if next_row else 2,
            )
    return rows


@cache
def feature_matrix(t):
    """Return the feature names and their imputed, unscaled values in time order."""
    values = np.array([row["filled"] for row in team_games(t)], dtype=float).reshape(
        -1, len(MEASURES)
    )
    complete_mask = ~np.isnan(values).any(axis=0)
    return [
        name for name, is_complete in zip(MEASURES, complete_mask) if is_complete
    ], values[:, complete_mask]


def scale_rows(t, before=None):
    """Return row copies with min-max scaled ``features``, fitted on seasons prior to ``before`` (default: all)."""
    rows, (_, values) = team_games(t), feature_matrix(t)
    fit_values = values[[before is None or row["season"] < before for row in rows]]
    if not len(fit_values):
        return []
    low = fit_values.min(axis=0)
    high = fit_values.max(axis=0)
    scaled = (values - low) / np.where(high == low, 1, high - low)
    out_of_range_counts = ((values < low) | (values > high)).sum(axis=1)
    return [
        dict(row, features=features, n_outside=n)
        for row, features, n in zip(rows, scaled, out_of_range_counts)
    ]


def group_by_team_season(rows):
    return group_by(rows, lambda row: pick(row, "team", "season")).values()


def build_form_windows(rows, length=10):
    """Return each row with its game number in the season and its rolling window of up to ``length`` games."""
    return [
        (row, index + 1, season_games[max(index + 1 - length, 0) : index + 1])
        for season_games in group_by_team_season(rows)
        for index, row in enumerate(season_games)
    ]


def compute_window_means(window):
    columns = zip(*(row["values"] for row in window))
    return (
        [None if None in column else sum(column) / 10 for column in columns]
        if len(window) == 10
        else None
    )


def build_warmed_up_rows(t, length=10, before=None):
    rows = []
    for row, game_no, window in build_form_windows(scale_rows(t, before), length):
        if game_no >= length:
            form = [
                *np.mean([game["features"] for game in window], axis=0),
                row["season"],
                int(row["won"]),
            ]
            rows.append(dict(row, form=form, wins=sum(game["won"] for game in window)))
    rows = sort_chronologically(rows)
    for history in group_by(rows, lambda row: row["team"]).values():
        for row, next_row in pairwise([*history, None]):
            row.update(
                {
                    f"{name}_next": next_row and next_row[name]
                    for name in ("game_id", "date", "home", "team_opp", "season", "won")
                }
            )
    return rows


@cache
def matchups(t, length=10, before=None):
    rows = [
        row
        for row in build_warmed_up_rows(t, length, before)
        if row["game_id_next"] is not None
    ]
    rows_by_join_key = {
        pick(row, "game_id_next", "date_next", "team", "team_opp_next"): row
        for row in rows
    }
    return [
        dict(
            row,
            other=opponent,
            features=[
                *row["features"],
                *row["form"],
                row["home_next"],
                *opponent["form"],
            ],
        )
        for row in rows
        if (
            opponent := rows_by_join_key.get(
                pick(row, "game_id_next", "date_next", "team_opp_next", "team")
            )
        )
    ]


def candidate_names(t):
    names = feature_matrix(t)[0]
    form_names = [*names, "season", "won"]
    return [
        *names,
        *(f"{name}_10_x" for name in form_names),
        "home_next",
        *(f"{name}_10_y" for name in form_names),
    ]


def compute_fold_bounds(n):
    """Return the half-open ``(start, end)`` range of each fold's test rows."""
    return (
        [(n - (4 - k) * (n // 4), n - (3 - k) * (n // 4)) for k in (1, 2, 3)]
        if n >= 4
        else []
    )


def get_newest_season(t):
    return max((row["season"] for row in team_games(t)), default=0)


def column_profile(t):
    rows = []
    for pos, name in enumerate(MEASURES):
        filled = [row["filled"][pos] for row in team_games(t)]
        non_null = [value for value in filled if value is not None]
        null_count = sum(row["values"][pos] is None for row in team_games(t))
        rows.append(
            (
                name,
                pos,
                null_count,
                min(non_null, default=None),
                max(non_null, default=None),
                None not in filled,
            )
        )
    return rows


def scaled_features(t):
    return [pick(row, "game_id", "team", "season", "features") for row in scale_rows(t)]


def scale_on_past_seasons(t):
    latest_season = get_newest_season(t)
    return [
        pick(row, "game_id", "team", "features", "n_outside")
        for row in scale_rows(t, latest_season)
        if row["season"] == latest_season
    ]


def next_game_target(t):
    return [
        pick(row, "game_id", "team", "season", "date", "won", "label_game_id", "target")
        for row in team_games(t)
    ]


def stream_next_game_labels(t):
    return [
        pick(row, "game_id", "team", "label_game_id", "target") for row in team_games(t)
    ]


def rolling_form(t):
    return [
        (
            *pick(row, "game_id", "team", "season", "date"),
            game_no,
            compute_window_means(window),
        )
        for row, game_no, window in build_form_windows(team_games(t))
    ]


def latest_team_form(t):
    return [
        (
            *pick(row, "team", "game_id", "season", "date", "won"),
            game_no,
            compute_window_means(window),
        )
        for row, game_no, window in build_form_windows(team_games(t))
        if row["target"] == 2
    ]


def stream_rolling_form(t):
    return [
        (
            *pick(season_games[-1], "team", "season"),
            len(season_games),
            *pick(season_games[-1], "game_id", "date"),
            compute_window_means(season_games[-10:]),
        )
        for season_games in group_by_team_season(team_games(t))
    ]


def form_refresh_late_games(t):
    def get_game_ids(window):
        return {row["game_id"] for row in window}

    initial_rows = [
        row
        for row in team_games(t)
        if row["loaded_at"] < datetime(2025, 1, 15, tzinfo=UTC)
    ]
    initial_windows = {
        pick(row, "game_id", "team"): get_game_ids(window)
        for row, game_no, window in build_form_windows(initial_rows)
        if game_no >= 10
    }
    rows = []
    for row, game_no, window in build_form_windows(team_games(t)):
        old_ids = initial_windows.get(pick(row, "game_id", "team"))
        if game_no >= 10:
            change = (
                "inserted"
                if old_ids is None
                else "unchanged" if old_ids == get_game_ids(window) else "updated"
            )
            rows.append(
                (
                    *pick(row, "game_id", "team", "season", "date"),
                    compute_window_means(window),
                    change,
                )
            )
    return rows


def next_game_columns(t):
    names = "game_id", "team", "season", "date", *NEXT_GAME
    return [pick(row, *names) for row in build_warmed_up_rows(t)]


def matchup_keys(t):
    return [
        (
            *pick(row, "game_id", "team"),
            *pick(row["other"], "game_id", "team"),
            *pick(row, "game_id_next", "date_next"),
        )
        for row in matchups(t)
    ]


def games_to_matchups(t):
    names = "game_id", "team", "season", "date", "home", "target", *NEXT_GAME
    return [pick(row, *names, "features") for row in matchups(t)]


def chronological_index(t):
    return [
        (*pick(row, "game_id", "team", "date", "home"), index)
        for index, row in enumerate(team_games(t))
    ]


def time_series_folds(t):
    rows = team_games(t)
    return [
        (
            fold,
            *pick(rows[index], "game_id", "team", "date"),
            "train" if index < start else "test",
        )
        for fold, (start, end) in enumerate(compute_fold_bounds(len(rows)), start=1)
        for index in range(end)
    ]


def season_splits(t):
    rows = []
    for index, season in enumerate(sorted({row["season"] for row in matchups(t)})):
        train = [row["target"] for row in matchups(t) if row["season"] < season]
        test = [row["target"] for row in matchups(t) if row["season"] == season]
        rows.append(
            (
                season,
                index,
                index >= 2,
                len(train),
                train.count(1),
                len(test),
                test.count(1),
            )
        )
    return rows


def row_attrition(t):
    with_form = build_warmed_up_rows(t)
    stages = [
        t["team_games"],
        team_games(t),
        with_form,
        [row for row in with_form if row["date_next"]],
        matchups(t),
    ]
    stages.append(
        [
            season_games[0]
            for season_games in group_by_team_season(team_games(t))
            if len(season_games) < 10
        ]
    )
    return [
        (season, *(sum(row["season"] == season for row in stage) for stage in stages))
        for season in {row["season"] for row in team_games(t)}
    ]


def label_boundary_audit(t):
    return [
        pick(
            row, "game_id", "team", "season", "label_game_id", "game_id_next", "target"
        )
        + (int(row["won_next"]), row["target"] != row["won_next"])
        for row in matchups(t)
        if row["label_game_id"] != row["game_id_next"]
    ]


def feature_correlations(t):
    names, values = feature_matrix(t)
    has_variance = [len(set(column)) > 1 for column in values.T]
    return [
        (
            names[a],
            names[b],
            (
                np.corrcoef(values[:, a], values[:, b])[0, 1]
                if has_variance[a] and has_variance[b]
                else None
            ),
            bool((values[:, a] == values[:, b]).all()),
        )
        for a, b in combinations(range(len(names) if len(values) else 0), 2)
    ]
