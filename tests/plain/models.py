"""Reference implementations of the model queries. Each model is fitted from scratch on its own training rows."""

import math
from functools import cache

import numpy as np

from tests.plain import crawl, group_by
from tests.plain.features import (
    candidate_names,
    feature_matrix,
    compute_fold_bounds,
    matchups,
    get_newest_season,
    pick,
    scale_rows,
    build_warmed_up_rows,
    team_games,
)
from tests.plain.games import games_csv_import, parsed_games
from tests.plain.pages import MEASURES, BoxScorePage, schedule_games


def to_arrays(rows):
    return np.array([row["features"] for row in rows], dtype=float), np.array(
        [row["target"] for row in rows]
    )


class ReferenceRidge:
    def __init__(self, x, y, alpha=1.0, three_class=False):
        self.classes = sorted(set(y.tolist())) if three_class else None
        signs = np.where(y[:, None] == (self.classes or [1]), 1.0, -1.0)
        centred = x - x.mean(axis=0)
        self.weights = np.linalg.solve(
            centred.T @ centred + alpha * np.eye(x.shape[1]),
            centred.T @ (signs - signs.mean(axis=0)),
        )
        self.intercepts = signs.mean(axis=0) - x.mean(axis=0) @ self.weights

    def score(self, x):
        return (x @ self.weights + self.intercepts).max(axis=1)

    def predict(self, x):
        scores = x @ self.weights + self.intercepts
        if self.classes is None:
            return (scores[:, 0] > 1e-9).astype(int)
        return np.array(self.classes)[
            (scores >= scores.max(axis=1, keepdims=True) - 1e-9).argmax(axis=1)
        ]


def logistic_probabilities(x, y, x_test):
    if len(set(y.tolist())) == 1:
        return np.full(len(x_test), float(y[0]))
    x_train, x_test = (
        np.column_stack([split - x.mean(axis=0), np.ones(len(split))])
        for split in (x, x_test)
    )
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    weights = np.zeros(x_train.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(
            (x_train.T * (p * (1 - p))) @ x_train + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-7
    return 1 / (1 + np.exp(-x_test @ weights))


def count_correct_per_fold(x, y, **ridge_params):
    return [
        int(
            (
                ReferenceRidge(x[:start], y[:start], **ridge_params).predict(
                    x[start:end]
                )
                == y[start:end]
            ).sum()
        )
        for start, end in compute_fold_bounds(len(y))
    ]


def select(x, y, count=30, **ridge_params):
    """Run forward feature selection and map each selected position to its cross-validated correct prediction count."""
    selected = {}
    while len(y) >= 4 and len(selected) < min(count, x.shape[1]):
        correct_counts = {
            pos: sum(count_correct_per_fold(x[:, [*selected, pos]], y, **ridge_params))
            for pos in range(x.shape[1])
            if pos not in selected
        }
        best = max(correct_counts, key=correct_counts.get)
        selected[best] = correct_counts[best]
    return selected


def build_selection_rows(selected, names, n):
    return [
        (step, names[pos], pos, correct, correct / (3 * (n // 4)))
        for step, (pos, correct) in enumerate(selected.items(), start=1)
    ]


def split_by_season(rows, step=1):
    for season in sorted({row["season"] for row in rows})[2::step]:
        yield season, [row for row in rows if row["season"] < season], [
            row for row in rows if row["season"] == season
        ]


def scored(train, test, feature_indices=slice(None), **ridge_params):
    if not (train and test):
        return []
    (x, y), x_test = to_arrays(train), to_arrays(test)[0][:, feature_indices]
    model = ReferenceRidge(x[:, feature_indices], y, **ridge_params)
    return [
        dict(row, score=s, prediction=p)
        for row, s, p in zip(test, model.score(x_test), model.predict(x_test).tolist())
    ]


def backtest(rows, feature_indices=slice(None)):
    return [
        row
        for _, train, test in split_by_season(rows)
        for row in scored(train, test, feature_indices)
    ]


def accuracy(rows):
    correct = sum(row["prediction"] == row["target"] for row in rows)
    return len(rows), correct, 100 * correct / len(rows) if rows else None


@cache
def matchup_picks(t):
    return select(*to_arrays(matchups(t)))


def games_to_accuracy(t):
    rows = backtest(matchups(t), sorted(matchup_picks(t)))
    rows_by_scope = group_by(rows, lambda row: str(row["season"])) | group_by(
        rows, lambda row: "all"
    )
    return [
        (scope, *accuracy(scope_rows)) for scope, scope_rows in rows_by_scope.items()
    ]


def csv_path_to_predictions(t):
    rows = backtest(matchups(t), sorted(matchup_picks(t)))
    return [
        pick(row, "game_id", "team", "season", "target", "score", "prediction")
        for row in rows
    ]


class _TeamGamesStub:
    """Stub for ``Tables`` that serves the given packed rows as the team-game table."""

    def __init__(self, rows):
        names = ["game_id", "team", "team_opp", "season", "date", "won", *MEASURES]
        self.rows = [dict(zip(names, [*row[:-1], *row[-1]])) for row in rows]

    def __getitem__(self, _name):
        return self.rows


def pages_to_accuracy(t):
    pages = {page["name"]: page["html"] for page in t["score_pages"]}
    for fetch in crawl.get_successful_fetches(t, "scores"):
        pages.setdefault(fetch["name"], fetch["fragment"])
    games = (
        BoxScorePage(name, page)
        for name, page in pages.items()
        if name.endswith(".html")
    )
    return games_to_accuracy(
        _TeamGamesStub(row for game in games for row in game.rows())
    )


def forecast_fixtures(t):
    history = _TeamGamesStub(parsed_games(t))
    feature_indices = sorted(matchup_picks(history)) if matchups(history) else []
    played_game_keys = {
        pick(row, "date", "team_opp", "team")
        for row in team_games(history)
        if row["home"] == 1
    }
    form_by_team_season = group_by(
        build_warmed_up_rows(history), lambda row: pick(row, "team", "season")
    )
    x, y = to_arrays(matchups(history))
    model = ReferenceRidge(x[:, feature_indices], y) if feature_indices else None
    rows = []
    for league, season, day, visitor, host, game_no, *_, played in schedule_games(t):
        prior_games = [
            [
                row
                for row in form_by_team_season.get((team, season), [])
                if row["date"] < day
            ]
            for team in (host, visitor)
        ]
        forecast = None, None, None
        if model and all(prior_games):
            (*_, host_row), (*_, visitor_row) = prior_games
            sides = ((host_row, 1, visitor_row), (visitor_row, 0, host_row))
            vectors = np.array(
                [
                    [*own["features"], *own["form"], home, *opponent["form"]]
                    for own, home, opponent in sides
                ]
            )
            host_score, visitor_score = model.score(
                vectors[:, feature_indices]
            ).tolist()
            forecast = (
                host_score,
                visitor_score,
                visitor if visitor_score - host_score > 1e-9 else host,
            )
        if not played and (day, visitor, host) not in played_game_keys:
            rows.append((league, season, day, visitor, host, game_no, *forecast))
    return rows


def legacy_csv_to_accuracy(t):
    def get_host_day_key(line):
        file_name, _, _, team, opponent, _, day, _, measures = line
        return (
            file_name,
            day,
            team if measures[MEASURES.index("home")] == 1 else opponent,
        )

    lines, rows = sorted(games_csv_import(t)), []
    lines_by_host_day = group_by(lines, get_host_day_key)
    for line in lines:
        _, day, host = get_host_day_key(line)
        game_no = sorted(
            {other[2] // 2 for other in lines_by_host_day[get_host_day_key(line)]}
        ).index(line[2] // 2)
        rows.append((f"{day:%Y%m%d}{game_no}{host}", *line[3:]))
    return games_to_accuracy(_TeamGamesStub(rows))


def build_weight_rows(model, names, index=0):
    return [("intercept", -1, model.intercepts[index])] + [
        (name, pos, model.weights[pos, index]) for pos, name in enumerate(names)
    ]


def ridge_fit(t):
    return (
        build_weight_rows(ReferenceRidge(*to_arrays(matchups(t))), candidate_names(t))
        if matchups(t)
        else []
    )


def ridge_fit_three_class(t):
    if not scale_rows(t):
        return []
    model = ReferenceRidge(*to_arrays(scale_rows(t)), three_class=True)
    return [
        (label, *row)
        for index, label in enumerate(model.classes)
        for row in build_weight_rows(model, feature_matrix(t)[0], index)
    ]


def ridge_predict(t):
    by_is_latest = group_by(
        scale_rows(t),
        lambda row, latest_season=get_newest_season(t): row["season"] == latest_season,
    )
    rows = scored(by_is_latest.get(False), by_is_latest.get(True), three_class=True)
    return [
        pick(row, "game_id", "team", "target", "prediction", "score") for row in rows
    ]


def cv_score(t):
    (x, y), names = to_arrays(matchups(t)), candidate_names(t)
    feature_sets = {
        "last_game": [name in feature_matrix(t)[0] for name in names],
        "own_form": [name.endswith("_10_x") for name in names],
        "matchup": [
            name.endswith(("_10_x", "_10_y")) or name == "home_next" for name in names
        ],
        "all": [True] * len(names),
    }
    rows = []
    for set_name, feature_mask in feature_sets.items() if len(y) >= 4 else []:
        correct_counts = count_correct_per_fold(x[:, feature_mask], y)
        for fold, (start, end) in enumerate(compute_fold_bounds(len(y))):
            rows.append(
                (
                    set_name,
                    fold + 1,
                    start,
                    end - start,
                    correct_counts[fold],
                    np.mean(correct_counts) / (end - start),
                )
            )
    return rows


def ridge_alpha_search(t):
    x, y = to_arrays(matchups(t))
    correct_counts = {
        exponent: sum(count_correct_per_fold(x, y, alpha=10.0**exponent))
        for exponent in range(-2, 4)
        if len(y) >= 4
    }
    n_test = 3 * (len(y) // 4)
    return [
        (
            exponent,
            n_test,
            n,
            n / n_test,
            exponent == max(correct_counts, key=correct_counts.get),
        )
        for exponent, n in correct_counts.items()
    ]


def candidate_ranking(t):
    (x, y), names = to_arrays(matchups(t)), candidate_names(t)
    ranked = sorted(
        (-sum(count_correct_per_fold(x[:, [pos]], y)), pos)
        for pos in range(len(names))
        if len(y) >= 4
    )
    return [
        (names[pos], pos, -n, -n / (3 * (len(y) // 4)), rank)
        for rank, (n, pos) in enumerate(ranked, start=1)
    ]


def forward_select_matchups(t):
    return build_selection_rows(matchup_picks(t), candidate_names(t), len(matchups(t)))


def forward_select_base(t):
    x, y = to_arrays(scale_rows(t))
    return build_selection_rows(
        select(x, y, three_class=True), feature_matrix(t)[0], len(y)
    )


def forecast_next_games(t):
    rows = [
        dict(row, features=[*row["features"], *row["form"]])
        for row in build_warmed_up_rows(t)
    ]
    by_is_unlabelled = group_by(rows, lambda row: row["target"] == 2)
    return [
        pick(row, "team", "game_id", "date", "score", "prediction")
        for row in scored(by_is_unlabelled.get(False), by_is_unlabelled.get(True))
    ]


def backtest_predictions(t):
    return [
        pick(row, "game_id", "team", "season", "target", "score", "prediction")
        for row in backtest(matchups(t))
    ]


def backtest_stepped(t):
    rows = []
    for season, train, test in split_by_season(scale_rows(t), step=2):
        labelled = [
            row for row in scored(train, test, three_class=True) if row["target"] != 2
        ]
        rows.append(
            (season, len(train), len(test) - len(labelled), *accuracy(labelled))
        )
    return rows


def backtest_without_leakage(t):
    results = []
    for season, _, _ in split_by_season(matchups(t)):
        rows = matchups(t, before=season)
        train = [
            row
            for row in rows
            if row["season"] < season and row["season_next"] < season
        ]
        if len(train) >= 4:
            feature_indices = sorted(select(*to_arrays(train)))
            predictions = scored(
                train, [row for row in rows if row["season"] == season], feature_indices
            )
            results.append(
                (
                    season,
                    [candidate_names(t)[pos] for pos in feature_indices],
                    len(train),
                    *accuracy(predictions),
                )
            )
    return results


def backtest_logistic(t):
    return [
        (
            *pick(row, "game_id", "team", "season", "target"),
            probability,
            int(probability > 0.5),
        )
        for _, train, test in split_by_season(matchups(t))
        for row, probability in zip(
            test, logistic_probabilities(*to_arrays(train), to_arrays(test)[0])
        )
    ]


def form_window_search(t):
    return [
        (length, len(matchups(t, length)), *accuracy(backtest(matchups(t, length))))
        for length in (5, 10, 20)
    ]


def baseline_accuracy(t):
    rules = {
        "home_side": lambda row: row["home_next"] == 1,
        "last_result": lambda row: row["won"],
        "more_wins": lambda row: (row["wins"], row["home_next"] == 1)
        > (row["other"]["wins"], False),
    }
    return [
        (
            rule,
            season,
            *accuracy([dict(row, prediction=int(predicts_win(row))) for row in test]),
        )
        for rule, predicts_win in rules.items()
        for season, _, test in split_by_season(matchups(t))
    ]


def prediction_agreement(t):
    predictions_by_key = {
        pick(row, "game_id", "team"): row for row in backtest(matchups(t))
    }
    won_by_key = {pick(row, "game_id", "team"): row["won"] for row in t["team_games"]}
    rows = []
    for team_row in predictions_by_key.values():
        opponent_row = predictions_by_key.get(
            pick(team_row["other"], "game_id", "team")
        )
        if opponent_row and team_row["team"] < opponent_row["team"]:
            predicted_winner = (
                opponent_row
                if opponent_row["score"] - team_row["score"] > 1e-9
                else team_row
            )["team"]
            predictions = team_row["prediction"], opponent_row["prediction"]
            rows.append(
                (
                    team_row["game_id_next"],
                    team_row["team"],
                    opponent_row["team"],
                    *predictions,
                    sum(predictions) == 1,
                    predicted_winner,
                    won_by_key[team_row["game_id_next"], predicted_winner],
                )
            )
    return rows


def score_calibration(t):
    def get_score_bin(row):
        return max(-10, min(9, math.floor(10 * (row["score"] - 1e-9))))

    rows = []
    for score_bin, bin_rows in group_by(backtest(matchups(t)), get_score_bin).items():
        wins = sum(row["target"] == 1 for row in bin_rows)
        rows.append(
            (
                score_bin,
                len(bin_rows),
                wins,
                wins / len(bin_rows),
                np.mean([row["score"] for row in bin_rows]),
            )
        )
    return rows


def stream_predictions(t):
    latest_season = get_newest_season(t)
    by_is_latest = group_by(
        scale_rows(t, latest_season), lambda row: row["season"] == latest_season
    )
    train = [
        dict(row, target=int(next_row["won"]))
        for history in group_by(
            by_is_latest.get(False, []), lambda row: row["team"]
        ).values()
        for row, next_row in zip(history, history[1:])
    ]
    return [
        pick(row, "game_id", "team", "date", "score", "prediction")
        for row in scored(train, by_is_latest.get(True))
    ]
