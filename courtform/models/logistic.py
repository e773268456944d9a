"""Logistic regression by Newton's method, with all training sets sharing each pass over the data.

Newton's method needs under ten passes where a gradient method needs hundreds on these strongly correlated features.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

from courtform.models.blocks import Block, Blocks
from courtform.models.linear import LinearModel, solve_positive
from courtform.models.moments import Moments, moments_by_part, pool_moments
from courtform.models.ridge import Ridge


@dataclass(frozen=True)
class Logistic:
    """Minimises the sum of log losses plus ``alpha / 2`` times the squared weights. The intercept is not penalised.

    A fit converges after a step whose expected relative decrease in loss is below ``tolerance``.
    """

    alpha: float = 1.0
    tolerance: float = 1e-7
    max_passes: int = 100

    def fit_each(
        self, blocks: Blocks, training_parts: Mapping[int, Collection[int]]
    ) -> dict[int, LinearModel]:
        """Fit one model per entry of ``training_parts`` that has rows. Scores are the log-odds of a win."""
        with blocks.only(set().union(*training_parts.values())).held() as cached_blocks:
            part_moments = moments_by_part(cached_blocks)
            train_moments = {
                key: pool_moments(part_moments, parts)
                for key, parts in training_parts.items()
            }
            states = {
                key: _OptimizerState(self, moments, blocks.names)
                for key, moments in train_moments.items()
                if moments
            }
            for _ in range(self.max_passes):
                active_fits = {
                    key: (s.centre, s.point, set(training_parts[key]))
                    for key, s in states.items()
                    if not s.done
                }
                if not active_fits:
                    return {key: state.model() for key, state in states.items()}
                for key, loss_terms in cached_blocks.total(
                    lambda block, fits=active_fits: _compute_loss_terms(block, fits)
                ).items():
                    states[key].advance(loss_terms)
        raise RuntimeError(
            f"Logistic regression did not converge in {self.max_passes} passes"
        )


def win_probability(score: Column) -> Column:
    """Convert a log-odds score to a win probability."""
    return 1 / (1 + exp(-score))


class _OptimizerState:
    """Newton solver state for one fit. ``point`` holds the weights, followed by the intercept for centred features."""

    def __init__(self, settings: Logistic, rows: Moments, names: list[str]) -> None:
        self.settings = settings
        self.names = names
        self.centre = rows.mean[: rows.width]
        self.penalty = np.append(np.full(rows.width, settings.alpha), 0.0)
        self.loss = np.inf
        self.step = np.zeros(rows.width + 1)
        win_rate = rows.mean[rows.width + 1]
        self.done = win_rate in (0.0, 1.0)
        if self.done:
            self.point = np.append(
                np.zeros(rows.width), np.inf if win_rate else -np.inf
            )
        else:
            # The first Newton step from zero is a ridge fit, which can be computed from the moments alone.
            ridge_model = Ridge(4 * settings.alpha).equations(rows).solve(names)
            self.point = 2 * np.append(ridge_model.weights[0], 2 * win_rate - 1)

    def advance(self, loss_terms: np.ndarray) -> None:
        n_params = len(self.point)
        loss = loss_terms[0] + self.penalty @ self.point**2 / 2
        if loss > self.loss:
            self.step = self.step / 2
            self.point = self.point + self.step
            return
        gradient = loss_terms[1 : n_params + 1] + self.penalty * self.point
        self.step = solve_positive(
            loss_terms[n_params + 1 :].reshape(n_params, n_params)
            + np.diag(self.penalty),
            gradient,
        )
        self.point, self.loss = self.point - self.step, loss
        self.done = gradient @ self.step / 2 < self.settings.tolerance * loss

    def model(self) -> LinearModel:
        weights = self.point[:-1]
        return LinearModel(
            self.names,
            weights[None, :],
            np.array([self.point[-1] - self.centre @ weights]),
        )


def _compute_loss_terms(
    block: Block, active_fits: Mapping[int, tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the block's loss, gradient and Hessian as one flat array for each fit that trains on it."""
    won = block.target == 1
    for key, (feature_mean, params, parts) in active_fits.items():
        if block.part in parts:
            design_matrix = np.column_stack(
                [block.features - feature_mean, np.ones(len(won))]
            )
            score = design_matrix @ params
            probability = (1 + np.tanh(score / 2)) / 2
            loss = np.logaddexp(0, np.where(won, -score, score)).sum()
            weighted = design_matrix * np.sqrt(probability * (1 - probability))[:, None]
            yield key, np.concatenate(
                [
                    [loss],
                    (probability - won) @ design_matrix,
                    (weighted.T @ weighted).ravel(),
                ]
            )
