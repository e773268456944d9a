"""Row counts, means and co-moments: the sufficient statistics for a least-squares fit."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import isqrt
from operator import add

import numpy as np

from courtform.models.blocks import Block, Blocks

# Target labels: 0 = loss or draw, 1 = win, 2 = no next game.
CLASSES = (0, 1, 2)


@dataclass(frozen=True)
class Moments:
    """Moments of the features, followed by those of the one-hot encoded target.

    ``scatter`` sums products of deviations from the mean. Raw products would cause catastrophic cancellation in the
    variance of a large, nearly constant feature such as the season.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, target: np.ndarray) -> "Moments":
        """Compute the moments of one block of rows."""
        columns = np.hstack([features, target[:, None] == CLASSES])
        mean = columns.mean(axis=0)
        columns -= mean
        return cls(len(columns), mean, columns.T @ columns)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta * (self.count * other.count / count))
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.mean) - len(CLASSES)

    def flat(self) -> np.ndarray:
        """Serialise the moments to a flat array for the shuffle."""
        return np.concatenate([[self.count], self.mean, self.scatter.ravel()])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "Moments":
        """Deserialise an array produced by ``flat``."""
        n_columns = isqrt(len(values))
        return cls(
            int(values[0]),
            values[1 : n_columns + 1],
            values[n_columns + 1 :].reshape(n_columns, n_columns),
        )


def moments_by_part(blocks: Blocks) -> dict[int, Moments]:
    """Compute the moments of every non-empty part in a single pass."""

    def compute_block_moments(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        yield block.part, Moments.of(block.features, block.target).flat()

    def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (Moments.from_flat(left) + Moments.from_flat(right)).flat()

    totals = blocks.total(compute_block_moments, merge_moments)
    if not all(np.isfinite(values).all() for values in totals.values()):
        raise ValueError("Training examples must have a finite value for every feature")
    return {part: Moments.from_flat(values) for part, values in totals.items()}


def pool_moments(
    part_moments: Mapping[int, Moments], parts: Iterable[int]
) -> Moments | None:
    """Merge the moments of the given parts, or return None if they are all empty."""
    moments_to_merge = [
        part_moments[part] for part in sorted(parts) if part in part_moments
    ]
    return reduce(add, moments_to_merge) if moments_to_merge else None
