"""Helpers for comparing results regardless of row order. Floats use a tolerance; other values must match exactly."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame


def to_row_tuples(df: DataFrame) -> list[tuple]:
    arrow_table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-12,
) -> None:
    actual_rows = (
        to_row_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    approx_col_indices = {
        i
        for row in actual_rows + expected_rows
        for i, value in enumerate(row)
        if isinstance(value, float | list | np.ndarray)
    }

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in approx_col_indices
        ]

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n  actual: {str(actual_row)[:600]}\nexpected: {str(expected_row)[:600]}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(left, right, tolerance: float) -> bool:
    if left is None or right is None:
        return left is right
    if isinstance(left, tuple | list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right or (isinstance(left, float) and abs(left - right) <= tolerance)
