"""Numeric vectors: ``array<double>`` columns that carry the names of their elements.

Hundreds of measures in one column keep plans small and cross into NumPy as one buffer.
The names are column metadata, so they follow the column through joins and into Parquet.
A *compact* vector is a ``binary`` column that also carries the ``Coding`` by which it is read.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, from_json, get, lit, transform, when
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField

from courtform.functions.compact import Coding


def alias_vector(
    vector: Column, column: str, names: Sequence[str], coding: Coding | None = None
) -> Column:
    """Alias ``vector`` as ``column``, attaching its element names and, if compact, its coding as metadata."""
    return vector.alias(column, metadata=_build_vector_metadata(names, coding))


def vector_field(
    column: str, names: Sequence[str], coding: Coding | None = None
) -> StructField:
    """Return the schema field for a named vector."""
    data_type = BinaryType() if coding else ArrayType(DoubleType())
    return StructField(
        column, data_type, metadata=_build_vector_metadata(names, coding)
    )


def get_element_names(df: DataFrame, column: str) -> list[str]:
    """Return the element names of a vector column."""
    metadata = df.schema[column].metadata
    if "names" not in metadata:
        raise ValueError(
            f"Column {column!r} has no element names; build it with courtform.functions.vectors.named"
        )
    return list(metadata["names"])


def get_vector_coding(df: DataFrame, column: str) -> Coding | None:
    """Return the coding of a compact vector column, or None for an array column."""
    metadata = df.schema[column].metadata
    return Coding.from_json(metadata["coding"]) if "coding" in metadata else None


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, since ``lit`` would call the JVM once per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def select_elements(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Keep only the elements of a vector column listed in ``names``, in that order."""
    positions = list(map(get_element_names(df, column).index, names))
    if coding := get_vector_coding(df, column):
        return _replace_column(
            df, column, alias_vector(col(column), column, names, coding.only(positions))
        )
    selected = transform(
        array_literal(positions, "int"), lambda position: get(column, position)
    )
    return _replace_column(df, column, alias_vector(selected, column, names))


def expand_vector(df: DataFrame, column: str) -> DataFrame:
    """Decode a compact vector column into an array column. Array columns are left unchanged."""
    coding = get_vector_coding(df, column)
    if not coding:
        return df

    def decode(vectors: pa.Array) -> pa.Array:
        words = coding.to_words(vectors.fill_null(bytes(8 * coding.words)))
        return from_matrix(
            coding.values(words),
            absent=vectors.is_null().to_numpy(zero_copy_only=False),
        )

    decoded = arrow_udf(decode, ArrayType(DoubleType()))(column)
    return _replace_column(
        df, column, alias_vector(decoded, column, get_element_names(df, column))
    )


def make_matrix_reader(df: DataFrame, column: str) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that converts Arrow batches of a compact or array vector column to matrices."""
    width = len(get_element_names(df, column))
    coding = get_vector_coding(df, column)
    return lambda vectors: (
        coding.values(coding.to_words(vectors)) if coding else to_matrix(vectors, width)
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow batch of vectors to a matrix, with NaN for null elements."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray, absent: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to Arrow vectors. NaN elements and rows masked by ``absent`` become null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if absent is None else pa.array(absent)
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), from_pandas=True), mask=mask
    )


def _build_vector_metadata(names: Sequence[str], coding: Coding | None) -> dict:
    return {"names": list(names)} | ({"coding": coding.to_json()} if coding else {})


def _replace_column(df: DataFrame, column: str, vector: Column) -> DataFrame:
    return df.select(*(vector if name == column else name for name in df.columns))
