"""Convert measures to features: impute expected nulls, drop incomplete columns, and min-max scale to [0, 1].

Fitting and applying are separate steps, so ranges fitted on past seasons can be applied to a new one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    posexplode_outer,
    size,
    transform,
    when,
)

from courtform.functions.compact import Coding, Slot
from courtform.functions.vectors import (
    array_literal,
    finite_or_null,
    alias_vector,
    get_element_names,
    to_matrix,
)
from courtform.runtime import limit_arrow_batch_size, create_small_df

# Free-throw percentage is null when no free throws were attempted, and is imputed as 0.
ZERO_FILL_MEASURES = ("ft_pct", "ft_pct_max", "ft_pct_opp", "ft_pct_max_opp")

# A compact vector stores a feature as a double if its decimal places or quantized values exceed these limits.
MAX_DECIMALS = 6
MAX_QUANTIZED_VALUE = 2**31
# The same fallback applies beyond this magnitude-to-range ratio, where scaling after averaging would lose precision.
MAX_SPANS_FROM_ZERO = 1_000


@dataclass(frozen=True)
class Scaling:
    """Min-max scaling parameters: the measures used as features and the range of each."""

    names: list[str]
    lows: list[float]
    highs: list[float]

    @property
    def spans(self) -> np.ndarray:
        """The divisor for each feature: its range, or 1 if it is constant."""
        spans = np.subtract(self.highs, self.lows)
        return np.where(spans == 0, 1.0, spans)

    @classmethod
    def identity(cls, names: Sequence[str]) -> "Scaling":
        """Create a scaling that selects and imputes the features in ``names`` without rescaling them."""
        return cls(list(names), [0.0] * len(names), [1.0] * len(names))

    def apply(self, games: DataFrame) -> DataFrame:
        """Replace ``measures`` with scaled ``features``. Values are not clipped, and unexpected nulls are preserved."""
        scaled = transform(
            self._ranges(games),
            lambda params: (_impute_measure(params) - params.low) / params.span,
        )
        return games.select("*", alias_vector(scaled, "features", self.names)).drop(
            "measures"
        )

    def for_matrices(
        self, measures: Sequence[str]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return the equivalent of ``apply`` for data already in NumPy, where its cost is negligible."""
        impute = self._filling(measures)
        lows = np.array(self.lows)
        spans = self.spans
        return lambda matrix: (impute(matrix) - lows) / spans

    def apply_compact(self, games: DataFrame) -> DataFrame:
        """Like ``apply``, but encode losslessly as a compact vector. Scans all rows to determine the bit widths."""
        measures = get_element_names(games, "measures")
        impute = self._filling(measures)
        lows = np.array(self.lows)
        spans = self.spans
        extents = _compute_feature_extents(
            limit_arrow_batch_size(games), impute, len(self.names)
        )
        coding = Coding.of(map(_build_slot, extents, lows.tolist(), spans.tolist()))
        units = np.array([slot.unit for slot in coding.slots], float)
        bases = np.array([slot.base for slot in coding.slots], float)

        def encode(vectors: pa.Array) -> pa.Array:
            values = impute(to_matrix(vectors, len(measures)))
            scaled = (values - lows) / spans
            encoded = coding.vectors(
                np.where(coding.is_double, scaled, np.rint(values * units) - bases)
            )
            if not np.array_equal(
                coding.values(coding.to_words(encoded)),
                scaled,
                equal_nan=np.isnan(scaled).any(),
            ):
                raise ValueError("The games changed between two passes over them")
            return encoded

        features = alias_vector(
            arrow_udf(encode, "binary")("measures"), "features", self.names, coding
        )
        return games.select("*", features).drop("measures")

    def count_outside(self, games: DataFrame) -> Column:
        """Count the features in each row that fall outside the fitted range."""
        return size(
            F.filter(
                self._ranges(games),
                lambda params: ~_impute_measure(params).between(
                    params.low, params.high
                ),
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per feature."""
        rows = zip(
            self.names, range(len(self.names)), self.lows, self.highs, strict=True
        )
        return create_small_df(
            spark, rows, "feature string, pos int, min_value double, max_value double"
        )

    @classmethod
    def from_rows(cls, ranges: Iterable[Row]) -> "Scaling":
        """Deserialize from the rows produced by ``to_frame``."""
        rows = sorted(ranges, key=lambda row: row.pos)
        return cls(
            [row.feature for row in rows],
            [row.min_value for row in rows],
            [row.max_value for row in rows],
        )

    @property
    def _fillers(self) -> list[float | None]:
        return [0.0 if name in ZERO_FILL_MEASURES else None for name in self.names]

    def _filling(self, measures: Sequence[str]) -> Callable[[np.ndarray], np.ndarray]:
        positions = [measures.index(name) for name in self.names]
        fill_values = np.array(self._fillers, dtype=float)

        def impute(matrix: np.ndarray) -> np.ndarray:
            values = matrix.take(positions, axis=1)
            return np.where(np.isfinite(values), values, fill_values)

        return impute

    def _ranges(self, games: DataFrame) -> Column:
        positions = map(get_element_names(games, "measures").index, self.names)
        fields = "pos", "filler", "low", "high", "span"
        rows = zip(
            positions,
            self._fillers,
            self.lows,
            self.highs,
            self.spans.tolist(),
            strict=True,
        )
        return array_literal(
            [dict(zip(fields, row)) for row in rows],
            "struct<pos:int,filler:double,low:double,high:double,span:double>",
        )


def measure_name_at_pos(games: DataFrame) -> Column:
    """Look up the measure name for the index in column ``pos``."""
    return get(
        array_literal(get_element_names(games, "measures"), "string"), "pos"
    ).alias("measure")


def profile_measures(games: DataFrame, *group_columns: str) -> DataFrame:
    """Compute each measure's raw null count, its range after imputation, and whether it is complete enough to keep."""
    value = finite_or_null(col("value"))
    raw_profile = (
        games.select(*group_columns, posexplode_outer("measures").alias("pos", "value"))
        .groupBy(*group_columns, "pos")
        .agg(
            count_if(value.isNull()).alias("n_null"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .select("*", measure_name_at_pos(games))
    )
    is_zero_filled = col("measure").isin(*ZERO_FILL_MEASURES)
    fill_value = when(is_zero_filled & (col("n_null") > 0), 0.0)
    return raw_profile.select(
        *group_columns,
        "measure",
        "pos",
        "n_null",
        least("low", fill_value).alias("min_value"),
        greatest("high", fill_value).alias("max_value"),
        (is_zero_filled | (col("n_null") == 0)).alias("kept"),
    )


def fit_scaling(games: DataFrame) -> Scaling:
    """Fit features and ranges on the whole table. Duplicate rows affect neither, so no deduplication is needed."""
    return Scaling.from_rows(
        profile_measures(games)
        .filter("kept")
        .withColumnRenamed("measure", "feature")
        .collect()
    )


def fit_past_scalings(games: DataFrame) -> dict[int, Scaling]:
    """Fit a scaling per season after the first, with features from the whole table and ranges from prior seasons."""
    feature_window = Window.partitionBy("pos")
    prior_seasons_window = feature_window.orderBy("season").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranges = profile_measures(games, "season").select(
        "season",
        "pos",
        col("measure").alias("feature"),
        F.min("min_value").over(prior_seasons_window).alias("min_value"),
        F.max("max_value").over(prior_seasons_window).alias("max_value"),
        bool_and("kept").over(feature_window).alias("kept"),
    )
    rows = sorted(ranges.filter(col("kept") & col("min_value").isNotNull()).collect())
    return {
        season: Scaling.from_rows(group)
        for season, group in groupby(rows, key=lambda row: row.season)
    }


def _compute_feature_extents(
    games: DataFrame, impute: Callable[[np.ndarray], np.ndarray], num_features: int
) -> list[Row | None]:
    """Return each feature's min (``least``), max (``most``) and required ``decimals``, or None if there are no rows."""
    num_measures = len(get_element_names(games, "measures"))

    def compute_partition_extents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mins = np.full(num_features, np.inf)
        maxs = np.full(num_features, -np.inf)
        decimals = np.zeros(num_features, np.int64)
        for batch in batches:
            values = impute(to_matrix(batch["measures"], num_measures))
            mins = np.fmin(mins, values.min(axis=0, initial=np.inf))
            maxs = np.fmax(maxs, values.max(axis=0, initial=-np.inf))
            while (
                needs_more_decimals := (decimals <= MAX_DECIMALS)
                & ~_is_exact_at_precision(decimals, values)
            ).any():
                decimals += needs_more_decimals
        yield pa.record_batch(
            {
                "pos": np.arange(num_features),
                "least": mins,
                "most": maxs,
                "decimals": decimals,
            }
        )

    partition_extents = games.select("measures").mapInArrow(
        compute_partition_extents, "pos long, least double, most double, decimals long"
    )
    aggregations = (
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        F.max("decimals").alias("decimals"),
    )
    extents_by_pos = {
        row.pos: row
        for row in partition_extents.groupBy("pos").agg(*aggregations).collect()
    }
    return [extents_by_pos.get(pos) for pos in range(num_features)]


def _is_exact_at_precision(decimals: np.ndarray, values: np.ndarray) -> np.ndarray:
    units = (10**decimals).astype(float)
    with np.errstate(over="ignore"):
        return (np.rint(values * units) / units == values).all(axis=0)


def _build_slot(extent: Row | None, low: float, span: float) -> Slot:
    if extent is None or extent.decimals > MAX_DECIMALS:
        return Slot()
    unit = 10**extent.decimals
    magnitude = max(abs(extent.least), abs(extent.most))
    if magnitude * unit > MAX_QUANTIZED_VALUE or magnitude > MAX_SPANS_FROM_ZERO * span:
        return Slot()
    base = round(extent.least * unit)
    return Slot(round(extent.most * unit) - base, base, unit, low, span)


def _impute_measure(params: Column) -> Column:
    return coalesce(finite_or_null(get("measures", params.pos)), params.filler)
