"""Skew-resistant aggregations and joins for tables with hot keys.

Each row's salt is a hash of its own columns, so partitioning is deterministic across task retries. Per-key data is
then replicated to the salt values that occur for that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from courtform.functions.vectors import array_literal
from courtform.runtime import get_task_count


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggs: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to every row. If ``having`` is given, keep only groups whose aggregates satisfy it."""
    salted_df, salt_col = _add_salt(df, salt_by)
    agg_df = salted_df.groupBy(*keys).agg(*aggs, collect_set(salt_col).alias(salt_col))
    if having is not None:
        agg_df = agg_df.filter(having)
    return salted_df.join(
        agg_df.withColumn(salt_col, explode(salt_col)), [*keys, salt_col]
    ).drop(salt_col)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join with ``lookup_df``, which must have one row per join key."""
    salted_df, salt_col = _add_salt(df, salt_by)
    key_salts_df = salted_df.groupBy(*keys).agg(collect_set(salt_col).alias(salt_col))
    return salted_df.join(
        lookup_df.join(key_salts_df, list(keys)).withColumn(
            salt_col, explode(salt_col)
        ),
        [*keys, salt_col],
    ).drop(salt_col)


def salted_semi_join(
    df: DataFrame, counts_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``counts_df``, a materialized table with one row and a row ``count`` per key.

    Each key gets one salt per average task's worth of rows, so only hot keys are replicated. There are fewer hot keys
    than tasks, so their hashes are inlined in the query plan as literals. Approximate counts give the same result.
    """
    salt_col = unique_column_name(df, "salt")
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    rows_per_task = total_rows // get_task_count(df.sparkSession) + 1
    key_hash = xxhash64(*keys)
    salts_needed = ceil(col("count") / rows_per_task)
    hot_key_salts = dict(
        counts_df.filter(col("count") > rows_per_task)
        .select(key_hash, salts_needed)
        .collect()
    )
    hot_key_position = array_position(
        array_literal(list(hot_key_salts), "bigint"), key_hash
    ).cast("int")
    num_salts = get(
        array_literal([1, *hot_key_salts.values()], "bigint"), hot_key_position
    )
    salted_df = df.withColumn(salt_col, pmod(xxhash64(*salt_by), num_salts))
    replicated_df = counts_df.select(
        *keys, explode(sequence(lit(0), num_salts - 1)).alias(salt_col)
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*keys, salt_col], "left_semi"
    ).select(*df.columns)


def with_group_row_number(
    df: DataFrame, key: str, hash_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each non-null key.

    Rows are ordered by a hash of ``hash_cols``, so the numbering does not depend on the number of tasks.
    ``df`` is scanned twice.
    """
    bucket_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "before")
    row_hash = xxhash64(*hash_cols)
    bucket_bits = (4 * get_task_count(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn(bucket_col, shiftright(row_hash, 64 - bucket_bits))
    running_total = F.sum(offset_col).over(Window.partitionBy(key).orderBy(bucket_col))
    offsets_df = (
        bucketed_df.groupBy(key, bucket_col)
        .agg(count("*").alias(offset_col))
        .withColumn(offset_col, running_total - col(offset_col))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(key, bucket_col).orderBy(row_hash, *hash_cols)
    )
    return (
        bucketed_df.join(offsets_df, [key, bucket_col])
        .withColumn(output_col, col(offset_col) + bucket_row_number - 1)
        .drop(bucket_col, offset_col)
    )


def _add_salt(df: DataFrame, salt_by: Sequence[str]) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "salt")
    return (
        df.withColumn(
            salt_col,
            pmod(xxhash64(*salt_by), get_task_count(df.sparkSession)).cast("int"),
        ),
        salt_col,
    )
