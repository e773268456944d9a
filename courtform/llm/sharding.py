"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring is needed. Adding shards moves rows
only into the new shards, and only as many as are needed to rebalance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from courtform.llm.salting import with_group_row_number

# The 64-bit linear congruential multiplier of the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized over all keys; each needs about ln(num_shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard of a key. Keys are hashed as strings, so widening an id's type keeps its shard.

    Null is treated as a regular key.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return arrow_udf(jump_hash_batch, "int")(
        xxhash64((col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number per shard, ordered by a hash of ``row_id``.

    Rows with the same key, including null, share a shard, but no single task processes a whole shard or hot key.
    Duplicate rows get adjacent slots. Existing ``shard`` and ``slot`` columns are overwritten; all other columns,
    including text, pass through unchanged. Empty input produces empty output.
    """
    # Making the shard non-nullable stops Spark from evaluating the UDF again for the join's inferred null filter.
    shard = coalesce(shard_for_key(key, num_shards), lit(0))
    return with_group_row_number(
        df.withColumn("shard", shard), "shard", [row_id], "slot"
    )


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to ``path``, which must not exist. Large shards are split across tasks."""
    df.withColumn("shard", shard_for_key(key, num_shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)
