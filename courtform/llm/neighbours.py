"""Cosine nearest-neighbour search over a sharded embeddings table, with one vantage-point tree per shard.

Rows are hash-partitioned by id, so similar vectors do not skew the shard sizes. Queries are split into blocks, and each
task searches one shard for one block. Nothing is broadcast, and task memory is bounded by the shard and block sizes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from courtform.llm.vantage_tree import VantageTree
from courtform.llm.workspace import materialize

INDEX_SCHEMA = "dimensions int, shard int, place int, vec_id long, embedding array<double>, vantage long, radius double"


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return the ``vec_id``, ``embedding`` and number of ``dimensions`` of each valid row.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or non-finite component.
    """
    vectors_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors_df.filter(is_valid).withColumn("dimensions", size("embedding"))


def build_index(embeddings_df: DataFrame, shard_rows: int = 8_192) -> DataFrame:
    """Build an index of all valid vectors, as a regular DataFrame that can be saved and searched repeatedly.

    Within a shard, the row with ``place`` i stores the tree's i-th point and its i-th internal node, if any. Rows are
    deduplicated by id and number of dimensions, keeping the greatest vector. Other columns are ignored.
    """
    num_shards = max(1, math.ceil(embeddings_df.count() / shard_rows))
    vectors_df = (
        filter_valid_vectors(embeddings_df)
        .groupBy("dimensions", "vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    sharded_df = vectors_df.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards).cast("int")
    )
    return materialize(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            _build_shard, INDEX_SCHEMA
        ),
        "vantage-trees",
    )


def find_nearest_neighbours(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int = 5,
    relaxation: float = 1.0,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's ``count`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    A ``relaxation`` of 1 gives an exact search. Larger values prune more, and each result is then at most
    ``relaxation`` times as far away as the true neighbour. Scores are always exact, and ties are broken by the smaller
    id. A query never matches its own id or vectors with a different number of dimensions. Invalid queries return no
    rows, and queries are deduplicated by id.
    """
    if relaxation < 1 or count < 1:
        raise ValueError(
            "The relaxation and the number of neighbours must be at least 1"
        )
    max_shard = index_df.agg(F.max("shard")).first()[0] or 0
    num_blocks = max(1, math.ceil(queries_df.count() / block_rows))
    query_blocks_df = (
        filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    query_blocks_df = query_blocks_df.select(
        "*",
        size("embedding").alias("dimensions"),
        explode(sequence(lit(0), lit(max_shard))).alias("shard"),
        pmod(xxhash64("vec_id"), num_blocks).cast("int").alias("block"),
    )
    replicated_index_df = index_df.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        query_rows = np.zeros(0, np.int64)
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        if len(shard) and len(block):
            query_rows, ids, scores = _read_shard(shard).search(
                query_ids, _to_embedding_matrix(block), count, relaxation
            )
        return pa.table(
            {"query_id": query_ids[query_rows], "vec_id": ids, "score": scores}
        )

    group_keys = ["dimensions", "shard", "block"]
    candidates = replicated_index_df.groupBy(*group_keys).cogroup(
        query_blocks_df.groupBy(*group_keys)
    )
    candidates = candidates.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    tree = VantageTree.build(rows["vec_id"].to_numpy(), _to_embedding_matrix(rows))
    num_points, num_dims = tree.vectors.shape
    null_mask = np.arange(num_points) >= len(tree.radii)
    return pa.table(
        {
            "dimensions": rows["dimensions"],
            "shard": rows["shard"],
            "place": np.arange(num_points, dtype=np.int32),
            "vec_id": tree.ids,
            "embedding": pa.ListArray.from_arrays(
                np.arange(num_points + 1, dtype=np.int32) * num_dims,
                tree.vectors.ravel(),
            ),
            "vantage": pa.array(np.resize(tree.vantages, num_points), mask=null_mask),
            "radius": pa.array(np.resize(tree.radii, num_points), mask=null_mask),
        }
    )


def _read_shard(rows: pa.Table) -> VantageTree:
    rows = rows.sort_by("place")
    vantages, radii = (
        rows[name].drop_null().to_numpy() for name in ("vantage", "radius")
    )
    return VantageTree(
        rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), vantages, radii
    )
