"""Tests for sharding with jump consistent hashing."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from courtform.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.compare import assert_same_rows, to_row_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.plain import group_by


def reference_shard_for_key(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    keys = [
        0,
        1,
        -1,
        -(2**63),
        *np.random.default_rng(0).integers(-(2**63), 2**63, 2000).tolist(),
    ]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_shard_for_key(key % 2**64, shards) for key in keys
    ]


def test_adding_shards_moves_proportional_share_of_keys_to_new_shards_only(spark):
    moves = (
        find_shard_moves(spark.range(50_000), 8, 10, key="id")
        .groupBy("shard", "new_shard")
        .count()
        .collect()
    )
    assert {row[:2] for row in moves} == {
        (old, new) for old in range(8) for new in (8, 9)
    }
    assert [row["count"] for row in moves] == pytest.approx(
        [50_000 / 80] * 16, rel=0.15
    )


def test_slots_are_contiguous_with_null_and_duplicate_keys(corpus):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), *["same"] * 290]
    rows = assign_shards(corpus(texts, [None, None, 7, 7, 7, *range(295)]), 8).collect()
    rows_by_shard = group_by(rows, lambda row: row.shard)
    assert (
        sorted(rows_by_shard) == list(range(8))
        and len(rows) == len(texts)
        and {row.part for row in rows} == {"theirs"}
    )
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == 296
    assert assign_shards(corpus([]), 8).isEmpty()


def test_hot_key_stays_in_one_shard(spark):
    df = spark.range(900).withColumn("source", when(col("id") % 3 > 0, col("id")))
    hot_key_rows = (
        assign_shards(df, 4, key="source", row_id="id")
        .filter("source IS NULL")
        .collect()
    )
    assert (
        len({row.shard for row in hot_key_rows}) == 1
        and len({row.slot for row in hot_key_rows}) == 300
    )


def test_written_shards_are_independent_of_key_type(spark, tmp_path):
    write_shards(spark.range(200), str(tmp_path / "shards"), 3, key="id")
    expected_df = spark.range(200).select("id", shard_for_key(col("id").cast("int"), 3))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), to_row_tuples(expected_df)
    )
