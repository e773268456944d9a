"""Tests for the range coder and token files. Some blocks are deliberately corrupted."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtform.llm.range_coder import (
    MAX_ALPHABET_SIZE,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from courtform.llm.token_files import read_token_files, write_token_files
from courtform.llm.tokenizing import resolve_tokenizer_path
from courtform.runtime import session_setting
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3) | st.integers(0, 60_000), max_size=40))
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(0)
    skewed_ids = rng.choice([5, 6, 7, 40_000], 200_001, p=[0.5, 0.25, 0.125, 0.125])
    # The periods are not multiples of the lane length, so lanes can benefit from each other's statistics.
    first_order_ids = np.tile(rng.permutation(4001), 50)
    # Each ID has eight successors here, so predicting the next ID requires the previous two.
    second_order_ids = np.tile(
        np.concatenate([rng.permutation(503) for _ in range(8)]), 50
    )
    assert bits_per_id(skewed_ids) < 2.4
    assert bits_per_id(first_order_ids) < 1.5
    assert bits_per_id(second_order_ids) < 1.5
    assert bits_per_id(np.zeros(100_000, np.int32)) < 0.3
    assert 19 <= bits_per_id(rng.integers(MAX_ALPHABET_SIZE, size=100_000)) < 21


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(3000) % 700)
    bit_flipped = block[:200] + bytes([block[200] ^ 1]) + block[201:]
    flipped_with_valid_crc = bit_flipped[:-4] + zlib.crc32(bit_flipped[:-4]).to_bytes(
        4, "little"
    )
    for corrupt_block in (b"", block[:-1], bit_flipped, flipped_with_valid_crc):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="Ids must lie"):
        encode_block(np.array([-1]))


def test_files_store_edge_case_long_and_duplicate_documents_in_id_order(
    spark, corpus, tmp_path
):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    output_path = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 160_000),
        *(generate_text(seed, 50) for seed in range(30)),
        "twice",
        "twice",
    ]
    doc_ids = [None, -5, *range(len(texts) - 4), 2**40, 2**40]
    expected = []
    start = 0
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in zip(doc_ids, texts):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), plain.id_checksum(ids), ids))
        start += len(ids)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_files(
            corpus(texts[::-1], doc_ids[::-1]),
            output_path,
            tokenizer_path,
            end_id=2,
            block_ids=600,
        )

    assert_same_rows(read_token_files(spark, output_path), expected)
    filtered_df = read_token_files(
        spark, output_path, keep_ids=False, id_range=(20, 22)
    )
    assert_same_rows(
        filtered_df, [row[:-1] for row in expected if row[0] in (20, 21, 22)]
    )
    blocks_per_file = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert (
        len(blocks_per_file) > 1
        and [
            doc_id for blocks in blocks_per_file for block in blocks for doc_id in block
        ]
        == doc_ids
    )


def test_empty_input_writes_empty_files(spark, corpus, tmp_path):
    write_token_files(
        corpus([]),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
