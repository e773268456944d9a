"""End-to-end tests for the predefined corpus queries and the pipeline, run on a dataset's full tables."""

import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from courtform.llm import queries
from courtform.llm.tokenizing import resolve_tokenizer_path
from courtform.runtime import create_small_df
from tests.compare import assert_same_rows, to_row_tuples
from tests.llm import plain
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text


def column(dataset_dir, table_name, key_col, value_col):
    table = pq.read_table(os.path.join(dataset_dir, f"{table_name}.parquet"))
    return dict(sorted(zip(table[key_col].to_pylist(), table[value_col].to_pylist())))


@pytest.fixture(scope="module")
def texts(crawled_dataset):
    return {
        doc_id: text or ""
        for doc_id, text in column(
            crawled_dataset, "documents", "doc_id", "text"
        ).items()
    }


@pytest.fixture(scope="module")
def tokenize():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture
def run(spark, crawled_dataset):
    def run_and_check_schema(query, expected_schema):
        result_df = query(spark, crawled_dataset)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return to_row_tuples(result_df)

    return run_and_check_schema


def test_toxicity_is_accurate_on_held_out_labels(run, crawled_dataset, texts):
    rows = run(
        queries.toxicity_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    labels = column(crawled_dataset, "labels", "doc_id", "toxic")
    assert_same_rows(
        [row[:2] for row in rows],
        [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in texts],
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.92


def test_sentencepiece_round_trip_matches_reference(run, texts):
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (plain.id_bytes(ids), decoded.encode())
            ),
        )
        for doc_id, ids in zip(
            texts,
            reference_tokenizer.encode(
                list(texts.values()), add_bos=True, add_eos=True
            ),
        )
        for decoded in [reference_tokenizer.decode(ids)]
    ]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_same_rows(run(queries.sentence_piece_round_trip, schema), expected)


def test_packing_is_within_one_sequence_of_lower_bound(run, texts, tokenize):
    piece_schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    schema = f"{piece_schema}, sequence_id bigint, offset bigint"
    rows = run(queries.packed_sequences, schema)
    total_tokens = sum(len(tokenize(text)) + 1 for text in texts.values())
    assert sum(row[3] for row in rows) == total_tokens
    assert (
        plain.assert_gapless([(*row[5:], row[3]) for row in rows], 2048)
        <= total_tokens // 2048 + 2
    )


def test_repeated_passage_report_matches_brute_force(run, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), plain.without_repeats(texts.values(), 400)
        )
    ]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert_same_rows(run(queries.repeated_passage_report, schema), expected)


def test_embedding_neighbours_meet_recall_target(run, crawled_dataset):
    vectors = column(crawled_dataset, "embeddings", "vec_id", "embedding")
    ground_truth = {
        row[::2]
        for row in plain.nearest(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
    }
    rows = run(
        queries.embedding_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    assert len(rows) == len(ground_truth) and len(
        ground_truth & {row[::2] for row in rows}
    ) >= 0.9 * len(ground_truth)


def test_token_file_index_matches_reference(run, texts, tokenize):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*tokenize(text), 2]
        expected.append((doc_id, start, len(ids), plain.id_checksum(ids)))
        start += len(ids)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    assert_same_rows(run(queries.token_file_index, schema), expected)


def test_language_model_outperforms_exact_unigram_baseline_on_held_out_text(run, texts):
    counts_schema = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema = f"doc_id bigint, held_out boolean, {counts_schema}, base_score double, score double"
    rows = run(queries.language_model_scores, schema)
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n in texts]
    expected = [
        (*row, *baseline)
        for *row, baseline in zip(
            texts, held_out, plain.compute_unigram_scores(texts.values(), held_out)
        )
    ]
    assert_same_rows([row[:-1] for row in rows], expected, tolerance=1e-7)
    assert sum(row[-1] - row[-2] for row in rows if row[1]) > 0.1 * sum(
        row[2] for row in rows if row[1]
    )


def test_shard_manifest_has_stable_shards_and_contiguous_slots(run, texts):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = run(queries.shard_manifest, schema)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(new_shard in (shard, 8) for *_, shard, _, new_shard in rows)
    assert (
        plain.assert_gapless(
            [(shard, slot, 1) for *_, shard, slot, _ in rows], len(rows)
        )
        == 8
    )


def test_near_duplicate_components_match_brute_force(run, texts):
    rows = run(
        queries.near_duplicate_components,
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    )
    assert_same_rows(rows, plain.find_near_duplicate_groups(texts, 4))


def test_pipeline_applies_every_stage_and_preserves_clean_texts(
    spark, tokenize, tmp_path
):
    # 'zorglump' is a synthetic insult used only for testing.
    shared_passage, clean_docs = generate_text("passage", 51), {
        doc_id: generate_text(doc_id, 120) for doc_id in range(40)
    }
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 60)} zorglump zorglump"
        for doc_id in range(100, 112)
    }
    unique_prefixes = {
        doc_id: f"{generate_text(doc_id, 60)}{doc_id}" for doc_id in (202, 203)
    }
    other_docs = {
        200: clean_docs[0],
        201: f"{clean_docs[1]} again",
        204: None,
        205: "",
    } | {n: unique_prefixes[n] + shared_passage for n in unique_prefixes}
    clean_docs |= {
        None: generate_text("no id", 80),
        300: generate_text("long", 160_000),
    }
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in (clean_docs | toxic_docs | other_docs).items()
    ]
    tables = {
        "documents": (
            rows + rows[:3],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(10, 110)],
            "doc_id long, toxic int",
        ),
    }
    for name, rows_and_schema in tables.items():
        input_df = create_small_df(spark, *rows_and_schema).selectExpr(
            "*", *(f"1 AS {col_name}" for col_name in CONFLICTING_COLUMNS)
        )
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected_docs = clean_docs | unique_prefixes | {204: "", 205: ""}
    expected = [
        (doc_id, plain.id_checksum(ids[start : start + 2048]))
        for doc_id, text in expected_docs.items()
        for ids in [[*tokenize(text), 0]]
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids_crc32"),
        expected,
    )


def test_cleaning_stages_preserve_schema_on_empty_input(spark, crawled_dataset):
    docs_df = spark.read.parquet(f"{crawled_dataset}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, crawled_dataset)
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
