"""Queries that run the corpus operators on a dataset's ``documents``, ``labels`` and ``embeddings`` with standard settings.

Texts and token ids are reported as digests, so runs can be compared without storing another copy of the corpus.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from courtform.llm.language_model import score_documents
from courtform.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from courtform.llm.neighbours import build_index, find_nearest_neighbours
from courtform.llm.packing import pack_documents
from courtform.llm.ragged import Ragged
from courtform.llm.repeated_passages import remove_repeated_spans
from courtform.llm.sentence_pieces import SentencePieceCodec
from courtform.llm.sharding import assign_shards, shard_for_key
from courtform.llm.tasks import struct_array
from courtform.llm.token_files import read_token_files, write_token_files
from courtform.llm.tokenizing import resolve_tokenizer_path
from courtform.llm.toxicity import train_toxicity, with_toxicity
from courtform.runtime import new_scratch_path, spread
from courtform.sources.datasets import table

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 8
SEARCH_RELAXATION = 3.0


def load_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the id and text of every document, partitioned to use all cores."""
    return spread(table(spark, dataset, "documents").select("doc_id", "text"), "doc_id")


def hash_fold(num_folds: int) -> Column:
    """Deterministically assign each document to one of ``num_folds`` folds, for train/holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds


def toxicity_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the ``held_out`` fold (one of four)."""
    documents_df = load_documents(spark, dataset)
    is_held_out = hash_fold(4) == 2
    model = train_toxicity(
        documents_df, table(spark, dataset, "labels").filter(~is_held_out)
    )
    return with_toxicity(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        load_documents(spark, dataset),
        SimilarityConfig(words_per_shingle=4, percent=80),
    )


def repeated_passage_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_spans(
        table(spark, dataset, "documents"), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained without the ``held_out`` fold (one of five)."""
    return score_documents(
        table(spark, dataset, "documents"), held_out=hash_fold(5) == 1
    )


def embedding_neighbours(spark: SparkSession, dataset: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings_df = table(spark, dataset, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % 50 == 0)
    return find_nearest_neighbours(
        build_index(embeddings_df), queries_df, count=5, relaxation=SEARCH_RELAXATION
    )


def sentence_piece_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    get_model = codec.model

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        ids = Ragged.from_lists(id_lists)
        return struct_array(
            n_tokens=ids.lengths,
            ids_sha256=[hashlib.sha256(row.astype("<u4")).hexdigest() for row in ids],
            decoded_sha256=[
                hashlib.sha256(text).hexdigest()
                for text in Ragged.from_texts(get_model().decode(ids))
            ],
        )

    digests_df = load_documents(spark, dataset).select(
        "doc_id", compute_digests(codec.encode("text")).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def build_training_sequences(documents_df: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, ending each with token id 0, and return every piece's position."""
    packed_df = pack_documents(
        documents_df, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0, capacity=2048
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack the dataset's documents into 2,048-token sequences and return every piece's position."""
    return build_training_sequences(load_documents(spark, dataset))


def token_file_index(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the corpus as range-coded token files, then read back each document's location and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        table(spark, dataset, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output_dir, keep_ids=False)


def shard_manifest(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after a ninth is added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = table(spark, dataset, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(sizes_df, NUM_SHARDS).select(
        *sizes_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard")
    )
