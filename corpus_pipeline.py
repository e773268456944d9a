"""Build training sequences from raw documents: remove toxic text, near-duplicates and repeated passages, then pack.

Run with ``spark-submit corpus_pipeline.py DATASET OUTPUT``. The dataset is a directory with ``documents.parquet`` and
``labels.parquet``. Every stage processes texts of any length without truncation and returns empty output for empty
input. The first three stages pass all other columns through unchanged, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from courtform.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from courtform.llm.queries import build_training_sequences
from courtform.llm.repeated_passages import drop_repeated_passages
from courtform.llm.toxicity import drop_toxic, train_toxicity
from courtform.llm.workspace import materialize, workspace
from courtform.runtime import build_session, spread
from courtform.sources.datasets import table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the dataset's labels.

    Rows are classified independently, including duplicates. Null text is treated as empty, and null labels are ignored.
    """
    return drop_toxic(docs, train_toxicity(docs, table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80 percent similar.

    Each group keeps the document with the smallest id, and duplicate rows are collapsed into one. Rows with null or
    empty text, or a null id, are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words_per_shingle=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 50 words or 400 bytes, and recompute ``n_chars``.

    Every occurrence is removed, and rows left with no text (such as duplicate rows with a long text) are dropped. Rows
    whose input text is null or empty are kept, and null ids get no special handling.
    """
    deduplicated_df = drop_repeated_passages(docs, min_bytes=400, min_words=50)
    return deduplicated_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token sequence.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields a single chunk
    containing only the end-of-document token.
    """
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet for the next stage to read."""
    docs = spread(table(spark, sf_dir, "documents"), "doc_id")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("dataset")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset).write.parquet(arguments.output)
