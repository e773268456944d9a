"""Best-fit bin packing of documents into training sequences, splitting only documents that exceed the sequence length.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows. The driver uses it to plan a single
packing for the whole corpus. Each piece is then assigned a position from its length and its row number among the
pieces of that length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    when,
)

from courtform.llm.bin_patterns import BinPattern, pack_histogram
from courtform.llm.ragged import Ragged, lengths_to_offsets, span_indexes
from courtform.llm.salting import with_group_row_number, unique_column_name
from courtform.llm.tasks import iter_text_chunks
from courtform.llm.tokenizing import compute_id_checksums, broadcast_tokenizer
from courtform.llm.workspace import materialize
from courtform.runtime import create_small_df

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_RUN_SCHEMA = (
    "size long, first long, stop long, sequence long, repeats long, offset long"
)


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    keep_ids: bool = False,
) -> DataFrame:
    """Split documents with ``chunk_documents``, then add ``sequence_id`` and ``offset`` with ``pack_pieces``."""
    pieces_df = materialize(
        chunk_documents(documents_df, tokenizer_path, end_id, capacity, keep_ids),
        "pieces",
    )
    return pack_pieces(pieces_df, capacity, ["doc_id", "piece", "ids_crc32"])


def chunk_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` and,
    if ``keep_ids`` is set, ``ids``. A null or empty text yields one piece containing only ``end_id``. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            ids = get_tokenizer().encode(texts).framed(after=[end_id])
            counts = -(-ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(ids)), counts)
            piece_idx = span_indexes(np.zeros_like(counts), counts)
            pieces = Ragged(
                ids.values,
                lengths_to_offsets(
                    np.minimum(ids.lengths[doc_idx] - piece_idx * capacity, capacity)
                ),
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": pieces.lengths,
                "ids_crc32": compute_id_checksums(pieces),
            }
            yield pa.record_batch(
                columns | ({"ids": pieces.to_lists()} if keep_ids else {})
            )

    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, key_cols: Sequence[str]
) -> DataFrame:
    """Pack pieces contiguously into sequences of at most ``capacity``, adding a 0-based ``sequence_id`` and ``offset``.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by a hash of ``key_cols``, so the
    result does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty
    input gives empty output. ``pieces_df`` is scanned three times.
    """
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    row_num_col = unique_column_name(pieces_df, "number")
    run_col = unique_column_name(pieces_df, "run")
    # Each planner step exhausts a length or a group of bins, so the number of runs is bounded in terms of the capacity.
    runs_df = create_small_df(
        pieces_df.sparkSession,
        _iter_pattern_runs(pack_histogram(histogram, capacity)),
        _RUN_SCHEMA,
    )
    runs_df = broadcast(runs_df.select(struct("*").alias(run_col)))
    run = col(run_col)
    index_in_run = col(row_num_col) - col(run_col)["first"]
    join_condition = (
        (col("length") == run["size"])
        & (index_in_run >= 0)
        & (col(row_num_col) < run["stop"])
    )
    position_cols = {
        "sequence_id": run["sequence"]
        + call_function("div", index_in_run, run["repeats"]),
        "offset": run["offset"] + index_in_run % run["repeats"] * run["size"],
    }
    joined_df = with_group_row_number(pieces_df, "length", key_cols, row_num_col).join(
        runs_df, join_condition
    )
    return joined_df.withColumns(position_cols).drop(row_num_col, run_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces packed with ``keep_ids`` into one unpadded ``ids`` array per ``sequence_id``.

    ``doc_ids`` and ``offsets`` give the start of each document's piece, for building attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_pattern_runs(patterns: Sequence[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one run per pattern and piece size: its range of piece row numbers and the position of its first piece."""
    assigned_counts, sequence_id = {}, 0
    for pattern in patterns:
        offset = 0
        for size, repeats in pattern.contents:
            first_row = assigned_counts.get(size, 0)
            assigned_counts[size] = first_row + repeats * pattern.bins
            yield size, first_row, assigned_counts[size], sequence_id, repeats, offset
            offset += repeats * size
        sequence_id += pattern.bins
