"""Read and write a tokenized corpus as files of range-coded blocks, sorted by ``doc_id``.

Each file covers one ``doc_id`` range. Parquet is only the container format: each row holds one ``range_coder`` block
and the list of its documents. This provides Spark's commit protocol on any file system and lets readers skip blocks
by ``doc_id``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from courtform.llm.ragged import Ragged, lengths_to_offsets
from courtform.llm.range_coder import CorruptBlockError, decode_block, encode_block
from courtform.llm.tasks import iter_text_chunks
from courtform.llm.tokenizing import compute_id_checksums, broadcast_tokenizer
from courtform.runtime import broadcast_if_small

BLOCK_SCHEMA = (
    "part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, lengths array<long>, block binary"
)
# Blocks are already compressed, and small row groups keep a reader from loading many of them at once.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to ``path``, which must not exist.

    A block holds whole documents totaling about ``block_ids`` tokens; a longer document gets its own block. Null or
    empty text is written as just ``end_id``. Rows are not deduplicated. Null ``doc_id`` values sort first, and ties are
    broken by a hash of the text. Other columns are ignored, and empty input produces files with no blocks.
    """
    get_tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["doc_id"], get_tokenizer().encode(texts))
            for batch, texts in iter_text_chunks(batches)
        )
        token_offset = 0
        for doc_ids, text_token_ids in _rebatch_documents(chunks, block_ids):
            token_ids = text_token_ids.framed(after=[end_id])
            yield _build_block_row(
                TaskContext.get().partitionId(), token_offset, doc_ids, token_ids
            )
            token_offset += len(token_ids.values)

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    blocks_df = texts_df.orderBy(*sort_keys).mapInArrow(encode_partition, BLOCK_SCHEMA)
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession,
    path: str,
    keep_ids: bool = True,
    id_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Decode all documents, or only those in the inclusive ``id_range``. A corrupt block raises an error.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, ``ids_crc32`` (a checksum
    of the decoded token ids) and, if ``keep_ids`` is set, ``ids``.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file, so the unpartitioned window stays small.
    parts_df = blocks_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts_df = parts_df.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("part_start"),
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            token_ids = Ragged(
                decode_block(row["block"].as_py()),
                lengths_to_offsets(row["lengths"].values.to_numpy()),
            )
            if token_ids.offsets[-1] != len(token_ids.values):
                raise CorruptBlockError(
                    "The block does not match its list of documents"
                )
            columns = {
                "part": np.full(len(token_ids), row["part"].as_py(), np.int32),
                "doc_id": row["doc_ids"].values,
                "start": row["start_in_part"].as_py() + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids_crc32": compute_id_checksums(token_ids),
            }
            yield pa.record_batch(
                columns | ({"ids": token_ids.to_lists()} if keep_ids else {})
            )

    if id_range:
        blocks_df = blocks_df.filter(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )
    schema = (
        "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * keep_ids
    )
    decoded_df = blocks_df.mapInArrow(decode_partition, schema).join(
        broadcast_if_small(parts_df), "part"
    )
    documents_df = decoded_df.withColumn(
        "start", col("part_start") + col("start")
    ).drop("part", "part_start")
    return (
        documents_df.filter(col("doc_id").between(*id_range))
        if id_range
        else documents_df
    )


def _rebatch_documents(
    chunks: Iterable[tuple[pa.Array, Ragged]], block_ids: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Regroup chunks of documents into batches of about ``block_ids`` tokens."""
    doc_id_buffer = []
    token_buffer = []
    buffered_count = 0
    for chunk_doc_ids, chunk in chunks:
        offset = 0
        for subchunk in chunk.chunks(block_ids):
            token_count = len(subchunk.values) + len(subchunk)
            if token_buffer and buffered_count + token_count > block_ids:
                yield pa.concat_arrays(doc_id_buffer), Ragged.stack(token_buffer)
                doc_id_buffer = []
                token_buffer = []
                buffered_count = 0
            doc_id_buffer.append(chunk_doc_ids.slice(offset, len(subchunk)))
            token_buffer.append(subchunk)
            offset = offset + len(subchunk)
            buffered_count = buffered_count + token_count
    if token_buffer:
        yield pa.concat_arrays(doc_id_buffer), Ragged.stack(token_buffer)


def _build_block_row(
    partition_id: int, token_offset: int, doc_ids: pa.Array, token_ids: Ragged
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "start_in_part": [token_offset],
            "n_tokens": [len(token_ids.values)],
            "first_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
            "last_doc_id": pa.array([pc.max(doc_ids)], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays([0, len(token_ids)], doc_ids),
            "lengths": pa.ListArray.from_arrays([0, len(token_ids)], token_ids.lengths),
            "block": [encode_block(token_ids.values)],
        }
    )
