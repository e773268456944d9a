"""Read and write directories with one file per page, the usual output format of crawlers.

Spark's built-in file sources skip empty files and names that begin with '_' or '.', all of which can be valid pages.
The files are therefore opened on executors with PyArrow, which supports mounted directories, HDFS and object stores.
"""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from courtform.functions.urls import is_box_score_file, is_schedule_file
from courtform.layout import BOX_SCORE, SCHEDULE
from courtform.runtime import checkpoint_to_shared_folder, create_small_df
from courtform.sources.tables import as_uri

_FILES_PER_BATCH = 1_000
_FILES_PER_TASK = 10_000


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the schedule and box-score directories non-recursively into ``kind``, ``name``, ``saved_at`` and ``html``."""
    uri = as_uri(spark, root)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for kind in (kind for batch in batches for kind in batch["kind"].to_pylist()):
            for names in batched(
                _list_file_names(filesystem, f"{base_path}/{kind}"), _FILES_PER_BATCH
            ):
                yield pa.record_batch({"kind": [kind] * len(names), "name": names})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_text(path: str) -> str:
            with filesystem.open_input_stream(path, compression=None) as file:
                return file.readall().decode(errors="replace")

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                files = batch.slice(start, _FILES_PER_BATCH)
                paths = [
                    f"{base_path}/{file['kind']}/{file['name']}"
                    for file in files.to_pylist()
                ]
                mtimes = pa.array(
                    [info.mtime for info in filesystem.get_file_info(paths)],
                    pa.timestamp("us", "UTC"),
                )
                yield files.append_column("saved_at", mtimes).append_column(
                    "html", pa.array(map(read_text, paths))
                )

    listing_schema = "kind string, name string"
    listing_df = create_small_df(
        spark, [(SCHEDULE,), (BOX_SCORE,)], "kind string"
    ).mapInArrow(list_files, listing_schema)
    name_col = col("name")
    is_page = when(col("kind") == SCHEDULE, is_schedule_file(name_col)).otherwise(
        is_box_score_file(name_col)
    )
    page_files_df = checkpoint_to_shared_folder(listing_df.filter(is_page))
    num_partitions = max(
        page_files_df.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return page_files_df.repartition(num_partitions, "name").mapInArrow(
        read_files, f"{listing_schema}, saved_at timestamp, html string"
    )


def write_page_files(pages_df: DataFrame, root: str) -> int:
    """Write each page to ``root/kind/name`` and return the page count. Task retries are idempotent.

    Raises ``ValueError`` before writing anything if a page name is not a valid file name, such as '' or '..'.
    """
    is_invalid_name = isnull("name") | col("name").rlike(r"\A\.{0,2}\z|[/\x00]")
    invalid_count, example = (
        pages_df.filter(is_invalid_name).agg(count("*"), F.max("name")).first()
    )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pages have names that cannot be file names, such as {example!r}"
        )
    uri = as_uri(pages_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for kind in batch["kind"].unique().to_pylist():
                filesystem.create_dir(f"{base_path}/{kind}")
            for kind, name, html in zip(*batch.columns, strict=True):
                with filesystem.open_output_stream(
                    f"{base_path}/{kind}/{name}", compression=None
                ) as file:
                    file.write(html.as_py().encode())
            yield batch.select(["kind"])

    return (
        pages_df.select("kind", "name", "html")
        .mapInArrow(write_files, "kind string")
        .count()
    )


def _list_file_names(filesystem: fs.FileSystem, folder: str) -> Iterator[str]:
    """Yield file names non-recursively. Local directories are listed lazily; PyArrow lists other stores eagerly."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        entries = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        yield from (entry.base_name for entry in entries if entry.is_file)
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
