"""Helpers for running the operators' NumPy code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from courtform.llm.ragged import Ragged, find_run_starts

CHUNK_BYTES = 1 << 20


def make_text_udf(
    func: Callable[[Ragged], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on the bytes of whole texts, in chunks of about 1 MiB.

    Null texts are passed as empty texts.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in Ragged.from_texts(texts).chunks(CHUNK_BYTES)]
        )

    return arrow_udf(process_batch, return_type)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield batch slices holding about 1 MiB of ``text``, each paired with the bytes of its texts."""
    for batch in batches:
        offset = 0
        for texts in Ragged.from_texts(batch["text"]).chunks(CHUNK_BYTES):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group is split across batches. Groups must be small."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        if last_group_start := int(find_run_starts(combined[key].to_numpy())[-1]):
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def broadcast_lazy_singleton[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a lazy getter for ``factory(*args)``, cached per worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_instance
