"""Exact substring deduplication (Lee et al., 2022), using the suffix arrays from ``suffix_index``.

The index identifies sampled suffixes that share a prefix. Each has a *segment*: the bytes around it that its windows of
``min_bytes`` cover. Identical segments are marked as repeated in full, which handles exact duplicates and the interior
of shared passages without reading the text. If a prefix has several distinct segments, one representative of each is
read, and the match is extended byte by byte in both directions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from courtform.llm.ragged import Ragged, iter_batch_ranges, find_run_starts
from courtform.llm.salting import (
    salted_semi_join,
    unique_column_name,
    with_group_aggregates,
)
from courtform.llm.suffix_index import (
    PREFIX_BYTES,
    TEXT_KEY,
    SuffixIndex,
    select_keyed_texts,
    sample_suffixes,
    text_key_columns,
)
from courtform.llm.tasks import rebatch_by_group
from courtform.llm.workspace import Workspace, materialize, workspace
from courtform.runtime import get_task_count

# A prefix group is extended in a single task if it has at most the average rows per task, clamped to these bounds.
GROUP_SIZE_BOUNDS = (256, 8_192)

_SPAN = "text_id long, text_hash int, start int, stop int"
_SUFFIXES_PER_STEP = 512


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, batches: int = 4
) -> DataFrame:
    """Add ``spans`` (the maximal runs of repeated bytes) and ``kept`` (the text's UTF-8 bytes with those removed).

    A byte is repeated if it is part of a substring of length ``min_bytes`` that also occurs at another position, in
    the same text or a different one. Overlapping occurrences count, every occurrence is removed, and substrings never
    cross text boundaries. Each row is a separate text, so duplicate rows match each other, and ids may be null. A null
    text is treated as empty. Existing ``spans`` and ``kept`` columns are overwritten, and empty input gives empty
    output. All rows are indexed incrementally; the number of ``batches`` does not affect the result.
    """
    spark = documents.sparkSession
    with workspace(spark, "suffix-index") as scratch:
        suffixes_df = sample_suffixes(documents, min_bytes).withColumn(
            "batch", pmod(F.hash("text_id"), batches)
        )
        suffixes_df, index = scratch.store(suffixes_df, ["batch"]), SuffixIndex(
            spark, scratch.folder, min_bytes
        )
        for batch_id in range(batches):
            index = index.add(
                suffixes_df.filter(col("batch") == batch_id).drop("batch")
            )
        return apply_span_removal(documents, repeated_spans(documents, index))


def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Strip the passages found by ``remove_repeated_spans`` from ``text``, leaving other columns unchanged.

    If ``min_words`` is set, shorter passages are also removed if they have at least that many words and half of
    ``min_bytes``. A character is removed entirely if any of its bytes is. Rows whose whole text is removed are dropped;
    rows whose text was already null or empty are kept.
    """
    row_col = unique_column_name(documents, "row")
    wrapped_df = documents.select("doc_id", "text", struct("*").alias(row_col))
    spans_df = remove_repeated_spans(
        wrapped_df, min_bytes // 2 if min_words else min_bytes
    )
    spans_df = spans_df.withColumn(
        "spans",
        _apply_to_bytes(
            lambda raw: _select_passage_spans(raw, min_bytes, min_words or 0)
        ),
    )
    has_spans = size("spans") > 0
    deduped_text = when(has_spans, _apply_to_bytes(_concat_span_gaps)).otherwise(
        col("text")
    )
    is_fully_removed = get("spans", 0)["stop"] - get("spans", 0)[
        "start"
    ] == octet_length("text")
    return (
        spans_df.filter(~has_spans | ~is_fully_removed)
        .select(col(row_col).withField("text", deduped_text).alias(row_col))
        .select(f"{row_col}.*")
    )


def repeated_spans(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the ``TEXT_KEY`` and sorted ``spans`` of each text with repeats. ``documents`` must be the indexed corpus."""
    with workspace(index.spark, "repeats") as scratch:
        prefixes_df = scratch.store(index.matched_prefixes())
        matched_df = scratch.store(
            salted_semi_join(
                index.suffixes(), prefixes_df, ["prefix"], ["text_id", "start"]
            )
        )
        location = struct(*TEXT_KEY, "start")
        aggregates = [
            F.sum("copies").alias("occurrences"),
            F.min(location).alias("first"),
        ]
        segments_df = matched_df.withColumn("prefix", xxhash64("prefix"))
        segments_df = with_group_aggregates(
            segments_df, ["prefix", "digest"], ["text_id", "start"], aggregates
        )
        segments_df = scratch.store(
            segments_df.withColumn("first", col("first") == location)
        )

        stop = col("start") + col("copies") * col("windows") + index.min_bytes - 1
        full_matches_df = segments_df.filter(col("occurrences") > 1).select(
            *TEXT_KEY, "start", stop.alias("stop")
        )
        partial_matches_df = _find_extended_matches(
            segments_df.filter("first"), documents, index.min_bytes, scratch
        )
        return materialize(
            _merge_spans(full_matches_df.union(partial_matches_df)), "repeated-spans"
        )


def apply_span_removal(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left-join the ``spans`` from ``repeated_spans`` to each row, and add the remaining bytes as ``kept``."""
    match_col = unique_column_name(documents, "found")
    join_condition = [
        key == col(match_col)[name] for key, name in zip(text_key_columns(), TEXT_KEY)
    ]
    joined_df = documents.join(
        spans_df.select(struct("*").alias(match_col)).hint("merge"),
        join_condition,
        "left",
    )
    with_spans_df = joined_df.withColumn(
        "spans", coalesce(col(match_col)["spans"], array())
    ).drop(match_col)
    return with_spans_df.withColumn(
        "kept", _apply_to_bytes(_concat_span_gaps).cast("binary")
    )


def _find_extended_matches(
    distinct_df: DataFrame, documents: DataFrame, min_bytes: int, scratch: Workspace
) -> DataFrame:
    """Return the spans of windows shared by distinct segments with the same prefix."""
    aggregates = [count("*").alias("size")]
    candidates_df = scratch.store(
        with_group_aggregates(
            distinct_df, ["prefix"], ["digest"], aggregates, col("size") > 1
        )
    )
    lower_bound, upper_bound = GROUP_SIZE_BOUNDS
    max_group_size = min(
        max(
            candidates_df.count() // get_task_count(documents.sparkSession), lower_bound
        ),
        upper_bound,
    )

    segment_list = collect_list(
        struct("prefix", "size", "start", "windows", "lead")
    ).alias("wanted")
    row_num = row_number().over(Window.partitionBy(*TEXT_KEY).orderBy(*TEXT_KEY))
    texts_df = (
        select_keyed_texts(documents)
        .select(*TEXT_KEY, _text_as_binary().alias("raw"), row_num.alias("copy"))
        .filter("copy = 1")
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _extract_stretch_bytes(batch, min_bytes)

    schema = "text_id long, text_hash int, prefix long, size long, start int, windows int, lead int, bytes binary"
    joined_df = texts_df.join(
        candidates_df.groupBy(*TEXT_KEY).agg(segment_list), TEXT_KEY
    )
    segments_df = scratch.store(joined_df.mapInArrow(extract_segments, schema))

    def extend_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "prefix"):
            offsets = np.append(find_run_starts(batch["prefix"].to_numpy()), len(batch))
            for start, stop in iter_batch_ranges(offsets, _SUFFIXES_PER_STEP):
                yield _extend_matches(
                    batch.slice(offsets[start], offsets[stop] - offsets[start]),
                    min_bytes,
                )

    small_groups_df = (
        segments_df.filter(col("size") <= max_group_size)
        .repartition("prefix")
        .sortWithinPartitions("prefix")
    )
    return small_groups_df.mapInArrow(extend_groups, _SPAN).union(
        _find_window_matches(
            segments_df.filter(col("size") > max_group_size), min_bytes, scratch
        )
    )


def _extract_stretch_bytes(texts: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    raw = Ragged.from_texts(texts["raw"])
    segments = pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
    text_idx = texts["wanted"].value_parent_indices()
    starts = raw.offsets[text_idx.to_numpy()] + segments["start"].to_numpy()
    stops = starts + segments["windows"].to_numpy() + min_bytes - 1
    segment_bytes = pa.array(
        [raw.values[start:stop].tobytes() for start, stop in zip(starts, stops)],
        pa.binary(),
    )
    keys = {name: texts[name].take(text_idx) for name in TEXT_KEY}
    return pa.record_batch(
        keys
        | dict(zip(segments.column_names, segments.columns))
        | {"bytes": segment_bytes}
    )


def _extend_matches(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the spans of repeated windows in ``segments``, which must contain complete prefix groups.

    Two windows that start ``d`` bytes before their suffixes are equal if the suffixes match for the rest of the window
    and the ``d`` preceding bytes also match. Column ``d`` of each matrix corresponds to that window.
    """
    raw = Ragged.from_texts(segments["bytes"])
    lead = segments["lead"].to_numpy()
    contexts = np.lib.stride_tricks.sliding_window_view(
        np.pad(raw.values, min_bytes), min_bytes
    )
    suffix_offsets = raw.offsets[:-1] + lead
    distances = np.arange(min_bytes - PREFIX_BYTES + 1)
    forward_classes = _assign_prefix_classes(
        contexts[suffix_offsets + min_bytes], min_bytes - distances
    )
    backward_classes = _assign_prefix_classes(contexts[suffix_offsets, ::-1], distances)
    window_offsets = lead[:, None] - distances
    in_bounds = (window_offsets >= 0) & (
        window_offsets < segments["windows"].to_numpy()[:, None]
    )

    window_keys = (
        (forward_classes * len(raw) + backward_classes) * len(distances) + distances
    )[in_bounds]
    order = np.argsort(window_keys)
    duplicate_idx = np.flatnonzero(np.diff(window_keys[order]) == 0)
    is_duplicate = np.zeros(len(window_keys), bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx + 1]] = True
    repeat_mask = np.zeros(in_bounds.shape, bool)
    repeat_mask[in_bounds] = is_duplicate

    rows, run_bounds = np.nonzero(np.diff(repeat_mask, prepend=False, append=False))
    rows, min_dist, max_dist = rows[::2], run_bounds[::2], run_bounds[1::2] - 1
    suffix_pos = (segments["start"].to_numpy() + lead)[rows]
    spans = {
        "start": (suffix_pos - max_dist).astype(np.int32),
        "stop": (suffix_pos - min_dist + min_bytes).astype(np.int32),
    }
    return pa.record_batch(
        {name: segments[name].take(rows) for name in TEXT_KEY} | spans
    )


def _assign_prefix_classes(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return equivalence class ids: two rows have the same id in column ``j`` if their first ``lengths[j]`` bytes match.

    The rows are sorted, and a new class starts wherever the longest common prefix (LCP) of adjacent rows is too short.
    """
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").reshape(-1))
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    classes = np.zeros((len(strings), len(lengths)), np.int64)
    classes[order[1:]] = np.cumsum(lcp[:, None] < lengths, axis=0)
    return classes


def _find_window_matches(
    segments_df: DataFrame, min_bytes: int, scratch: Workspace
) -> DataFrame:
    """Return the spans of repeated windows for skewed prefixes too large for one task, by shuffling on the window hash."""
    exploded_df = segments_df.select(
        "*", explode(sequence(lit(0), col("windows") - 1)).alias("shift")
    )
    window_hash = xxhash64(substring("bytes", col("shift") + 1, min_bytes)).alias(
        "window"
    )
    windows_df = exploded_df.select(
        *TEXT_KEY, (col("start") + col("shift")).alias("start"), "prefix", window_hash
    )
    duplicate_keys_df = scratch.store(
        windows_df.groupBy("prefix", "window").count().filter(col("count") > 1)
    )
    duplicates_df = salted_semi_join(
        windows_df, duplicate_keys_df, ["prefix", "window"], ["text_id", "start"]
    )
    return duplicates_df.select(
        *TEXT_KEY, "start", (col("start") + min_bytes).alias("stop")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping and adjacent spans, and collect them into a sorted array."""
    window_spec = Window.partitionBy(*TEXT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    merged_df = flagged_df.withColumn(
        "start", F.max(when(col("opens"), col("start"))).over(window_spec)
    )
    merged_df = merged_df.groupBy(*TEXT_KEY, "start").agg(F.max("stop").alias("stop"))
    return merged_df.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _apply_to_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the text's bytes, wrapped in an array so they are evaluated once rather than once per span."""
    return transform(array(_text_as_binary()), func)[0]


def _concat_span_gaps(raw: Column) -> Column:
    starts = array_prepend("spans.stop", 0)
    stops = array_append("spans.start", F.length(raw))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(raw, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "")


def _select_passage_spans(raw: Column, min_bytes: int, min_words: int) -> Column:
    """Keep spans with at least ``min_bytes`` bytes or ``min_words`` words, expanded to UTF-8 character boundaries."""

    def is_long_enough(span: Column) -> Column:
        length = span["stop"] - span["start"]
        word_count = regexp_count(
            substring(raw, span["start"] + 1, length).cast("string"), lit(r"\S+")
        )
        return (length >= min_bytes) | (word_count >= min_words)

    def find_char_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(3)]
        boundaries = [
            when(~substring(raw, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ]
        return coalesce(*boundaries, offset + 3 * step)

    def expand_span(span: Column) -> Column:
        return struct(
            find_char_boundary(span["start"], -1).alias("start"),
            find_char_boundary(span["stop"], 1).alias("stop"),
        )

    return transform(F.filter("spans", is_long_enough), expand_span)
