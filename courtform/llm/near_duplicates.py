"""MinHash near-duplicate detection: fast similarity sketches, LSH banding, and exact verification on the full sets.

Candidate pairs within a bucket are never enumerated. Buckets are resolved in steps that each cost about one scan:

1. Documents with identical shingle sets are collapsed to one representative.
2. Members with too many shingles found in no other candidate cannot reach the threshold and are pruned. This empties
   the large buckets caused by shared boilerplate.
3. Each member is compared with its bucket's *pivot*, the member with the fewest exclusive shingles. This connects
   clusters of near duplicates.
4. If a bucket still spans several components, the members outside its main component are compared with all members,
   in tiles of bounded size. A tile emits at most one edge per document.

No step loses connectivity, so the result is the same as verifying every pair that shares a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from courtform.llm import sketches
from courtform.llm.components import connected_components
from courtform.llm.ragged import Ragged, find_run_starts
from courtform.llm.salting import (
    salted_lookup_join,
    unique_column_name,
    with_group_aggregates,
)
from courtform.llm.tasks import struct_array, make_text_udf, rebatch_by_group
from courtform.llm.workspace import Workspace, materialize, workspace
from courtform.runtime import filter_by_keys

_SHINGLES_PER_TILE_PLACE = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two texts match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, LSH misses a pair at exactly 80 percent similarity less than once in ten million times.
    ``tile_side`` only affects task size: it is the number of documents per tile side, reduced for long documents.
    """

    words_per_shingle: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 4
    tile_side: int = 256


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields a single
    shingle. A null or blank text has no shingles and matches nothing. Rows with a null id are excluded. If several rows
    share an id, the one with the greatest text hash is used. Other columns are ignored. Empty input returns an empty
    result.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    with workspace(documents.sparkSession, "near-duplicates") as ws:
        sketched = ws.store(_compute_sketches(texts, config))
        min_id_agg = [F.min("doc_id").alias("first")]
        classes = ws.store(
            with_group_aggregates(
                sketched.drop("buckets"), ["digest"], ["doc_id"], min_id_agg
            )
        )
        members = ws.store(_get_shared_bucket_members(sketched, classes))
        shingle_sets = ws.store(
            _compute_shingle_sets(
                texts, filter_by_keys(classes, members.select("doc_id")), config
            )
        )

        members = ws.store(
            _assign_pivots(
                members, ws.store(_count_exclusive_shingles(shingle_sets)), config
            )
        )
        roots = connected_components(
            _find_pivot_links(members, shingle_sets, config), ws
        )
        tiles = ws.store(_tile_unresolved_buckets(members, roots, config, ws))
        if not tiles.isEmpty():
            roots = connected_components(
                roots.union(_tile_links(tiles, shingle_sets, config)), ws
            )
        return materialize(_label_components(classes, roots), "near-duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, unchanged, for the smallest ``doc_id`` in each group. Rows with a null id are all kept."""
    kept_ids = near_duplicate_groups(documents, config).filter("kept").select("doc_id")
    row_number_col = unique_column_name(documents, "copy")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text").desc())
    )
    unique_docs = documents.withColumn(row_number_col, row_number).filter(
        col(row_number_col) == 1
    )
    deduplicated = unique_docs.join(
        kept_ids, unique_docs["doc_id"] == kept_ids["doc_id"], "left_semi"
    ).drop(row_number_col)
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``text_hash``, shingle count, shingle set ``digest`` and LSH ``buckets``."""

    def sketch_chunk(chunk: Ragged) -> pa.Array:
        shingle_sets = sketches.build_shingle_sets(chunk, config.words_per_shingle)
        signatures = sketches.fast_similarity_sketches(
            shingle_sets, config.bands * config.rows_per_band
        )
        return struct_array(
            n_shingles=shingle_sets.lengths,
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            buckets=sketches.compute_lsh_buckets(signatures, config.bands).to_lists(),
        )

    sketch = make_text_udf(
        sketch_chunk, "n_shingles long, digest binary, buckets array<long>"
    )("text")
    sketched = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), sketch.alias("sketch")
    )
    dedup_aggs = [
        F.max("text_hash").alias("text_hash"),
        max_by("sketch", "text_hash").alias("sketch"),
    ]
    return (
        sketched.groupBy("doc_id")
        .agg(*dedup_aggs)
        .select("doc_id", "text_hash", "sketch.*")
    )


def _get_shared_bucket_members(sketched: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the ``bucket`` and ``doc_id`` of representatives in buckets with more than one member."""
    representatives = classes.filter(
        (col("doc_id") == col("first")) & (col("n_shingles") > 0)
    )
    members = sketched.join(representatives, "doc_id", "left_semi").select(
        explode("buckets").alias("bucket"), "doc_id"
    )
    candidates = with_group_aggregates(
        members, ["bucket"], ["doc_id"], [count("*").alias("size")], col("size") > 1
    )
    return candidates.drop("size")


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_chunk(chunk: Ragged) -> pa.Array:
        return (
            sketches.build_shingle_sets(chunk, config.words_per_shingle)
            .viewed_as(np.int64)
            .to_lists()
        )

    filtered = filter_by_keys(
        texts.withColumn("text_hash", xxhash64("text")),
        candidates.select("doc_id", "text_hash"),
    )
    return filtered.select(
        "doc_id", make_text_udf(shingle_chunk, "array<long>")("text").alias("shingles")
    )


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and ``own``, the number of its shingles that appear in no other set."""
    exploded = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    doc_freqs = exploded.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    exclusive_counts = (
        doc_freqs.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    sizes = shingle_sets.select("doc_id", size("shingles").cast("long").alias("size"))
    return sizes.join(exclusive_counts, "doc_id", "left").fillna(0, ["own"])


def _assign_pivots(
    members: DataFrame, exclusive_counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune members that cannot match and add each bucket's ``pivot``, the member with the fewest exclusive shingles.

    Pruning uses an upper bound on Jaccard similarity: a member's exclusive shingles are never in the intersection, and
    those of the other document always add to the union.
    """
    max_overlap_x100 = 100 * (col("size") - col("own"))
    candidates = members.join(
        exclusive_counts.filter(max_overlap_x100 >= config.percent * col("size")),
        "doc_id",
    )
    pivot_agg = F.min(struct("own", "doc_id")).alias("typical")
    with_pivots = with_group_aggregates(candidates, ["bucket"], ["doc_id"], [pivot_agg])
    eligible = with_pivots.filter(
        max_overlap_x100 >= config.percent * (col("size") + col("typical.own"))
    )
    return eligible.select(
        "bucket", "doc_id", "size", col("typical.doc_id").alias("pivot")
    ).filter("doc_id != pivot")


def _find_pivot_links(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        left_sets = Ragged.from_lists(left)
        right_sets = Ragged.from_lists(right)
        overlap = sketches.pairwise_intersection_sizes(left_sets, right_sets)
        return pa.array(
            sketches.meets_jaccard_threshold(
                overlap, left_sets.lengths, right_sets.lengths, config.percent
            )
        )

    pairs = members.select("doc_id", "pivot").distinct()
    pairs = salted_lookup_join(
        pairs, shingle_sets.toDF("pivot", "pivot_shingles"), ["pivot"], ["doc_id"]
    ).join(shingle_sets, "doc_id")
    return pairs.select(
        "doc_id",
        when(are_similar("shingles", "pivot_shingles"), col("pivot")).alias("pivot"),
    )


def _tile_unresolved_buckets(
    members: DataFrame, roots: DataFrame, config: SimilarityConfig, ws: Workspace
) -> DataFrame:
    """Split the buckets that span several components into grids of comparison tiles.

    Members outside a bucket's main component form the rows of its grid, and all members form the columns. Each member
    outside the main component therefore shares at least one tile with every other member.
    """
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = ws.store(
        with_roots.select(
            "bucket", "doc_id", "size", coalesce("root", "doc_id").alias("root")
        )
    )
    slots = least(ceil(col("size") / _SHINGLES_PER_TILE_PLACE), lit(config.tile_side))
    grids = (
        with_roots.groupBy("bucket", "root")
        .agg(F.sum(slots).alias("places"))
        .groupBy("bucket")
        .agg(
            F.max(struct("places", "root"))["root"].alias("main"),
            ceil((F.sum("places") - F.max("places")) / config.tile_side).alias("rows"),
            ceil(F.sum("places") / config.tile_side).alias("columns"),
        )
    )
    unresolved = salted_lookup_join(
        with_roots, grids.filter(col("rows") > 0), ["bucket"], ["doc_id"]
    )
    row_index = when(col("root") != col("main"), pmod(xxhash64("doc_id"), "rows"))
    assigned = unresolved.withColumns(
        {"row": row_index, "column": pmod(xxhash64("doc_id"), "columns")}
    )
    num_columns = col("columns")
    num_cells = col("rows") * col("columns")
    column_cells = sequence(col("column"), num_cells - 1, num_columns)
    row_cells = sequence(
        col("row") * num_columns, col("row") * num_columns + num_columns - 1
    )
    exploded = assigned.withColumn(
        "cell", explode(array_union(column_cells, coalesce(row_cells, column_cells)))
    )
    return exploded.select(
        xxhash64("bucket", "cell").alias("tile"),
        "doc_id",
        "root",
        floor(col("cell") / num_columns).eqNullSafe(col("row")).alias("is_row"),
        (col("cell") % num_columns == col("column")).alias("is_column"),
    )


def _tile_links(
    tiles: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            shingles = Ragged.from_lists(batch["shingles"])
            roots = batch["root"].to_numpy()
            is_row, is_column = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_row", "is_column")
            )
            edges = []
            for members in np.split(
                np.arange(len(batch)), find_run_starts(batch["tile"].to_numpy())[1:]
            ):
                tile = shingles.take(members)
                rows = np.flatnonzero(is_row[members])
                columns = np.flatnonzero(is_column[members])
                overlap = sketches.intersection_size_matrix(tile, rows, columns)
                sizes = tile.lengths
                matches = np.nonzero(
                    sketches.meets_jaccard_threshold(
                        overlap, sizes[rows, None], sizes[columns], config.percent
                    )
                )
                edges.append(
                    sketches.compute_spanning_edges(
                        roots[members[rows[matches[0]]]],
                        roots[members[columns[matches[1]]]],
                    )
                )
            yield pa.record_batch(
                [np.concatenate(endpoints) for endpoints in zip(*edges)],
                names=["node", "root"],
            )

    with_shingles = tiles.join(shingle_sets, "doc_id").drop("doc_id")
    return (
        with_shingles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "node long, root long")
    )


def _label_components(classes: DataFrame, roots: DataFrame) -> DataFrame:
    representatives = classes.filter(col("doc_id") == col("first")).select("first")
    labelled = salted_lookup_join(
        classes,
        representatives.join(roots.toDF("first", "root"), "first", "left"),
        ["first"],
        ["doc_id"],
    )
    component_id = when(col("n_shingles") > 0, coalesce("root", "first")).otherwise(
        col("doc_id")
    )
    is_kept = component_id == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )
