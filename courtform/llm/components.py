"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from courtform.llm.salting import with_group_aggregates
from courtform.llm.workspace import Workspace


def connected_components(edge_list: DataFrame, ws: Workspace) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Edges with a null endpoint are ignored. The number of iterations is logarithmic in the length of the longest path.
    """
    ends = [col(name) for name in edge_list.columns]
    edges = edge_list.filter(ends[0] != ends[1]).select(
        greatest(*ends).alias("node"), least(*ends).alias("root")
    )
    edges = ws.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = ws.store(_small_star(ws.store(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("node", "root"), ("root", "node"))
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*directed_edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["other"], [F.min("other").alias("least")]
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["node"], ["root"], [F.min("root").alias("least")]
    )
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(src.alias("node"), col("least").alias("root")).distinct()
