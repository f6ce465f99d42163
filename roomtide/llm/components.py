"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.staging import ScratchTables
from roomtide.operators.joins import null_safe_join


def connected_components(pairs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``pairs`` is an edge list with two id columns. Neighbours are aggregated with ``min`` and never
    collected, so node degree is not limited.
    """
    endpoints = [
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("root"),
    ]
    edges = scratch.table(pairs.select(*endpoints).filter("node != root"))
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = null_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = null_safe_join(edges, min_neighbours, ["node"], "inner")
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").count() == 0
