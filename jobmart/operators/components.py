"""Connected components of a graph held as an edge table.

Alternates two star operations until the edges stop changing: every node's
larger neighbours are linked to the smallest node it knows, then every node
and its smaller neighbours are.  Paths shorten geometrically, so the rounds
grow with the logarithm of the graph, not with its diameter, and the edge
table never grows.  Each round is one set of aggregates and joins; its edges
are written to the shared checkpoint folder, which cuts the lineage, and the
round before is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import scratch_path
from jobmart.sources import fs


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """(node, neighbour) rows with the smallest neighbour of each node.  The
    node side is joined, not gathered, so a hub is split like any skewed key."""
    smallest = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    return edges.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    return (
        _linked_to_smallest(both)
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("node"), F.least("node", "smallest").alias("neighbour"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    linked = _linked_to_smallest(edges)
    siblings = linked.filter(F.col("neighbour") != F.col("smallest")).select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")
    )
    own = linked.select("node", F.col("smallest").alias("neighbour"))
    return siblings.unionByName(own).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that has an edge to another node; the
    component is its smallest node.  Self-loops and null ends carry no link.
    """
    spark = edges.sparkSession
    current = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    path, seen = None, None
    while True:
        written = scratch_path(spark, "components")
        current.write.parquet(written)
        if path:
            fs.delete(spark, path)
        path = written
        stored = spark.read.parquet(path)
        state = stored.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            found = stored.select("node", F.col("neighbour").alias("component"))
            return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
        seen, current = state, _small_star(_large_star(stored))
