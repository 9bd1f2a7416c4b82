"""Connected components of a link table of any size, by union-find and star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage

EDGE = "a long, b long"


def find(parent: dict, x):
    """The root of ``x``, halving the path on the way; unknown items are their own root."""
    while (up := parent.get(x, x)) != x:
        parent[x] = x = parent.get(up, up)
    return x


def unite(parent: dict, a, b) -> bool:
    """Join two sets under their smaller root; False if they were joined before."""
    a, b = find(parent, a), find(parent, b)
    if a != b:
        parent[max(a, b)] = min(a, b)
    return a != b


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's links as stars, which have at most one link for each node."""
    for batch in batches:
        parent: dict[int, int] = {}
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            unite(parent, a, b)
        stars = [(x, find(parent, x)) for x in parent]
        yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in stars], pa.int64()) for i in (0, 1)], ["a", "b"])


def _contract(links: DataFrame) -> DataFrame:
    """Move every larger neighbour of a node to the node's smallest one, then every smaller neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    rest = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Nulls and links of a node to itself add nothing. Each pass is a few
    aggregations by node with partial sums, so no component is gathered in one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    links = cut_lineage(links.mapInArrow(_forests, EDGE), "links")
    while True:
        roles = links.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).union(
            links.select("b", F.lit(0), F.lit(1))).groupBy("n").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
        if roles.where("c + p > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        links = cut_lineage(_contract(links), "links")
