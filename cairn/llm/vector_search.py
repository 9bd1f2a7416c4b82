"""Exact search for the largest inner products, with a ball tree in each shard.

All vectors of a ball with centre c and radius r have an inner product of at
most ``q * c + |q| * r`` with a query q. Balls are visited from the largest
bound down, and skipped once a query's k-th best score exceeds their bound. Each
query first searches one shard; its k-th score there prunes all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.vector_duplicates import is_finite_vector, matrix
from cairn.session import cut_lineage

LEAF_ROWS = 256
SHARD_ROWS = 8192
BLOCK_ROWS = 4096


class Ball:
    """A ball around some rows of a matrix, split in two until it holds ``LEAF_ROWS``."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.centre = own.mean(axis=0)
        away = own - self.centre
        self.radius = float(np.sqrt(np.einsum("ij,ij->i", away, away).max()))
        self.rows, self.halves = rows, []
        if len(rows) > LEAF_ROWS:
            far = own[np.einsum("ij,ij->i", away, away).argmax()]
            other = own[((own - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(own @ (other - far), kind="stable")
            self.halves = [Ball(points, rows[half]) for half in np.array_split(order, 2)]


class BestScores:
    """The k best ``(score, id)`` of each query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        self.queries, self.own, self.floor = queries, own, floor
        self.length = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        self.score = np.full((len(queries), k), -np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        top = self.queries[rows] @ ball.centre + self.length[rows] * ball.radius
        return top + 1e-9 * (1 + np.abs(top))

    def visit(self, ball: Ball, points: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Add what the ball's vectors improve for the queries ``rows``."""
        rows = rows[self.bound(ball, rows) >= np.maximum(self.score[rows, -1], self.floor[rows])]
        if not len(rows):
            return
        if ball.halves:
            for half in sorted(ball.halves, key=lambda b: -self.bound(b, rows).sum()):
                self.visit(half, points, ids, rows)
            return
        names = np.broadcast_to(ids[ball.rows], (len(rows), len(ball.rows)))
        scores = self.queries[rows] @ points[ball.rows].T
        scores = np.where(names == self.own[rows, None], -np.inf, scores)
        scores, names = np.hstack([self.score[rows], scores]), np.hstack([self.id[rows], names])
        order = np.lexsort([names, -scores], axis=1)[:, :self.score.shape[1]]
        self.score[rows], self.id[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)


def _searched(k: int):
    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)] * 3
        if shard.num_rows and block.num_rows:
            points, ids = matrix(shard["vector"]), shard["id"].to_numpy()
            best = BestScores(matrix(block["vector"]), block["id"].to_numpy(), block["floor"].to_numpy(), k)
            best.visit(Ball(points, np.arange(len(ids))), points, ids, np.arange(block.num_rows))
            q, j = np.nonzero(np.isfinite(best.score))
            out = [best.own[q], best.id[q, j], best.score[q, j].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "id", "score"), out)))
    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's k largest inner products with vectors of another id.

    Both tables hold vectors of whole numbers below 2**20 in size, so all
    scores are exact; ties go to the smaller id. Vectors of different lengths
    are not compared. Null and empty vectors and those with a null or
    non-finite component, and rows without id, take no part. Repeated rows
    count once. Queries meet the
    shards in blocks, and only each block's k best of a shard are shuffled.
    """
    def able(table: DataFrame, name: str) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & is_finite_vector(F.col("vector"))).distinct()
        return cut_lineage(rows, name).withColumn("dim", F.size("vector"))

    points, asked = able(vectors, "vectors"), able(queries, "queries")
    shards, blocks = max(1, -(-points.count() // SHARD_ROWS)), max(1, -(-asked.count() // BLOCK_ROWS))
    keys = ["dim", "shard", "block"]
    held = points.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    asked = asked.withColumns({"block": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"), "floor": F.lit(float("-inf"))})
    home = F.pmod(F.col("block"), F.lit(shards)).cast("long")

    def search(held: DataFrame, some: DataFrame) -> DataFrame:
        return held.groupBy(*keys).cogroup(some.groupBy(*keys)).applyInArrow(_searched(k), "query_id long, id long, score long")

    first = cut_lineage(search(held.where(F.col("shard") == home), asked.withColumn("shard", home)), "first")
    floors = first.groupBy("query_id").agg(F.min("score").cast("double").alias("kth"), F.count("*").alias("n")).where(F.col("n") >= k)
    rest = asked.drop("floor").join(floors, F.col("id") == F.col("query_id"), "left").select(
        "dim", "block", "id", "vector", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")).where(F.col("shard") != home)
    found = first.union(search(held.where(F.col("shard") != home), rest)) if shards > 1 else first
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
