"""Near-duplicate vectors: a small-world graph for each shard, queried with every vector."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.small_world import SmallWorld, tiles
from cairn.session import cut_lineage

# Every vector visits every shard, so there are few; a shard must fit in a task.
SHARDS = 8
SHARD_ROWS = 65_536
# Every block of queries gets a copy of each shard, so blocks are large.
BLOCK_ROWS = 16_384
# So many links are held at once; then they are put as stars, which need one link for each vector.
HELD_LINKS = 1 << 21
# A beam this wide starts the search; where it does not suffice it grows, and at last covers the shard.
WIDTHS = (48, 192)
AUDITED = 32
RECALL = 0.98


def is_finite_vector(vector: Column) -> Column:
    """False for null and empty vectors and for those with a null, NaN or infinite component."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _built(table: pa.Table) -> pa.Table:
    """The graph of one shard, in an order that mixes similar vectors."""
    table = table.sort_by([("order", "ascending"), ("id", "ascending")])
    exact = _unit(matrix(table["vector"]))
    index = SmallWorld.build(exact.astype(np.float32))
    stored = pickle.dumps((table["id"].to_numpy(), table["copies"].to_numpy(), exact, index.sizes, index.graphs), protocol=5)
    return pa.table({"dim": table["dim"][:1], "shard": table["shard"][:1], "index": pa.array([stored], pa.binary())})


def _within(index: SmallWorld, exact: np.ndarray, queries: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(query, vector)`` of pairs with at least the threshold's cosine, verified in doubles."""
    loose, rows = threshold - 1e-4, np.arange(len(queries))
    small = queries.astype(np.float32)
    for width in WIDTHS:
        if width >= len(exact) or not len(rows):
            break
        audit = rows[::AUDITED]  # drawn from the queries that this beam is for
        truth = np.concatenate([(small[some] @ index.vectors.T >= loose).sum(axis=1) for some in tiles(audit, len(exact))])
        found = np.zeros(len(queries), np.int64)
        full, pairs = [], []
        for some in tiles(rows, len(exact)):
            similar, ids = index.search(small[some], width)
            near = similar >= loose
            found[some] = near.sum(axis=1)
            wide = near[:, -1] if near.shape[1] >= width else np.zeros(len(some), bool)
            full.append(some[wide])
            q, j = np.nonzero(near & ~wide[:, None])
            pairs.append((some[q], ids[q, j]))
        saturated = np.concatenate(full)
        checked = ~np.isin(audit, saturated)
        # Without any true link among the audited queries there is nothing to judge the beam by.
        if truth[checked].any() and found[audit[checked]].sum() >= RECALL * truth[checked].sum():
            yield from pairs
            rows = saturated
    for some in tiles(rows, len(exact)):
        q, v = np.nonzero(small[some] @ index.vectors.T >= loose)
        yield some[q], v


def _stars(mine: np.ndarray, ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each linked vector and the smallest one that it reaches by the ``found`` links."""
    left, right = mine.copy(), ids.copy()
    while True:
        before = left.copy(), right.copy()
        for i, j in found:
            np.minimum.at(left, i, right[j])
            np.minimum.at(right, j, left[i])
        if np.array_equal(before[0], left) and np.array_equal(before[1], right):
            break
    a, b = left < mine, right < ids
    return np.concatenate([mine[a], ids[b]]), np.concatenate([left[a], right[b]])


def _linked(threshold: float):
    def link(indexes: pa.Table, block: pa.Table) -> pa.Table:
        """Weighted links of each query, and stars that connect what this shard links."""
        nodes, links, least = [np.empty(0, np.int64)], np.empty(0, np.int64), [np.empty(0, np.int64)]
        if indexes.num_rows and block.num_rows:
            ids, copies, exact, sizes, graphs = pickle.loads(indexes["index"][0].as_py())
            index = SmallWorld(exact.astype(np.float32), sizes, graphs)
            mine, queries = block["id"].to_numpy(), _unit(matrix(block["vector"]))
            links, found, held = np.zeros(len(mine), np.int64), [], 0
            nodes, least = [mine], [mine]

            def connect() -> None:
                star, centre = _stars(mine, ids, found)
                nodes.append(star)
                least.append(centre)
                found.clear()

            for q, v in _within(index, exact, queries, threshold):
                for a in range(0, len(q), 1 << 16):
                    i, j = q[a:a + (1 << 16)], v[a:a + (1 << 16)]
                    true = (np.einsum("ed,ed->e", queries[i], exact[j]) >= threshold) & (mine[i] != ids[j])
                    np.add.at(links, i[true], copies[j[true]])
                    found.append((i[true].astype(np.int32), j[true].astype(np.int32)))
                    held += len(found[-1][0])
                    if held >= HELD_LINKS:
                        connect()
                        held = 0
            connect()
        ends, centres = np.concatenate(nodes), np.concatenate(least)
        return pa.table({"id": ends, "links": np.concatenate([links, np.zeros(len(ends) - len(links), np.int64)]), "least": centres})
    return link


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """``(id_col, n_links, component_id)`` for every row of ``vectors``.

    Vectors of one length are linked when their cosine is at least
    ``threshold``. Equal vectors are indexed once and count as often as they
    occur. In each shard a sample of the queries is compared with a full scan,
    and beams widen until the graph finds what the scan does; queries with more
    links than the beam holds widen theirs too, in the end to the whole shard.
    A vector that is null, empty or zero, or has a null or non-finite
    component, links with nothing. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    able = F.col("id").isNotNull() & is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    prints = [F.when(able, F.xxhash64(F.lit(salt), "vector")).alias(f"f{salt}") for salt in (1, 2)]
    marked = rows.select("id", "vector", *prints)
    classes = marked.where("f1 IS NOT NULL").groupBy("f1", "f2").agg(
        F.min("id").alias("id"), F.min_by("vector", "id").alias("vector"), F.count("*").alias("copies"))
    classes = cut_lineage(classes, "vectors")
    n = classes.count()
    shards, blocks = max(SHARDS, -(-n // SHARD_ROWS)), max(1, -(-n // BLOCK_ROWS))
    mixed = classes.withColumns({"dim": F.size("vector"), "order": F.xxhash64("id")})
    kept = mixed.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int")).select("dim", "shard", "order", "id", "copies", "vector")
    indexes = cut_lineage(kept.groupBy("dim", "shard").applyInArrow(_built, "dim int, shard int, index binary"), "indexes")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    queries = mixed.select("dim", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), "id", "vector")
    keys = ["dim", "shard", "block"]
    found = cut_lineage(indexes.select("dim", "shard", numbers, "index").groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _linked(threshold), "id long, links long, least long"), "linked")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    named = classes.select("f1", "f2", "copies", "id").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id").join(
        components, F.col("id") == F.col("node"), "left").select(
        "f1", "f2", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return marked.drop("vector").join(named, ["f1", "f2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
