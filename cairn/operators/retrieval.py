"""Document retrieval as Spark jobs: pages, chunks, vectors, search and prompts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from cairn.functions.text import chunk_udf, hashed_embedding, tokens
from cairn.session import cut_lineage
from cairn.sources.tables import spread

PAGE_BREAK = "\f"
CHUNK_KEY = ["file_id", "page", "chunk_no"]


# ---- corpus -------------------------------------------------------------------

def page_scan(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per non-empty page (form-feed separated), numbered from 0 without
    renumbering after dropped pages; text kept exactly as stored."""
    return (
        files.where(F.col(content).isNotNull())
        .select("file_id", F.col("file_name").alias("source"),
                F.posexplode(F.split(F.col(content), PAGE_BREAK, -1)).alias("page", "text"))
        .where(F.col("text") != "")
        .select("file_id", "source", F.col("page").cast("int"), "text")
    )


def corpus_check(files: DataFrame, content: str = "content", min_documents: int = 2,
                 min_pages: int = 50) -> DataFrame:
    """Document and page counts (empty pages included) with pass flags."""
    pages = F.when(F.col(content).isNotNull(), F.size(F.split(F.col(content), PAGE_BREAK, -1))).otherwise(0)
    return files.agg(F.count(F.lit(1)).alias("n_documents"),
                     F.coalesce(F.sum(pages), F.lit(0)).cast("bigint").alias("n_pages")).select(
        "n_documents", "n_pages",
        (F.col("n_documents") >= min_documents).alias("documents_ok"),
        (F.col("n_pages") >= min_pages).alias("pages_ok"),
        ((F.col("n_documents") >= min_documents) & (F.col("n_pages") >= min_pages)).alias("passed"))


def chunk_pages(pages: DataFrame, size: int = 1000, overlap: int = 200) -> DataFrame:
    """Chunks of every page, numbered within the page; pages never mix."""
    return spread(pages).select("file_id", "source", "page",
                        F.posexplode(chunk_udf(size, overlap)(F.col("text"))).alias("chunk_no", "text")).select(
        "file_id", "source", "page", F.col("chunk_no").cast("int"), "text")


# Turns a text column into a vector column.
Encoder = Callable[[Column], Column]


def embed(df: DataFrame, text: str = "text", out: str = "vector", encoder: Encoder = hashed_embedding) -> DataFrame:
    return df.withColumn(out, encoder(F.col(text)))


# ---- exact search ------------------------------------------------------------------

# Vectors in a block: a pair of blocks meets in one task, which needs about 100 MB for 256 dimensions.
QUERY_BLOCK_ROWS = 8192
CHUNK_BLOCK_ROWS = 16_384
TILE_CELLS = 1 << 20


def vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _block_top(keys: np.ndarray, chunks: np.ndarray, queries: np.ndarray, k: int,
               lists: np.ndarray | None = None, probed: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and exact distances of each query's ``k`` nearest chunks, ties by key.

    With the sorted ``lists`` of the chunks, a query sees only those that its row of ``probed`` names.
    """
    k, squares = min(k, len(chunks)), np.einsum("ij,ij->i", chunks, chunks)
    bounds = [] if lists is None else [*np.unique(lists, return_index=True)[1], len(lists)]
    step = max(1, TILE_CELLS // len(chunks))
    for at in range(0, len(queries), step):
        tile = queries[at:at + step]
        if lists is None:
            d2 = squares + (tile * tile).sum(1)[:, None] - 2.0 * tile @ chunks.T
        else:
            d2 = np.full((len(tile), len(chunks)), np.inf)
            for start, end in zip(bounds, bounds[1:]):
                of_list = np.flatnonzero((probed[at:at + step] == lists[start]).any(1))
                some = tile[of_list]
                d2[of_list, start:end] = squares[start:end] + (some * some).sum(1)[:, None] - 2.0 * some @ chunks[start:end].T
        cut = np.partition(d2, k - 1, axis=1)[:, k - 1]
        # Whatever lies within rounding of the k-th expanded distance is measured again.
        near = (d2 <= (cut + 1e-9 * (1.0 + np.abs(cut)))[:, None]) & (d2 < np.inf)
        for query, row in zip(tile, near):
            found = np.flatnonzero(row)
            exact = np.sqrt(((chunks[found] - query) ** 2).sum(1))
            order = np.lexsort((*keys[found].T[::-1], exact))[:k]
            yield found[order], exact[order]


def paired_blocks(chunks: DataFrame, chunk_key: list[str], queries: DataFrame, qkey: str) -> PandasCogroupedOps:
    """Every block of chunks beside every block of queries, to be worked on in one task each.

    Rows equal in ``chunk_key`` share a block. The block numbers are the last two columns of both sides.
    """
    n_query, n_chunk = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK_ROWS), (chunks, CHUNK_BLOCK_ROWS)))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = chunks.withColumn("c_block", F.pmod(F.xxhash64(*chunk_key), F.lit(n_chunk))).withColumn("q_block", numbers(n_query))
    right = queries.withColumn("q_block", F.pmod(F.xxhash64(qkey), F.lit(n_query))).withColumn("c_block", numbers(n_chunk))
    return left.groupBy("c_block", "q_block").cogroup(right.groupBy("c_block", "q_block"))


def _best_of_blocks(chunks: DataFrame, block_key: list[str], queries: DataFrame, k: int, qkey: str) -> DataFrame:
    """The ``k`` nearest ``vector``s for each query. With a ``list`` on the chunks, only those in the query's ``lists``."""
    listed = "list" in chunks.columns

    def top(chunk: pa.Table, query: pa.Table) -> pa.Table:
        found, keys = [], np.empty((0, 3), np.int64)
        if len(chunk) and len(query):
            chunk = chunk.sort_by("list") if listed else chunk
            keys = np.stack([chunk[c].to_numpy() for c in CHUNK_KEY], axis=1)
            seen = (chunk["list"].to_numpy(), vectors(query["lists"])) if listed else ()
            found = list(_block_top(keys, vectors(chunk["vector"]), vectors(query["vector"]), k, *seen))
        at = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
        owner = np.repeat(query["query"].to_numpy(), [len(f[0]) for f in found]) if found else np.empty(0, np.int64)
        return pa.table([pa.array(owner, pa.int64()), *(pa.array(keys[at, i]).cast(t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))),
                         pa.array(np.concatenate([f[1] for f in found]) if found else np.empty(0))], [qkey, *CHUNK_KEY, "distance"])

    best = paired_blocks(chunks, block_key, queries, "query").applyInArrow(
        top, f"{qkey} bigint, file_id bigint, page int, chunk_no int, distance double")
    w = Window.partitionBy(qkey).orderBy("distance", *CHUNK_KEY)
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(qkey, F.col("rank").cast("int"), *CHUNK_KEY, "distance"))


def nearest_chunks(chunks: DataFrame, queries: DataFrame, k: int, qkey: str = "question_id",
                   vec: str = "vector") -> DataFrame:
    """The k chunks nearest each query by Euclidean distance, ties by chunk key.

    Both tables are dealt into blocks of bounded size, and every pair of blocks
    meets in one task, which returns only each query's k best of the block. The
    best of these by query are the result. No vector passes through the driver.
    """
    return _best_of_blocks(chunks.select(*CHUNK_KEY, F.col(vec).alias("vector")), CHUNK_KEY,
                           queries.select(F.col(qkey).alias("query"), F.col(vec).alias("vector")), k, qkey)


# ---- approximate search ----------------------------------------------------------

# The lists' centroids are fitted on about this many chunks; every chunk is then put into its list.
FIT_CHUNKS = 50_000


def approx_nearest_chunks(chunks: DataFrame, queries: DataFrame, k: int, qkey: str = "question_id",
                          vec: str = "vector", n_lists: int | None = None, n_probe: int | None = None,
                          seed: int = 7) -> DataFrame:
    """Approximate k-nearest search with an inverted file: chunks are grouped by
    their nearest k-means centroid (sqrt(n) lists by default), each query
    probes its ``n_probe`` nearest lists (by default a quarter of them, at
    least 16), and distances are computed only inside them. Distances are true
    distances; recall grows with ``n_probe`` (hashed term vectors cluster
    loosely, so fewer probes lose recall quickly). Whole lists share a block,
    which meets the queries as in the exact search."""

    n = chunks.count()
    lists = n_lists or max(1, int(np.sqrt(max(n, 1))))
    feats = chunks.select(*CHUNK_KEY, F.col(vec).alias("vector"), array_to_vector(F.col(vec)).alias("_x"))
    fitted = feats.where(F.pmod(F.xxhash64(*CHUNK_KEY), F.lit(n)) < FIT_CHUNKS) if n > FIT_CHUNKS else feats
    km = KMeans(k=lists, seed=seed, featuresCol="_x", predictionCol="list", maxIter=10).fit(fitted)
    centers = np.array([np.asarray(c, dtype=np.float64) for c in km.clusterCenters()])  # lists x dim
    probe = min(n_probe or max(16, -(-len(centers) // 4)), len(centers))
    bc = chunks.sparkSession.sparkContext.broadcast(centers)

    @F.pandas_udf("array<int>")
    def nearest_lists(batch: pd.Series) -> pd.Series:
        cm, found = bc.value, []
        for at in range(0, len(batch), 1024):
            q = np.stack(batch.iloc[at:at + 1024].to_numpy()).astype(np.float64)
            d2 = (q * q).sum(1)[:, None] + (cm * cm).sum(1)[None, :] - 2.0 * q @ cm.T
            found.extend(np.argsort(d2, axis=1)[:, :probe].astype(np.int32))
        return pd.Series(found, dtype=object)

    assigned = cut_lineage(km.transform(feats).drop("_x"), "lists")
    # A list too long for one block, as of many copies, is dealt over several.
    parts = assigned.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_BLOCK_ROWS).alias("parts"))
    dealt = assigned.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64(*CHUNK_KEY), F.col("parts"))).drop("parts")
    asked = queries.select(F.col(qkey).alias("query"), F.col(vec).alias("vector"), nearest_lists(F.col(vec)).alias("lists"))
    return _best_of_blocks(dealt, ["list", "part"], asked, k, qkey)


# ---- maximal marginal relevance ----------------------------------------------------

def _cos(a: np.ndarray, b: np.ndarray) -> float:
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))


def mmr_pick(q: np.ndarray, cands: list[np.ndarray], k: int, lam: float) -> list[tuple[int, float]]:
    """Greedy MMR over candidates in nearest order; returns (candidate index, score)."""
    rel = [_cos(q, c) for c in cands]
    picked: list[tuple[int, float]] = []
    while len(picked) < min(k, len(cands)):
        best, best_score = None, None
        for i, c in enumerate(cands):
            if any(i == p for p, _ in picked):
                continue
            if not picked:
                score = rel[i]
            else:
                score = lam * rel[i] - (1 - lam) * max(_cos(c, cands[p]) for p, _ in picked)
            if best_score is None or score > best_score:
                best, best_score = i, score
        picked.append((best, best_score))
    return picked


def mmr_chunks(chunks: DataFrame, queries: DataFrame, k: int = 3, fetch_k: int = 20, lam: float = 0.5,
               qkey: str = "question_id", vec: str = "vector") -> DataFrame:
    """MMR picks per query from its ``fetch_k`` nearest chunks.

    Each query's group holds at most ``fetch_k`` candidates, a proven bound,
    so the greedy loop runs per group in ``applyInPandas``.
    """
    cand = nearest_chunks(chunks, queries, fetch_k, qkey, vec)
    with_vec = (cand.join(chunks.select(*CHUNK_KEY, F.col(vec).alias("_c")), CHUNK_KEY, "inner")
                .join(queries.select(qkey, F.col(vec).alias("_q")), qkey, "inner"))

    def pick(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("rank")
        q = np.asarray(g["_q"].iloc[0], dtype=np.float64)
        cands = [np.asarray(v, dtype=np.float64) for v in g["_c"]]
        chosen = mmr_pick(q, cands, k, lam)
        rows = g.iloc[[i for i, _ in chosen]]
        return pd.DataFrame({qkey: rows[qkey].to_numpy(), "rank": np.arange(1, len(chosen) + 1, dtype=np.int32),
                             "file_id": rows["file_id"].to_numpy(), "page": rows["page"].to_numpy(),
                             "chunk_no": rows["chunk_no"].to_numpy(),
                             "score": np.array([s for _, s in chosen], dtype=np.float64)})

    return with_vec.groupBy(qkey).applyInPandas(
        pick, f"{qkey} bigint, rank int, file_id bigint, page int, chunk_no int, score double")


# ---- context, prompt and answers -------------------------------------------------------

def format_context(queries: DataFrame, hits: DataFrame, chunks: DataFrame, qkey: str = "question_id",
                   sep: str = "\n\n") -> DataFrame:
    """Retrieved chunk texts per query in rank order joined by ``sep``; empty without hits."""
    texts = hits.join(chunks.select(*CHUNK_KEY, "text"), CHUNK_KEY, "inner")
    agg = texts.groupBy(qkey).agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_t"))
    return (queries.select(qkey).join(agg, qkey, "left")
            .select(qkey, F.coalesce(F.array_join(F.transform("_t", lambda s: s["text"]), sep), F.lit(""))
                    .alias("context"), F.coalesce(F.size("_t"), F.lit(0)).cast("int").alias("n_chunks")))


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders with columns. The template is split once into
    literal parts, so braces inside the values are never read as placeholders."""
    import re
    names = "|".join(re.escape(n) for n in values)
    parts, pos = [], 0
    for m in re.finditer(r"\{(" + names + r")\}", template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(values[m.group(1)], F.lit("")))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def token_overlap(expected: Column, produced: Column) -> Column:
    """Share of the expected text's distinct tokens that the produced text contains."""
    e = F.array_distinct(tokens(expected))
    p = F.array_distinct(tokens(produced))
    return F.when(expected.isNull() | (F.size(e) == 0), F.lit(None).cast("double")).otherwise(
        F.size(F.array_intersect(e, p)).cast("double") / F.size(e))
