"""Named jobs over a folder of Parquet tables, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import byte_bpe, mixing, near_duplicates, packing, sharding, token_counts, toxicity, url_reputation, whitening
from cairn.llm.alignment import align_tokens
from cairn.llm.license_scan import license_notices
from cairn.llm.token_links import link_strength
from cairn.llm.vector_duplicates import is_finite_vector, vector_groups
from cairn.llm.vector_search import top_inner_products
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"
MAX_TOKENS = 2048
SHARDS = 16
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# A page's path ends in the doc_id of the document that it shows, as in /en/123, /en/123/ or /en/123.html.
SHOWN_DOCUMENT = r"/([0-9]+)(?:\.[A-Za-z]+)?/?$"
# How much a training mixture flattens the corpus's own shares of tokens; 1 leaves them as they are.
FLATTENING = {"source": 0.8, "lang": 0.9, "topic": 0.95}


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out quarter of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", "lang", _held_out().alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         (F.col("score") >= toxicity.toxicity_threshold(model)).alias("rejected"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85; one document of each is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), threshold=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_counts.token_count(tokenizer_path()).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS)


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(page_id, url, bad)``: a page has the outcome of the document that it shows, null if that has no label."""
    bad = F.coalesce(F.col("toxic") == 1, F.lit(False)) | F.coalesce(F.col("quality") == 0, F.lit(False))
    outcomes = labels.where("quality IS NOT NULL OR toxic IS NOT NULL").groupBy("doc_id").agg(F.max(bad.cast("int")).alias("bad"))
    shown = F.regexp_extract(url_reputation.url_path(F.col("url")), SHOWN_DOCUMENT, 1).try_cast("long")
    # Pages that name no document match nothing, and a part of their own spreads them over the tasks.
    placed = pages.select("page_id", "url", shown.alias("doc_id")).withColumn(
        "part", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("page_id", "url"), F.lit(1024))).otherwise(0))
    return placed.join(outcomes.withColumn("part", F.lit(0).cast("long")), ["doc_id", "part"], "left").select("page_id", "url", "bad")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by rule or by the reputation of its host."""
    tables = (read_table(spark, tables_dir, t) for t in ("pages", "labels"))
    pages = cut_lineage(labelled_pages(*tables), "labelled_pages")  # read by each level's statistics
    return url_reputation.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard if there were 17."""
    docs = read_table(spark, tables_dir, "documents")
    lean = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(lean, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def topic(text: Column) -> Column:
    """A coarse kind of content, told by its marks."""
    return F.when(text.contains(" | "), "table").when(F.lower(text).contains(" license"), "license").otherwise("prose")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents with topic, estimated tokens, sampling probability and the draw's result."""
    sized = docs.withColumns({"topic": topic(F.col("text")), "tokens": F.coalesce(F.octet_length("text"), F.lit(0)) / 4})
    targets = mixing.tempered_targets(sized, "tokens", FLATTENING)
    return mixing.sample_to_targets(sized, "doc_id", "tokens", targets)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample the documents so that their tokens meet the target shares by source, language and topic."""
    return mixed_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Token ranges of the documents, packed into sequences of the permitted lengths."""
    counted = docs.select("doc_id", token_counts.token_count(tokenizer_path()).alias("tokens"))
    return packing.pack_documents(counted, "doc_id", "tokens")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_documents(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", license_notices().alias("found"))
    return found.select("doc_id", "found.*").drop("spans")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.9."""
    groups = vector_groups(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256."""
    # floor() makes whole numbers even of NaN and infinity, so vectors that hold one go before it.
    vectors = read_table(spark, tables_dir, "embeddings").where(is_finite_vector(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes that they decode to."""
    ranks = tokenizer_path(MULTILINGUAL_RANKS)
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.token_ids(ranks).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.token_bytes(ranks, "ids"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 directions of largest variance, each scaled to variance one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whitening.quantised(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    model, distinct = whitening.fit_whitening(vectors)
    if model is None:
        return vectors.selectExpr("vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error").limit(0)
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    spread = vectors.select("vec_id", whitening.squared_deviation(model).alias("deviation"), F.posexplode(whitening.whitened(model)).alias("i", "whitened"))
    return spread.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("i")).alias("explained"), F.lit(whitening.identity_error(model, distinct)).alias("identity_error"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document: groups over the same bytes, and how usual their linked tokens are."""
    # Written before it is measured, so that a task holds the tokenizers or the links, never both.
    aligned = cut_lineage(align_tokens(read_table(spark, tables_dir, "documents"), *map(tokenizer_path, ALIGNED)), "aligned")
    measured = aligned.select("*", *(F.size(c).cast("long").alias(n) for n, c in {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}.items()))
    return link_strength(measured).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
