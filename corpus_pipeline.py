"""Corpus preparation in stages: toxic documents go, near-duplicates go, the rest is mixed and packed.

Each stage is ``(spark, docs, tables_dir) -> DataFrame``. All but the last return
rows of ``docs`` with its columns, and the next stage reads what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import jobs, near_duplicates, toxicity
from cairn.llm.sieve import sift
from cairn.session import cut_lineage
from cairn.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that reach their language's toxicity threshold, learned from the labelled ones."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model) < toxicity.toxicity_threshold(model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of rows that repeat id and text."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # The row travels as one value, so that no column of it meets those of the steps.
    sifted = sift(docs.select("doc_id", "text", F.struct("*").alias("row")), copies.union(repeated), "doc_id")
    doubtful = sifted.where("maybe").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return sifted.where("NOT maybe").select("row.*").union(doubtful.select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of tokens."""
    whole = docs.select("doc_id", "source", "lang", "text", F.struct("*").alias("row"))
    return jobs.mixed_documents(whole).where("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return jobs.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name)
    return docs
