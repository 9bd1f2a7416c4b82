"""Document retrieval jobs over extracted PDF texts and a question table."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import TOKEN_PATTERN, hashed_embedding
from cairn.operators import keywords
from cairn.operators import retrieval as rt
from cairn.session import cut_lineage, job_dir
from cairn.sources.tables import read_table

CHUNK_SIZE, CHUNK_OVERLAP, TOP_K, FETCH_K, MMR_LAMBDA = 1000, 200, 3, 20, 0.5
LANGUAGE_NAMES = {"es": "español"}
DEFAULT_LANGUAGE = "English"
# The answer prompt, with the excerpts last so that the task is read first.
ANSWER_TEMPLATE = (
    "A reader asks: {question}\n\n"
    "Reply in {language}, in one or two sentences, from the excerpts below alone. "
    "Say that nothing was found if they do not settle it.\n\n"
    "{context}\n"
)
# Chunk size, k and search type of each retrieval setting compared by the sweep.
SWEEP_SETTINGS = [(500, 3, "similarity"), (1000, 1, "similarity"), (2000, 5, "mmr"), (2000, 3, "mmr")]


def files(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "pdf_files")


def questions(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "rag_questions")


def chunk_table(spark, tables_dir, size=CHUNK_SIZE, overlap=CHUNK_OVERLAP) -> DataFrame:
    return rt.chunk_pages(rt.page_scan(files(spark, tables_dir)), size, overlap)


def chunk_vectors(spark, tables_dir, size=CHUNK_SIZE) -> DataFrame:
    return rt.embed(chunk_table(spark, tables_dir, size)).persist()


def question_vectors(spark, tables_dir) -> DataFrame:
    return rt.embed(questions(spark, tables_dir), text="question")


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of every extracted file, numbered from 0, empty pages dropped."""
    return rt.page_scan(files(spark, tables_dir))


def corpus_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the corpus has at least two documents and fifty pages."""
    return rt.corpus_check(files(spark, tables_dir))


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of at most 1,000 characters with up to 200 of overlap, within pages."""
    return chunk_table(spark, tables_dir)


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term-count vectors of every chunk and every question."""
    c = rt.embed(chunk_table(spark, tables_dir)).select(
        F.lit("chunk").alias("kind"), F.col("file_id").alias("id"), "page", "chunk_no", "vector")
    q = question_vectors(spark, tables_dir).select(
        F.lit("question").alias("kind"), F.col("question_id").alias("id"),
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("chunk_no"), "vector")
    return c.unionByName(q)


def build_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the corpus, then write pages -> chunks -> vectors as one searchable table."""
    f = files(spark, tables_dir)
    check = rt.corpus_check(f).first()
    if not check["passed"]:
        raise ValueError(f"corpus too small to index: {check['n_documents']} documents, "
                         f"{check['n_pages']} pages")
    path = job_dir(spark, "vector_table")
    rt.embed(rt.chunk_pages(rt.page_scan(f), CHUNK_SIZE, CHUNK_OVERLAP)).write.parquet(path)
    return spark.read.parquet(path)


def similarity_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three chunks nearest each question, exact Euclidean search."""
    return rt.nearest_chunks(chunk_vectors(spark, tables_dir), question_vectors(spark, tables_dir), TOP_K)


def similarity_top_k_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate nearest chunks through an inverted file of k-means lists."""
    return rt.approx_nearest_chunks(chunk_vectors(spark, tables_dir), question_vectors(spark, tables_dir), TOP_K)


def mmr_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three relevant and diverse chunks per question by maximal marginal relevance."""
    return rt.mmr_chunks(chunk_vectors(spark, tables_dir), question_vectors(spark, tables_dir),
                         TOP_K, FETCH_K, MMR_LAMBDA)


def keyword_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three chunks that share the most telling words with each question, for questions that quote terms or names."""
    return keywords.best_matches(cut_lineage(chunk_table(spark, tables_dir), "chunks"), questions(spark, tables_dir), TOP_K)


def retrieval_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vector and keyword search rank the page that holds each question's expected answer; prints the score of both."""
    pages = rt.page_scan(files(spark, tables_dir))
    chunks = cut_lineage(rt.embed(chunk_table(spark, tables_dir)), "chunks")
    ranks = cut_lineage(keywords.page_ranks(pages, chunks, question_vectors(spark, tables_dir)), "page_ranks")
    found = ranks.withColumn("found", F.coalesce(F.col("rank") <= TOP_K, F.lit(False)))
    for r in found.groupBy("search").agg(F.avg(F.col("found").cast("int")).alias("found"),
                                         F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("reciprocal")).orderBy("search").collect():
        print(f"{r['search']}: {r['found']:.1%} of the questions found, mean reciprocal rank {r['reciprocal']:.3f}")
    return found


def _contexts(spark, tables_dir, chunks, hits) -> DataFrame:
    return rt.format_context(questions(spark, tables_dir), hits, chunks)


def format_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's retrieved chunks joined in rank order by blank lines."""
    chunks = chunk_vectors(spark, tables_dir)
    hits = rt.nearest_chunks(chunks, question_vectors(spark, tables_dir), TOP_K)
    return _contexts(spark, tables_dir, chunks, hits)


def language_name(code) -> F.Column:
    expr = None
    for k, v in LANGUAGE_NAMES.items():
        expr = (F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v)))
    return expr.otherwise(F.lit(DEFAULT_LANGUAGE))


def prompts(spark, tables_dir, template: str = ANSWER_TEMPLATE, contexts: DataFrame | None = None) -> DataFrame:
    ctx = contexts if contexts is not None else format_context(spark, tables_dir)
    q = questions(spark, tables_dir)
    joined = q.join(ctx, "question_id", "left")
    prompt = rt.render_template(template, {"context": F.coalesce("context", F.lit("")),
                                           "question": F.col("question"),
                                           "language": language_name(F.col("language"))})
    return joined.select("question_id", "question", "language", "context", prompt.alias("prompt"))


def render_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer prompt of every question, filled with its context and language."""
    return prompts(spark, tables_dir).select("question_id", "prompt")


# ---- answering ----------------------------------------------------------------

# Takes rows with at least ``question`` and ``context`` and returns one answer for each.
Generator = Callable[[pd.DataFrame], pd.Series]
_SENTENCE = re.compile(r"(?<=[.!?])\s+")
_WORD = re.compile(r"[^\W_]+", re.UNICODE)


def extractive_generator(batch: pd.DataFrame) -> pd.Series:
    """Stand-in language model: the context sentence sharing most words with the question."""
    out = []
    for q, ctx in zip(batch["question"], batch["context"]):
        qs = set(_WORD.findall((q or "").lower()))
        best, best_n = None, -1
        for s in _SENTENCE.split(ctx or ""):
            n = len(qs & set(_WORD.findall(s.lower())))
            if s.strip() and n > best_n:
                best, best_n = s.strip(), n
        out.append(best)
    return pd.Series(out, dtype=object)


def generate_answers(df: DataFrame, generator: Generator = extractive_generator, retries: int = 2) -> DataFrame:
    """``df`` with the ``answer`` of ``generator``, the ``attempts`` it took and the last ``error``.

    The generator gets whole batches of rows. If one fails, its questions are
    asked alone; one that fails again is tried ``retries`` more times and then
    gets a null answer, while all others keep theirs."""
    def ask(question: pd.DataFrame) -> tuple[str | None, int, str | None]:
        error = None
        for attempt in range(1, retries + 2):
            try:
                return generator(question).iloc[0], attempt, None
            except Exception as e:  # the generator is user code; record and retry
                error = f"{type(e).__name__}: {e}"
        return None, retries + 1, error

    def ask_all(batch: pd.DataFrame) -> list[tuple[str | None, int, str | None]]:
        try:
            answers = list(generator(batch))
        except Exception:  # any one question may be the cause
            answers = []
        if len(answers) == len(batch):
            return [(a, 1, None) for a in answers]
        return [ask(batch.iloc[i:i + 1].reset_index(drop=True)) for i in range(len(batch))]

    def run(batches):
        for b in batches:
            b = b.reset_index(drop=True)
            yield b.join(pd.DataFrame(ask_all(b), columns=["answer", "attempts", "error"]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInPandas(run, f"{schema}, answer string, attempts int, error string")


def answer_questions(spark: SparkSession, tables_dir: str, generator: Generator = extractive_generator,
                     encoder: rt.Encoder = hashed_embedding, template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Retrieve, format, render and generate an answer for every question."""
    chunks = rt.embed(chunk_table(spark, tables_dir), encoder=encoder)
    hits = rt.nearest_chunks(chunks, rt.embed(questions(spark, tables_dir), text="question", encoder=encoder), TOP_K)
    p = prompts(spark, tables_dir, template, _contexts(spark, tables_dir, chunks, hits))
    return generate_answers(p.select("question_id", "question", "context", "prompt"), generator).drop("question", "context")


# ---- answers with their source --------------------------------------------------

_HEADING = re.compile(r"\[.*, p\. [0-9]+\]")
_TOKEN = regex.compile(TOKEN_PATTERN)


def cited_excerpt(source: Column, page: Column, text: Column) -> Column:
    """A chunk under a heading line that names its file and page."""
    return F.concat(F.lit("["), source, F.lit(", p. "), (page + 1).cast("string"), F.lit("]\n"), text)


def best_line(batch: pd.DataFrame) -> pd.Series:
    """Stand-in language model: the context line, headings excepted, that shares most distinct words with the question.

    Ties go to the earliest line; without a shared word there is no answer.
    """
    def answer(question: str | None, context: str) -> str | None:
        asked = set(_TOKEN.findall((question or "").lower()))
        lines = [line for line in context.split("\n") if not _HEADING.fullmatch(line)]
        shared = [len(asked.intersection(_TOKEN.findall(line.lower()))) for line in lines]
        return lines[shared.index(max(shared))] if any(shared) else None

    return pd.Series([answer(q, c) for q, c in zip(batch["question"], batch["context"])], dtype=object)


def cited_answers(spark: SparkSession, tables_dir: str, encoder: rt.Encoder = hashed_embedding,
                  formatter: Callable[[Column, Column, Column], Column] = cited_excerpt, generator: Generator = best_line) -> DataFrame:
    """Answer every question from its three nearest chunks and cite the file and page that the answer stands on.

    ``formatter`` turns source, page and text of a chunk into its part of the
    context. The source is the first retrieved chunk with the answer as a
    line, or else as part of its text; an answer that stands in none has no source.
    """
    asked = questions(spark, tables_dir)
    chunks = rt.embed(chunk_table(spark, tables_dir), encoder=encoder).persist()
    hits = rt.nearest_chunks(chunks, rt.embed(asked, text="question", encoder=encoder), TOP_K)
    excerpt = formatter(F.col("source"), F.col("page"), F.col("text")).alias("excerpt")
    found = hits.join(chunks.select(*rt.CHUNK_KEY, "source", "text"), rt.CHUNK_KEY).groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "file_id", "page", "text", excerpt))).alias("hits"))
    # Written once: the answers are joined back to the chunks that they came from.
    found = cut_lineage(asked.select("question_id", "question").join(found, "question_id", "left").withColumn(
        "context", F.coalesce(F.array_join("hits.excerpt", "\n\n"), F.lit(""))), "retrieved")
    chunks.unpersist()
    answers = generate_answers(found.select("question_id", "question", "context"), generator).select("question_id", "answer")
    cited = found.join(answers, "question_id")
    as_line = F.filter("hits", lambda h: F.array_contains(F.split(h["text"], "\n"), F.col("answer")))
    inside = F.filter("hits", lambda h: F.contains(h["text"], F.col("answer")))
    source = F.coalesce(F.get(as_line, F.lit(0)), F.get(inside, F.lit(0)))
    return cited.withColumn("s", F.when(F.col("answer").isNotNull(), source)).select(
        "question_id", "context", "answer", F.col("s.file_id").alias("file_id"), F.col("s.page").alias("page"))


def compare_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected answer beside the top retrieved chunk, with token overlap and containment."""
    chunks = chunk_vectors(spark, tables_dir)
    hits = rt.nearest_chunks(chunks, question_vectors(spark, tables_dir), TOP_K)
    top = hits.where(F.col("rank") == 1).join(chunks.select(*rt.CHUNK_KEY, F.col("text").alias("produced")),
                                              rt.CHUNK_KEY, "inner").select("question_id", "produced")
    q = questions(spark, tables_dir).join(top, "question_id", "left")
    contains = F.coalesce(F.instr(F.col("produced"), F.trim(F.col("expected_answer"))) > 0, F.lit(False))
    return q.select("question_id", "question", "expected_answer", "produced",
                    rt.token_overlap(F.col("expected_answer"), F.col("produced")).alias("overlap"),
                    contains.alias("contains"))


def retrieval_sweep(spark: SparkSession, tables_dir: str, settings: list[tuple[int, int, str]] = SWEEP_SETTINGS) -> DataFrame:
    """Index, search and answer under each setting of chunk size, k and search
    type; mean token overlap and containment of the expected answers per setting."""
    qv = question_vectors(spark, tables_dir).persist()
    q = questions(spark, tables_dir)
    results = []
    by_size = {}
    for size, k, kind in settings:
        if size not in by_size:
            by_size[size] = chunk_vectors(spark, tables_dir, size)
        chunks = by_size[size]
        hits = (rt.nearest_chunks(chunks, qv, k) if kind == "similarity"
                else rt.mmr_chunks(chunks, qv, k, FETCH_K, MMR_LAMBDA).drop("score"))
        ctx = rt.format_context(q, hits, chunks)
        answers = generate_answers(prompts(spark, tables_dir, contexts=ctx)
                                   .select("question_id", "question", "context", "prompt"))
        scored = answers.join(q.select("question_id", "expected_answer"), "question_id").select(
            rt.token_overlap(F.col("expected_answer"), F.col("answer")).alias("overlap"),
            F.coalesce(F.instr(F.col("answer"), F.trim(F.col("expected_answer"))) > 0, F.lit(False)).alias("hit"))
        results.append(scored.agg(
            F.lit(size).alias("chunk_size"), F.lit(k).alias("k"), F.lit(kind).alias("search_type"),
            F.count(F.lit(1)).alias("n_questions"), F.avg("overlap").alias("mean_overlap"),
            F.avg(F.col("hit").cast("double")).alias("contains_rate")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---- reference SQL (DuckDB) -------------------------------------------------------

PAGE_SCAN_SQL = """
WITH f AS (SELECT file_id, file_name, string_split(content, chr(12)) AS parts FROM pdf_files
           WHERE content IS NOT NULL),
p AS (SELECT file_id, file_name, parts, unnest(generate_series(1, len(parts))) AS i FROM f)
SELECT file_id, file_name AS source, CAST(i - 1 AS INTEGER) AS page, parts[i] AS text FROM p WHERE parts[i] <> ''"""

CORPUS_CHECK_SQL = """
WITH c AS (SELECT count(*) AS n_documents,
                  CAST(coalesce(sum(CASE WHEN content IS NOT NULL THEN len(string_split(content, chr(12))) ELSE 0 END), 0)
                       AS BIGINT) AS n_pages FROM pdf_files)
SELECT n_documents, n_pages, n_documents >= 2 AS documents_ok, n_pages >= 50 AS pages_ok,
       n_documents >= 2 AND n_pages >= 50 AS passed FROM c"""
