"""Exact search against brute force, MMR laws and approximate-search recall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import retrieval as rt

CHUNK_SCHEMA = "file_id bigint, page int, chunk_no int, vector array<float>"
QUERY_SCHEMA = "question_id bigint, vector array<float>"


def _data(spark, n=300, q=12, dim=16, seed=0):
    rng = np.random.default_rng(seed)
    C = rng.normal(size=(n, dim)).astype(np.float32)
    C[:20] = C[0]  # exact copies: ties broken by the chunk key
    C[20] = 0.0    # a zero vector
    Q = rng.normal(size=(q, dim)).astype(np.float32) * 3  # not unit length
    chunks = spark.createDataFrame([(i // 10, i % 10, 0, C[i].tolist()) for i in range(n)], CHUNK_SCHEMA)
    queries = spark.createDataFrame([(1000 + j, Q[j].tolist()) for j in range(q)], QUERY_SCHEMA)
    return C, Q, chunks.repartition(4), queries


def test_nearest_matches_brute_force(spark):
    C, Q, chunks, queries = _data(spark)
    got = rt.nearest_chunks(chunks, queries, 5).collect()
    keys = [(i // 10, i % 10, 0) for i in range(len(C))]
    for j in range(len(Q)):
        d = np.sqrt(((C.astype(np.float64) - Q[j].astype(np.float64)) ** 2).sum(1))
        order = sorted(range(len(C)), key=lambda i: (d[i], keys[i]))[:5]
        mine = sorted((r for r in got if r["question_id"] == 1000 + j), key=lambda r: r["rank"])
        assert [(r["file_id"], r["page"], r["chunk_no"]) for r in mine] == [keys[i] for i in order]
        assert [r["distance"] for r in mine] == pytest.approx([d[i] for i in order])


def test_mmr_with_lambda_one_is_cosine_top_k(spark):
    C, Q, chunks, queries = _data(spark, seed=1)
    mmr = rt.mmr_chunks(chunks, queries, k=3, fetch_k=20, lam=1.0).collect()
    near = rt.nearest_chunks(chunks, queries, 20).collect()
    for j in range(len(Q)):
        cand = sorted((r for r in near if r["question_id"] == 1000 + j), key=lambda r: r["rank"])
        def cos(r):
            v = C[r["file_id"] * 10 + r["page"]].astype(np.float64)
            q = Q[j].astype(np.float64)
            n = np.linalg.norm(v) * np.linalg.norm(q)
            return 0.0 if n == 0 else float(v @ q / n)
        expected = sorted(range(len(cand)), key=lambda i: (-cos(cand[i]), i))[:3]
        mine = sorted((r for r in mmr if r["question_id"] == 1000 + j), key=lambda r: r["rank"])
        assert [(r["file_id"], r["page"]) for r in mine] == [(cand[i]["file_id"], cand[i]["page"]) for i in expected]


def test_mmr_picks_are_distinct(spark):
    _, _, chunks, queries = _data(spark, seed=2)
    mmr = rt.mmr_chunks(chunks, queries, k=3, fetch_k=20, lam=0.5)
    assert mmr.groupBy("question_id").agg(F.count_distinct("file_id", "page", "chunk_no").alias("n")) \
        .where("n <> 3").count() == 0


def test_approximate_search_of_all_lists_is_exact(spark, monkeypatch):
    monkeypatch.setattr(rt, "FIT_CHUNKS", 200)
    monkeypatch.setattr(rt, "CHUNK_BLOCK_ROWS", 16)  # the 20 copies fill more than one block
    _, _, chunks, queries = _data(spark, seed=3)
    approx = rt.approx_nearest_chunks(chunks, queries, 5, n_lists=8, n_probe=8)
    assert sorted(approx.collect()) == sorted(rt.nearest_chunks(chunks, queries, 5).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_recall(spark, data_root, scale):
    import os
    from cairn.plans import retrieval
    tables = os.path.join(data_root, scale)
    chunks = retrieval.chunk_vectors(spark, tables)
    qv = retrieval.question_vectors(spark, tables)
    exact = {(r["question_id"], r["file_id"], r["page"], r["chunk_no"])
             for r in rt.nearest_chunks(chunks, qv, 3).collect()}
    approx = rt.approx_nearest_chunks(chunks, qv, 3).collect()
    got = {(r["question_id"], r["file_id"], r["page"], r["chunk_no"]) for r in approx}
    assert len(got) == len(approx)  # no chunk repeats within a question
    assert len(exact & got) >= 0.9 * len(exact)


def test_render_template_keeps_braces_in_values(spark):
    df = spark.createDataFrame([("{context} and {question}", "ctx")], "q string, c string")
    out = df.select(rt.render_template("Q: {question} C: {context} {other}",
                                       {"question": F.col("q"), "context": F.col("c")})).first()[0]
    assert out == "Q: {context} and {question} C: ctx {other}"


def test_query_blocks_give_the_same_answer(spark, monkeypatch):
    _, _, chunks, queries = _data(spark, seed=3)
    whole = sorted(tuple(r) for r in rt.nearest_chunks(chunks, queries, 4).collect())
    monkeypatch.setattr(rt, "QUERY_BLOCK_ROWS", 3)  # forces blocks of a few queries and chunks
    monkeypatch.setattr(rt, "CHUNK_BLOCK_ROWS", 70)
    blocked = sorted(tuple(r) for r in rt.nearest_chunks(chunks, queries, 4).collect())
    assert blocked == whole and len(whole) == 48
    assert rt.nearest_chunks(chunks.limit(0), queries, 4).collect() == rt.nearest_chunks(chunks, queries.limit(0), 4).collect() == []


def test_a_failing_question_leaves_the_other_answers(spark):
    from cairn.plans import retrieval

    def generator(batch):
        # Made up for the test: a language model that refuses one prompt.
        if (batch["prompt"] == "bad").any():
            raise ValueError("refused")
        return batch["prompt"].str.upper()

    asked = spark.createDataFrame([(1, "good"), (2, "bad"), (3, "fine")], "question_id bigint, prompt string").coalesce(1)
    out = {r["question_id"]: (r["answer"], r["attempts"], r["error"]) for r in retrieval.generate_answers(asked, generator).collect()}
    assert out == {1: ("GOOD", 1, None), 2: (None, 3, "ValueError: refused"), 3: ("FINE", 1, None)}


def test_answers_cite_the_page_they_stand_on(spark, sf001):
    from cairn.plans import retrieval
    got = retrieval.cited_answers(spark, sf001).toPandas()
    pages = {(r["file_id"], r["page"]): r["text"] for r in retrieval.page_scan(spark, sf001).collect()}
    hits = rt.nearest_chunks(retrieval.chunk_vectors(spark, sf001), retrieval.question_vectors(spark, sf001), 3).toPandas()
    near = {q: set(zip(g["file_id"], g["page"])) for q, g in hits.groupby("question_id")}
    assert len(got) == retrieval.questions(spark, sf001).count() and got["answer"].notna().mean() > 0.5
    for r in got.itertuples():
        if r.answer is None:
            assert r.file_id != r.file_id and r.page != r.page
        else:
            assert r.answer in pages[r.file_id, r.page] and (r.file_id, r.page) in near[r.question_id]
            assert f", p. {int(r.page) + 1}]\n" in r.context


def test_own_encoder_formatter_and_generator(spark, tmp_path):
    from cairn.plans import retrieval
    # Made up for the test: two pages on two subjects, and a question that the generator refuses.
    spark.createDataFrame([(1, "a.pdf", "cats sleep\fdogs bark"), (2, "b.pdf", "x")], "file_id long, file_name string, content string").write.parquet(
        str(tmp_path / "pdf_files.parquet"))
    spark.createDataFrame([(7, "about dogs"), (8, "about cats"), (9, "refused")], "question_id long, question string").coalesce(1).write.parquet(
        str(tmp_path / "rag_questions.parquet"))

    def generator(batch):
        if (batch["question"] == "refused").any():
            raise ValueError("no")
        return batch["context"].str.split("|").str[0]

    out = retrieval.cited_answers(
        spark, str(tmp_path), encoder=lambda text: F.array(F.contains(text, F.lit("cats")).cast("double"), F.contains(text, F.lit("dogs")).cast("double")),
        formatter=lambda source, page, text: F.concat(text, F.lit("|"), source), generator=generator)
    assert {r["question_id"]: (r["answer"], r["file_id"], r["page"]) for r in out.collect()} == {
        7: ("dogs bark", 1, 1), 8: ("cats sleep", 1, 0), 9: (None, None, None)}


def test_distances_are_held_in_small_tables():
    import tracemalloc
    points = np.random.default_rng(2).normal(size=(16_384, 4))
    keys = np.stack([np.arange(len(points))] * 3, axis=1)
    tracemalloc.start()
    found = list(rt._block_top(keys, points, points[:600], 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [int(at[0]) for at, _ in found] == list(range(600))
    assert peak < 64 << 20
