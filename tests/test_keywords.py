"""Keyword search and the rank of the right page against plain versions of the same rules."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from cairn.operators import retrieval
from cairn.plans import retrieval as plans


def words(text):
    return regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())


def plain_scores(chunks, question):
    """Score of every chunk (key, text) for one question."""
    bags = [Counter(words(text)) for _, text in chunks]
    mean = sum(b.total() for b in bags) / len(bags)
    having = Counter(w for b in bags for w in b)
    return {key: sum(math.log(1 + (len(bags) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * b[w]
                     / (b[w] + 1.2 * (0.25 + 0.75 * b.total() / mean)) for w in set(words(question)) if b[w])
            for (key, _), b in zip(chunks, bags)}


@pytest.fixture(params=[(8192, 16_384), (7, 50)], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(retrieval, "QUERY_BLOCK_ROWS", request.param[0])
    monkeypatch.setattr(retrieval, "CHUNK_BLOCK_ROWS", request.param[1])


def test_best_matches_equal_scoring_every_chunk(spark, sf001, blocks):
    chunks = [((r["file_id"], r["page"], r["chunk_no"]), r["text"]) for r in plans.chunk_documents(spark, sf001).collect()]
    got = {(r["question_id"], r["rank"]): ((r["file_id"], r["page"], r["chunk_no"]), r["score"])
           for r in plans.keyword_top_k(spark, sf001).collect()}
    want = {}
    for q in plans.questions(spark, sf001).collect():
        scores = {k: round(s, 9) for k, s in plain_scores(chunks, q["question"]).items() if s > 0}
        for rank, key in enumerate(sorted(scores, key=lambda k: (-scores[k], k))[:3], 1):
            want[q["question_id"], rank] = (key, pytest.approx(scores[key], abs=2e-9))
    assert got == want and got


def test_page_ranks_equal_ranking_every_chunk(spark, sf001, blocks):
    chunks = plans.chunk_vectors(spark, sf001).collect()
    keyed = [((r["file_id"], r["page"], r["chunk_no"]), r["text"]) for r in chunks]
    pages = {(r["file_id"], r["page"]): " ".join(r["text"].split()) for r in plans.page_scan(spark, sf001).collect()}
    got = {(r["question_id"], r["search"]): (r["n_right_pages"], r["rank"], r["found"]) for r in plans.retrieval_quality(spark, sf001).collect()}
    want = {}
    for q in plans.question_vectors(spark, sf001).collect():
        answer = " ".join((q["expected_answer"] or "").split()).removesuffix(".")
        right = {k for k, text in pages.items() if words(answer) and answer in text}
        near = {k: -float(np.linalg.norm(np.array(r["vector"]) - np.array(q["vector"]))) for (k, _), r in zip(keyed, chunks)}
        for search, score in (("vector", near), ("keyword", plain_scores(keyed, q["question"]))):
            best = max((s for k, s in score.items() if k[:2] in right), default=None)
            rank = None if best is None else 1 + sum(s > best + 1e-6 for s in score.values())
            want[q["question_id"], search] = (len(right), rank, rank is not None and rank <= 3)
    assert got == want and any(rank for _, rank, _ in got.values())
