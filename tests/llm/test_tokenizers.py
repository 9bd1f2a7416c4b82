"""Encoding, decoding and aligning against the tokenizers' own libraries."""

import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import tiktoken

from cairn.llm import byte_bpe, jobs, token_links
from cairn.llm.alignment import Aligner, align_tokens, byte_ranges, join

# Made up for the tests: texts that tokenizers often trip over.
ODD = [None, "", " ", "a", " a ", "a  b", "a\nb \t c", "<s> </s> <|endoftext|> x", "▁a ▁ y", "é日本 語　x 🎉🎉 y", "\x00 a \x1c c",
       "<0x41> 'll it's 12,345", "w" * 9000, "ab" * 4000, "a b " * 3000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    kinds = ["ab ", "aeiou stnr\n 1", "éü漢字本 🎉x ", "a▁ b", "  \t\nab", "etaoin'shrdlu "]
    return ODD + ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 90))) for _ in range(300)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    path = jobs.tokenizer_path(jobs.MULTILINGUAL_RANKS)
    ranks = {token.encode("latin-1"): i for token, i in byte_bpe.load_ranks(path).items()}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("ids", byte_bpe.token_ids(path))
    for row in df.withColumn("back", byte_bpe.token_bytes(path, "ids")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "").encode()
    assert df.limit(0).collect() == []


def test_long_texts_are_cut_without_changing_ids(monkeypatch, texts):
    ranks = byte_bpe.load_ranks(jobs.tokenizer_path(jobs.MULTILINGUAL_RANKS))
    encoder = byte_bpe.Encoder(ranks, byte_bpe.token_halves(ranks))
    whole = [encoder.encode(t or "") for t in texts]
    monkeypatch.setattr(byte_bpe, "RUN", 3)
    assert [encoder.encode(t or "") for t in texts] == whole


@pytest.fixture(scope="module")
def aligner():
    a, b = map(jobs.tokenizer_path, jobs.ALIGNED)
    with open(a, encoding="utf-8") as a_file, open(b, "rb") as b_file:
        return Aligner(a_file.read(), b_file.read())


def plain_groups(aligner, text):
    """Groups from both libraries' tokens of the whole text, one token after the other."""
    if not text:
        return []
    sides = [[(i, aligner.a_bytes[i]) for i in aligner.a.encode(f" {text}", add_special_tokens=False).ids],
             [(i, aligner.b_bytes[i]) for i in aligner.b.encode(text)]]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end) + 1 for e in ends]
        groups.append(tuple([i for i, _ in side[a:b]] for side, a, b in zip(sides, at, stop)))
        at = stop
    return groups


def listed(a_ids, b_ids, a_sizes, b_sizes):
    a, b = iter(a_ids), iter(b_ids)
    return [([next(a) for _ in range(m)], [next(b) for _ in range(n)]) for m, n in zip(a_sizes, b_sizes)]


def test_fragments_join_in_any_order(aligner, texts):
    for text in texts[3:120]:
        parts = list(byte_ranges(text, 11))
        found = list(aligner.fragments([p[2] for p in parts], [p[:2] for p in parts]))
        left = reduce(join, found)
        right = reduce(lambda x, y: join(y, x), reversed(found))
        want = plain_groups(aligner, text)
        if not want:
            assert left is None and right is None
            continue
        assert listed(*map(list, left))[:-1] == want == listed(*map(list, right))[:-1]
        assert left.a_sizes[-1] == left.b_sizes[-1] == 0


@pytest.mark.parametrize("range_bytes", [64, 1 << 16])
def test_documents_align_as_whole_texts_do(spark, aligner, texts, range_bytes):
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate([*texts[:60], texts[-1], texts[-1]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, a_ids string").repartition(3)
    got = align_tokens(df, *map(jobs.tokenizer_path, jobs.ALIGNED), range_bytes=range_bytes).collect()
    assert len(got) == len(rows)
    assert {r[0]: listed(*r[1:]) for r in got} == {i: plain_groups(aligner, t) for i, t, _ in rows}


def test_link_strength_counts_documents(spark, aligner, texts, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_TOKENS", 500)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[:50], *texts[-30:], texts[-1]])], "doc_id long, text string").repartition(3)
    aligned = align_tokens(df, *map(jobs.tokenizer_path, jobs.ALIGNED))
    got = {r["doc_id"]: r for r in token_links.link_strength(aligned.withColumn("groups", token_links.groups_text())).collect()}
    groups = {r["doc_id"]: plain_groups(aligner, r["text"]) for r in df.collect()}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    held, most = Counter(pair for own in links.values() for pair in own), defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for i, own in links.items():
        assert got[i]["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups[i])
        assert (got[i]["n_links"], got[i]["n_best"], got[i]["count_sum"]) == (
            sum(own.values()), sum(n for p, n in own.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in own.items()))
    assert len(got) == len(links)
    assert token_links.link_strength(aligned.limit(0)).collect() == []
