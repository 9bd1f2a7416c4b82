"""Operators on texts against plain versions of the same rules."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import near_duplicates, token_counts, toxicity
from cairn.llm.components import connected_components, find, unite
from cairn.llm.license_scan import NOTICES, PHRASES, NoticeFinder, license_notices

ODD = [None, "", "   ", "one", "a b c", "a b c", "\x1c x y", "é ́a İstanbul ΟΣ 日本 🎉", "It's <|endoftext|> DON'T", "w" * 50_000]


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_groups_equal_brute_force(spark, prose):
    texts = list(ODD)
    for k in range(12):
        words = prose(k, 120).split()
        texts += [" ".join(words)] * 3
        for edit in range(8):  # some copies stay above the similarity and some do not
            changed = list(words)
            for at in range(edit):
                changed[(at * 37 + edit) % 120] = f"new{edit}"
            texts.append(" ".join(changed))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    sets, parent = [shingles(t) for t in texts], {}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                unite(parent, i, j)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(df, threshold=0.85).collect()}
    assert got == {i: (len(s), find(parent, i)) for i, s in enumerate(sets)}


def test_similar_texts_that_share_a_passage_stay_apart(spark, prose):
    common = prose(99, 70)
    rows = [(i, f"{common} {prose(i, 20)}") for i in range(80)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.8).collect()
    assert all(r["component_id"] == r["doc_id"] for r in got) and len(got) == 80


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [np.unique(items[:2000]), np.unique(items[500:2500]), items[:3], items[2990:2991], items[:0]]
    a, b, small, one, none = near_duplicates.signatures(sets, 256)
    assert abs((a == b).mean() - 0.6) < 0.12
    assert np.isfinite(small).all() and len(np.unique(np.floor(one))) == 256 and np.isinf(none).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)}


def test_token_counts_equal_the_library(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "x==y ≠ 12,345 'S i'll", *(prose(i) for i in range(5))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: r["n"] for r in df.select("i", token_counts.token_count(path).alias("n")).collect()}
    library = token_counts.load_tokenizer(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_license_phrases_and_wrong_letters(spark):
    # Notices made up for the test, some with deliberate errors.
    texts = ["Released UNDER the MIT-license. under the mit license", "free under the mut license", "under the mit licensed work",
             "Apache License,  Version 2.0", "GNU General Pubic License", "nothing here", None, "", "CC BY-NC 4.0 é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = [r[0] for r in df.orderBy("i").select(license_notices()).collect()]
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in out] == [
        (9, 2, 1, 5, "mit", "mit"), (5, 0, None, None, "", "mit"), (5, 0, None, None, "", "mit"), (5, 1, 0, 0, "apache-2", "apache-2"),
        (4, 0, None, None, "", "gpl"), (2, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (6, 1, 0, 0, "cc-by-nc", "cc-by-nc")]
    assert out[0].score == 1 and 0.9 < out[1].score < 1 and out[5].score == 0


def test_neighbouring_notices_are_all_found():
    # Notices made up for the test, the first with a deliberate error.
    spans = NoticeFinder(PHRASES, NOTICES)(" gnu general public licence gnu general public license ")[1]
    assert spans == [("gpl", 0, "gnu general public licence", 1), ("gpl", 4, "gnu general public license", 0)]


def test_word_numbers_in_a_text_full_of_notices():
    # A text made up for the test: a phrase again and again, after words of several bytes each.
    places, spans = NoticeFinder(PHRASES, NOTICES)(" é 漢字 " + "cc by nc " * 50_000)
    assert [w for w, _ in places] == list(range(2, 150_002, 3)) and {label for _, label in places} == {"cc-by-nc"}


@pytest.fixture(scope="module")
def scored(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    return model, docs.join(labels.where(held), "doc_id").select("toxic", toxicity.toxicity_score(model).alias("s")).toPandas()


def test_toxicity_on_held_out_labels(scored):
    toxic, flagged = scored[1]["toxic"] == 1, scored[1]["s"] >= 0.3
    assert (toxic & flagged).sum() / toxic.sum() > 0.8
    assert (toxic & flagged).sum() / flagged.sum() > 0.85


def test_toxicity_of_odd_texts_and_missing_labels(spark, scored):
    df = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r[0] <= 1 for r in df.select(toxicity.toxicity_score(scored[0])).collect())
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    none = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity_score(none)).first()[0] < 1e-9


def test_toxicity_thresholds_fit_the_real_share_of_toxic_texts(spark):
    # Texts made up for the test: "vile" is nearly always toxic; "rude" is in many toxic texts, but in more clean ones.
    kinds = ["vile"] * 120 + ["rude"] * 80 + ["vile"] * 18 + ["rude"] * 540 + ["calm"] * 1242
    rows = [(i, f"{kind} river {'stone market window'.split()[i % 3]}", "xx" if i % 5 == 0 else "yy", int(i < 200)) for i, kind in enumerate(kinds)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"), max_per_class=200)
    assert set(model.thresholds) == {"xx", "yy"}
    flagged = df.where(toxicity.toxicity_score(model) >= toxicity.toxicity_threshold(model)).select(F.split("text", " ")[0]).distinct()
    assert [r[0] for r in flagged.collect()] == ["vile"]
