"""Operators on URLs, keys, token counts and vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import mixing, packing, sharding, small_world, url_reputation, vector_duplicates, vector_search
from cairn.llm.components import find, unite


def test_domains_stand_under_shared_country_suffixes(spark):
    want = {"www.tax.gov.uk": "tax.gov.uk", "a.b.com.ar": "b.com.ar", "a.telecom.ar": "telecom.ar", "a.b.de": "b.de",
            "x.co.info": "co.info", "gov.uk": "gov.uk", "localhost": "localhost", "": ""}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r[0]: r[1] for r in hosts.select("host", url_reputation.registered_domain(F.col("host"))).collect()} == want


def test_longest_rule_wins_and_hosts_without_rule_follow_reputation(spark):
    # Hosts made up for the test: one bad, one good, one with a single bad page.
    rows = [(f"http://bad.org/{i}", 1) for i in range(60)] + [(f"http://good.org/{i}", 0) for i in range(200)]
    rows += [("http://new.org/x", 1), ("HTTP://A.Example.COM/en/?q", None), ("http://example.com/de/", None), ("no url", None), (None, None)]
    rules = {"com/": "allow", "example.com/en/": "block"}
    out = {r["url"]: r for r in url_reputation.judge_urls(spark.createDataFrame(rows, "url string, bad int"), rules).collect()}
    assert len(out) == len(rows)
    assert (out["http://bad.org/1"].verdict, out["http://good.org/1"].verdict, out["http://new.org/x"].verdict) == ("block", "allow", "allow")
    first = out["HTTP://A.Example.COM/en/?q"]
    assert (first.host, first.path, first.rule, first.verdict) == ("a.example.com", "/en/", "example.com/en/", "block")
    assert out["http://example.com/de/"].rule == "com/" and (out[None].host, out[None].rule) == ("", None)


def test_jump_hash_moves_keys_only_to_the_new_shard():
    keys = np.random.default_rng(3).integers(-2**63, 2**63, 20_000)
    for n in (1, 2, 7, 16):
        old, new = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert ((new == old) | (new == n)).all() and abs((new == n).mean() - 1 / (n + 1)) < 0.02


def test_slots_have_no_gaps(spark):
    df = spark.createDataFrame([(i if i % 50 else None, "s") for i in range(500)], "k long, slot string")
    out = sharding.assign_shards(df, "k", 4).toPandas()
    assert len(out) == 500 and all(sorted(g["slot"]) == list(range(len(g))) for _, g in out.groupby("shard"))


def test_raking_meets_all_marginals():
    tokens = np.array([40.0, 10, 5, 45])
    groups = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    fitted = mixing.rake(tokens, groups, [np.array([0.3, 0.7]), np.array([0.6, 0.4])])
    assert np.allclose(np.bincount(groups[0], fitted), [30, 70]) and np.allclose(np.bincount(groups[1], fitted), [60, 40])


def test_sample_meets_targets(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 == 0, "a").otherwise("b").alias("source"),
                                    F.when(F.col("id") % 2 == 0, "x").alias("lang"), F.lit(10).alias("n"))
    out = mixing.sample_to_targets(df, "doc_id", "n", {"source": {"a": 0.5}, "lang": {"x": 0.5}}).toPandas()
    kept = out[out["sampled"]]
    assert len(out) == 20_000 and abs((kept["source"] == "a").mean() - 0.5) < 0.03 and abs((kept["lang"] == "x").mean() - 0.5) < 0.03
    assert mixing.sample_to_targets(df.limit(0), "doc_id", "n", {"source": {"a": 0.5}}).count() == 0


def test_packing_keeps_every_token_once(spark):
    sizes = [0, None, 1, 512, 513, 4096, 4097, 10_000, *range(5, 900, 7)]
    df = spark.createDataFrame([(i, n, 1) for i, n in enumerate(sizes)], "doc_id long, n long, piece int")
    out = packing.pack_documents(df, "doc_id", "n").toPandas()
    assert out.groupby("doc_id")["length"].sum().tolist() == [n or 0 for n in sizes]
    for _, bin_ in out.groupby("bin_id"):
        bin_ = bin_.sort_values(["bin_offset", "length"])
        assert bin_["bin_offset"].tolist() == np.cumsum([0, *bin_["length"]])[:-1].tolist()
        capacity, held = bin_["bin_length"].iloc[0], bin_["length"].sum()
        assert held <= capacity == min(x for x in packing.LENGTHS if x >= held)


@pytest.fixture(scope="module")
def vectors():
    """Clusters of near copies, equal vectors and lone ones, with odd rows at the end."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    near = np.repeat(centres[:6], 40, axis=0) + rng.normal(scale=0.08, size=(240, 16))
    rows = [x.tolist() for x in np.vstack([centres, near, np.repeat(centres[:1], 30, axis=0)])]
    return rows + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]


def test_vector_groups_equal_brute_force(spark, vectors):
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = vector_duplicates.vector_groups(df).toPandas().sort_values("vec_id")
    x = np.array(vectors[:330])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    component = np.arange(330)
    for _ in range(20):
        component = np.where(near, component[None], 330).min(axis=1)
    assert len(got) == len(vectors)
    assert got["n_links"].tolist() == [*(near.sum(axis=1) - 1), *[0] * 6]
    assert got["component_id"].tolist() == [*component, *range(330, 336)]


def test_links_are_held_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(vector_duplicates, "HELD_LINKS", 50)
    near = np.random.default_rng(3).normal(scale=0.05, size=(300, 8)) + np.repeat(np.eye(8)[:3], 100, axis=0)
    rows = pa.table({"id": np.arange(300), "copies": np.ones(300, np.int64), "order": np.arange(300), "dim": np.full(300, 8, np.int32),
                     "shard": np.zeros(300, np.int32), "vector": pa.array(near.tolist())})
    links = vector_duplicates._linked(0.9)(vector_duplicates._built(rows), rows).to_pydict()
    parent = {}
    for a, b in zip(links["id"], links["least"]):
        unite(parent, a, b)
    assert [find(parent, i) for i in range(300)] == [i // 100 * 100 for i in range(300)]
    assert sum(links["links"]) == 3 * 100 * 99


def test_search_tables_stay_small_however_large_the_shard():
    parts = list(small_world.tiles(np.arange(5000), 200_000))
    assert np.concatenate(parts).tolist() == list(range(5000))
    assert max(map(len, parts)) * 200_000 <= small_world.TILE_CELLS


def test_top_products_equal_brute_force(spark, vectors):
    whole = [[float(np.floor(256 * c)) for c in v] if v and None not in v and v[0] == v[0] else v for v in vectors]
    df = spark.createDataFrame(list(enumerate(whole)), "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(df, df.where("vec_id % 25 = 0"), k=5).toPandas().sort_values(["query_id", "rank"])
    able = [i for i, v in enumerate(whole) if v and len(v) == 16 and None not in v and v[0] == v[0]]
    x = {i: np.array(whole[i]) for i in able}
    for query, rows in got.groupby("query_id"):
        best = sorted((-int(x[query] @ x[i]), i) for i in able if i != query)[:5]
        assert list(zip(-rows["score"], rows["vec_id"])) == best
    assert got["query_id"].nunique() == len([i for i in able if i % 25 == 0])


def test_repeated_rows_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 41)]
    df = spark.createDataFrame(rows + [rows[39]] + [rows[37]] * 5, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(df, df.where("vec_id IN (1, 38)")).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == {
        (q, rank, i, q * i + 1) for q in (1, 38) for rank, i in enumerate([x for x in range(40, 30, -1) if x != q][:5], 1)}
    assert len(got) == 10


def test_equal_vectors_are_split_into_small_balls():
    ball = vector_search.Ball(np.ones((5000, 4)), np.arange(5000))
    sizes, open_ = [], [ball]
    while open_:
        some = open_.pop()
        open_ += some.halves
        sizes += [] if some.halves else [len(some.rows)]
    assert sum(sizes) == 5000 and max(sizes) <= vector_search.LEAF_ROWS
