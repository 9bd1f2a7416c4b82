"""Splits, folds and samples: exact sizes, disjoint, seeded and layout-independent."""

import math
from fractions import Fraction

import numpy as np
import pytest

from pyspark.sql import functions as F

from cairn.operators import quantiles, sampling
from cairn.session import cut_lineage


def _rows(spark):
    # labelled rows made up for the test
    # 3 classes of uneven size, plus exact copies of some rows
    data = [(i, i % 3 if i % 7 else 1) for i in range(1, 1001)] + [(5, 2), (5, 2), (10, 1)]
    return spark.createDataFrame(data, "id bigint, y int")


def quotas(spark, counts, fraction):
    df = spark.createDataFrame([(y,) for y, n in counts.items() for _ in range(n)], "y int")
    return {r["y"]: r["quota"] for r in sampling.stratified_quotas(df, "y", fraction).collect()}


def test_quotas_largest_remainder(spark):
    q = quotas(spark, {0: 5, 1: 3, 2: 2}, Fraction(1, 3))
    assert sum(q.values()) == math.ceil(10 / 3)
    assert q == {0: 2, 1: 1, 2: 1}
    # ties in remainder go to the lower label
    assert quotas(spark, {0: 1, 1: 1}, Fraction(1, 2)) == {0: 1, 1: 0}
    assert quotas(spark, {}, Fraction(1, 2)) == {}


def test_split_exact_and_partition_independent(spark):
    df = _rows(spark)
    counts = {r["y"]: r["count"] for r in df.groupBy("y").count().collect()}
    quota = quotas(spark, counts, Fraction(1, 5))
    a = sampling.stratified_split(df, "y", ["id"], Fraction(1, 5), 42)
    got = {r["y"]: r["count"] for r in a.where("split = 'test'").groupBy("y").count().collect()}
    assert got == {k: v for k, v in quota.items() if v}
    assert a.count() == df.count()
    b = sampling.stratified_split(df.repartition(7), "y", ["id"], Fraction(1, 5), 42)
    key = lambda d: sorted((r["id"], r["y"], r["split"]) for r in d.collect())
    assert key(a) == key(b)


def test_split_takes_any_number_of_labels(spark):
    df = spark.range(300_000).withColumn("y", F.least("id", F.lit(120_000)))
    test = sampling.stratified_split(df, "y", ["id"], Fraction(1, 5), 1).where("split = 'test'").groupBy("y").count()
    # 120,000 labels with a row each and one with 180,000: the common one gets its exact fifth, then the lowest of the others.
    got = test.agg(F.count_if(F.col("count") == 36_000), F.count_if(F.col("count") == 1), F.max(F.when(F.col("count") == 1, F.col("y")))).first()
    assert tuple(got) == (1, 24_000, 23_999)


def test_folds_sizes(spark):
    df = _rows(spark)
    f = sampling.stratified_folds(df, "y", ["id"], 3, 7)
    for y, n in {r["y"]: r["count"] for r in df.groupBy("y").count().collect()}.items():
        sizes = [f.where((F.col("y") == y) & (F.col("fold") == k)).count() for k in range(3)]
        assert sorted(sizes, reverse=True) == sizes
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == n


def test_sample_n_exact_and_repeatable(spark):
    df = _rows(spark)
    s1 = sorted(r[0] for r in sampling.sample_n(df, 100, 42, ["id"]).collect())
    s2 = sorted(r[0] for r in sampling.sample_n(df.repartition(5), 100, 42, ["id"]).collect())
    assert len(s1) == 100 and s1 == s2
    assert sampling.sample_n(df, 5000, 42, ["id"]).count() == df.count()


def test_seeded_rank_matches_plain_rank(spark):
    from cairn.functions.seeded import seeded_hash
    from pyspark.sql import Window
    df = spark.createDataFrame([(i, i % 2) for i in range(500)], "id bigint, y int")
    ranked = sampling.seeded_rank(df, 3, ["id"], ["y"], rank_col="r")
    plain = df.withColumn("r2", F.row_number().over(Window.partitionBy("y").orderBy(seeded_hash(3, "id"), "id")))
    j = ranked.join(plain, ["id", "y"])
    assert j.where(F.col("r") != F.col("r2")).count() == 0


def test_exact_quantiles_match_percentile(spark):
    rng = np.random.default_rng(4)
    vals = [(str(i % 3), float(x)) for i, x in enumerate(rng.normal(size=3000).round(3))]
    vals += [("0", float("nan")), ("1", None), (None, 2.0), (None, 4.0)]  # missing values are ignored, a missing group is one
    df = spark.createDataFrame(vals, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    direct = {r["g"]: list(r["q"]) for r in df.where(~F.isnan("v")).groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    got = quantiles.exact_quantiles_long(df, "g", "v", probs)
    assert got.keys() == direct.keys()
    for g in direct:
        assert got[g] == pytest.approx(direct[g])


def test_quantiles_sort_value_counts_not_rows(spark, monkeypatch):
    stored = []

    def keep(df, name):
        stored.append(cut_lineage(df, name))
        return stored[-1]

    monkeypatch.setattr(quantiles, "cut_lineage", keep)
    values = [float(i) if i % 20 == 0 else 0.0 for i in range(10_000)]  # 95% zeros
    df = spark.createDataFrame([(v, None) for v in values], "v double, empty double")
    probs = [0.25, 0.5, 0.97, 0.9999]
    got = quantiles.exact_quantiles(df, ["v", "empty"], probs)
    assert got["v"] == pytest.approx(list(np.quantile(values, probs)))
    assert got["empty"] == [None] * 4
    assert stored[0].count() == len(set(values))
