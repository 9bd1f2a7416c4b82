"""The corpus pipeline on documents made up for the test, with odd rows and columns named like its own."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, topic string, tokens string, probability string, "
           "sampled string, maybe string, row string, component_id string, _word string")


def documents(spark, prose):
    rows = [(i, prose(i, 80), "en" if i % 3 else None, f"s{i % 4}", 1) for i in range(300)]
    rows += [(1000 + i, prose(7, 80), "en", "s1", 1) for i in range(40)]  # copies of document 7
    rows += [(2000 + i, f"vile {prose(500 + i, 60)} vile", "en", "s2", 1) for i in range(60)]  # labelled toxic
    rows += [rows[3]] * 3 + [(3000, None, None, None, None), (3001, "", "en", "s0", 0), (None, prose(900), "en", "s0", 1)]
    return spark.createDataFrame([(*r, *(f"{name}{r[0]}" for name in "tkpsmrcw")) for r in rows], COLUMNS)


def test_stages_keep_rows_whole_and_once(spark, prose, tmp_path):
    docs = documents(spark, prose)
    labels = docs.where("doc_id < 200 OR doc_id BETWEEN 2000 AND 2999").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 2000).cast("int").alias("toxic"))
    labels.distinct().write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, str(tmp_path))
        if name != "packing":
            assert after.columns == docs.columns
            after.write.parquet(str(tmp_path / name))
            after = spark.read.parquet(str(tmp_path / name))
            kept[name] = Counter(map(tuple, after.collect()))
            assert not kept[name] - Counter(map(tuple, before.collect()))  # every row as it was
            before = after
    toxic, single, mixed = ({r[0] for r in kept[n]} for n in ("toxicity", "near_duplicates", "mixing"))
    assert not any(i and 2000 <= i < 3000 for i in toxic) and {*range(300), *range(1000, 1040), 3000, 3001, None} <= toxic
    assert single == {*range(300), 3000, 3001, None} and set(kept["near_duplicates"].values()) == {1}
    assert 0 < len(mixed) <= len(single)
    packed = {r["doc_id"] for r in after.collect()}
    assert packed == mixed


def test_no_documents(spark, prose, tmp_path):
    documents(spark, prose).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
