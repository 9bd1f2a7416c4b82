"""Named jobs over small tables made up for the tests."""

import numpy as np

from cairn.llm import jobs


def test_vectors_with_nan_or_infinity_are_no_neighbours(spark, tmp_path):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(120, 4)))]
    odd = [(50, [float("nan"), 1.0, 1.0, 1.0]), (200, [float("inf")] * 4), (201, [float("-inf"), 0.0, 0.0, 0.0]), (202, [9.0, 9.0, float("nan"), 9.0])]
    rows = [r for r in rows if r[0] != 50]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in rows}
    best = {(q, rank + 1, i, -s) for q in (0, 100)
            for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in got} == best


def test_a_page_has_the_outcome_of_its_own_document(spark, tmp_path):
    # Documents made up for the test: all open alike, and only those from 100 on are bad.
    opening = "The same opening words stand at the head of every one of these documents"
    ids = range(200)
    page = "<html><head><title>{}</title></head><body><p>{}</p></body></html>"
    ends = ["", "/", ".html", "?page=2", "#top"]
    spark.createDataFrame([(i, f"{opening} {i}") for i in ids], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in ids], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pages = [(i, f"http://{'good' if i < 100 else 'bad'}.org/en/{i}{ends[i % 5]}", page.format(opening[:60], f"{opening} {i}")) for i in ids]
    pages += [(200, "http://new.org/about", page.format(opening[:60], "")), (201, None, None), (202, "http://new.org/99999999999999999999", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: r for r in jobs.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(pages)
    assert [got[i]["verdict"] for i in ids] == ["allow"] * 100 + ["block"] * 100
    assert got[0]["bad_rate"] < 0.1 and got[100]["bad_rate"] > 0.9
