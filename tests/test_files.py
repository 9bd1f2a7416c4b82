"""CSV round trips and the union of available source files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cairn.sources.files import read_csv, union_available_files, write_csv

SCHEMA = "applicant_id bigint, age int, interview_score double, hiring_decision int"


def test_csv_round_trip_keeps_missing_values(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "applicants.parquet")).select(
        "applicant_id", "age", "interview_score", "hiring_decision")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "a")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    assert back.subtract(df).count() == 0 and df.subtract(back).count() == 0
    assert back.where(F.col("interview_score").isNull()).count() == df.where(
        F.col("interview_score").isNull()).count()


def test_union_aligns_by_name_and_skips_missing(spark):
    base = tempfile.mkdtemp(prefix="sources-")
    a = spark.createDataFrame([(1, 30, 0.5, 1)], SCHEMA)
    b = spark.createDataFrame([(2, 40, 0.7, 0)], SCHEMA).select("hiring_decision", "interview_score", "age",
                                                                "applicant_id")  # columns reordered
    write_csv(a, os.path.join(base, "data_1"))
    write_csv(b, os.path.join(base, "data_2"))
    out = union_available_files(spark, [os.path.join(base, n) for n in ("data_1", "data_2", "data_3")])
    rows = sorted(tuple(r) for r in out.select("applicant_id", "age", "interview_score", "hiring_decision")
                  .collect())
    assert rows == [(1, 30, 0.5, 1), (2, 40, 0.7, 0)]
    with pytest.raises(FileNotFoundError):
        union_available_files(spark, [os.path.join(base, "data_3")])


def test_csv_gives_every_value_back(spark, tmp_path):
    # Texts made up for the test: whatever a careless format would lose.
    texts = [None, "", " ", " outer ", "a,b", '"', '""', '"quoted"', "back\\slash", "\\", '\\"', "\\N", "line\nbreak", "\r\n", "a\rb", "\n", "\t",
             "#x", "null", "NaN", "é 漢字 🎉", "'", "trailing\\\\", ',"', "text"]
    numbers = [None, 0.1, float("nan"), 1e-300, 123456789.12345678, -0.0, float("inf"), float("-inf")]
    rows = [(t, i, numbers[i % len(numbers)], dt.datetime(2025, 1, 1, 0, 0, 0, i), dt.date(2025, 1, 1), t) for i, t in enumerate(texts)]
    rows += [rows[3], (None,) * 6]
    schema = "a string, i int, x double, at timestamp, day date, b string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "csv"), max_rows=4)
    back = read_csv(spark, str(tmp_path / "csv"), schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
