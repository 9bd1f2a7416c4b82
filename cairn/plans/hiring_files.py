"""Handing a run's hiring data from step to step as CSV files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import hiring as hp
from cairn.session import job_dir
from cairn.sources.files import read_csv, write_csv


def hiring_file_handoff(spark: SparkSession, tables_dir: str, run_date: dt.date = hp.MERGE_DATE, out_dir: str | None = None) -> DataFrame:
    """Merge a run date's sources, split the labelled rows, and pass each step's result on as CSV files.

    The files lie under the run date and a rerun replaces them. Returns the
    rows of the train and test files as the next step reads them.
    """
    base = os.path.join(out_dir or job_dir(spark, "hiring_files"), f"run_date={run_date}")
    merged = hp.merge_available_sources(spark, tables_dir, run_date)
    schema = merged.schema
    write_csv(merged, os.path.join(base, "merged"))
    stored = read_csv(spark, os.path.join(base, "merged"), schema)
    split = hp.split_rows(stored.where(F.col(hp.LABEL).isNotNull()))
    parts = []
    for name in ("train", "test"):
        write_csv(split.where(F.col("split") == name).select(schema.names), os.path.join(base, name))
        parts.append(read_csv(spark, os.path.join(base, name), schema).select(F.lit(name).alias("split"), "*"))
    return parts[0].unionByName(parts[1])
