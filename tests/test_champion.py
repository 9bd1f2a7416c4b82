"""Jobs that use the monthly champions, with small models."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from cairn.plans import hiring as hp
from cairn.plans import hiring_files


def test_files_hand_every_row_on(spark, sf001, tmp_path):
    for _ in range(2):  # a rerun replaces the files
        out = hiring_files.hiring_file_handoff(spark, sf001, out_dir=str(tmp_path))
    merged = hp.merge_available_sources(spark, sf001).where(F.col(hp.LABEL).isNotNull())
    assert out.drop("split").schema == merged.schema
    assert sorted(map(repr, out.drop("split").collect())) == sorted(map(repr, merged.collect()))
    want = hp.split_rows(merged).groupBy("split", hp.LABEL).count()
    assert sorted(map(tuple, out.groupBy("split", hp.LABEL).count().collect())) == sorted(map(tuple, want.collect()))
    assert os.path.isdir(tmp_path / f"run_date={hp.MERGE_DATE}" / "merged")
