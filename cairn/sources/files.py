"""Reading and writing the row-oriented files at the edges: headed CSV and
JSON arrays of records, and the union of whichever source files exist."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Quotes are doubled, fields may span lines, and only an unquoted empty field is null. White space and digits stay.
CSV_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A headed CSV; empty fields are missing. A declared schema is used when
    given, and a value that does not fit it is an error; otherwise types are
    inferred, which costs one extra pass."""
    # The reader puts this in place of a missing field and then turns it to null; no text of a file equals it.
    missing = uuid.uuid4().hex
    reader = spark.read.options(**CSV_FORMAT, multiLine="true", nullValue=missing, emptyValue="", mode="FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, max_rows: int = 1_000_000) -> None:
    """Overwrite ``path`` with headed CSV parts (no index column), read back unchanged by ``read_csv``.

    A part is read by one task, as its texts may hold line breaks, so parts have at most ``max_rows`` rows.
    """
    df.write.mode("overwrite").options(**CSV_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=max_rows).csv(path)


def union_available_files(spark: SparkSession, paths: list[str], schema: T.StructType | str | None = None
                          ) -> DataFrame:
    """Union the CSV sources that exist and hold rows, aligned by column name
    (one multi-path CSV read would align by position); fail when none does."""
    frames = []
    for p in paths:
        try:
            df = read_csv(spark, p, schema)
        except Exception as e:  # a missing source file is skipped
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                continue
            raise
        if not df.isEmpty():
            frames.append(df)
    if not frames:
        raise FileNotFoundError("none of the source files exists or holds rows")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
