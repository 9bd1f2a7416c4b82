"""Reading the input tables of a table folder."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession


# A task with fewer rows than this costs more to start than to run; none gets more than the second number.
LEAST_ROWS_OF_A_TASK, MOST_ROWS_OF_A_TASK = 25_000, 1_000_000


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the input
    has fewer splits than the cluster has cores (small files). Large inputs
    already have many splits and are returned unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_few_partitions(df: DataFrame) -> DataFrame:
    """``df`` in no more partitions than its rows need, for work that passes over them many times."""
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(min(cores, math.ceil(n / LEAST_ROWS_OF_A_TASK)), math.ceil(n / MOST_ROWS_OF_A_TASK), 1))
