"""Episode statistics over step logs.

A step log has one row per ``(episode_id, step)``; rows may be delivered
twice, episodes may carry rows after their ending step, or end without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_steps(steps: DataFrame, step_cap: int, columns: list[str]) -> DataFrame:
    """Each step ``< step_cap`` once, up to and including its episode's first done or truncated step.

    Adds ``ends`` and the episode's ``end_step`` and ``end_truncated``, null
    for an episode that never ends.

    Plan: (1) one shuffle on ``(episode_id, step)`` removes repeated deliveries
    (hot episodes spread over their steps); (2) a partial aggregate finds each
    episode's ending step; (3) the ending step is joined back (one row per
    episode, AQE picks broadcast or skew-split sort-merge).
    """
    s = steps.filter(F.col("step") < F.lit(step_cap)).groupBy("episode_id", "step").agg(
        *[F.any_value(c).alias(c) for c in columns],
        F.max(F.col("done") | F.col("truncated")).alias("ends"),
        F.max(F.col("truncated")).alias("truncated"),
    )
    ends = (
        s.filter("ends")
        .groupBy("episode_id")
        .agg(F.min_by(F.struct(F.col("step").alias("end_step"), F.col("truncated").alias("end_truncated")),
                      F.col("step")).alias("e"))
        .select("episode_id", "e.end_step", "e.end_truncated")
    )
    return s.join(ends, "episode_id", "left").filter(
        F.col("end_step").isNull() | (F.col("step") <= F.col("end_step")))


def episode_returns(steps: DataFrame, step_cap: int, with_truncated: bool = False) -> DataFrame:
    """Undiscounted return per episode up to and including its first done or
    truncated step, counting only steps ``< step_cap``."""
    kept = counted_steps(steps, step_cap, ["policy", "reward"])
    out = kept.groupBy("episode_id").agg(
        F.any_value("policy").alias("policy"),
        F.count(F.lit(1)).cast("int").alias("n_steps"),
        F.sum("reward").alias("return"),
        F.max(F.col("end_step").isNotNull()).alias("complete"),
        F.coalesce(F.max("end_truncated"), F.lit(False)).alias("truncated"),
    )
    cols = ["policy", "episode_id", "n_steps", "return", "complete"]
    if with_truncated:
        cols.append("truncated")
    return out.select(*cols)


def return_stats(returns: DataFrame, baseline_policy: str = "random") -> DataFrame:
    """Mean and population deviation of returns per policy and the gap to a
    baseline policy (null when that policy is absent)."""
    stats = returns.groupBy("policy").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.avg("return").alias("mean_return"),
        F.stddev_pop("return").alias("std_return"),
    )
    # One row per policy: the window runs over a handful of rows.
    base = F.max(F.when(F.col("policy") == F.lit(baseline_policy), F.col("mean_return"))).over(
        Window.partitionBy())
    return stats.withColumn("vs_baseline", F.col("mean_return") - base)


def return_histogram(returns: DataFrame, edges: list[float]) -> DataFrame:
    """Counts of returns per policy in bins ``[e_i, e_i+1)``, the last one closed.

    Returns outside ``[edges[0], edges[-1]]`` are ignored; empty bins are kept
    with a count of 0.
    """
    nb = len(edges) - 1
    r = F.col("return")
    bin_expr = None
    for i in range(nb):
        upper_ok = (r <= F.lit(edges[i + 1])) if i == nb - 1 else (r < F.lit(edges[i + 1]))
        cond = (r >= F.lit(edges[i])) & upper_ok
        bin_expr = F.when(cond, F.lit(i)) if bin_expr is None else bin_expr.when(cond, F.lit(i))
    counts = (returns.select("policy", bin_expr.alias("bin")).filter(F.col("bin").isNotNull())
              .groupBy("policy", "bin").agg(F.count(F.lit(1)).alias("n_episodes")))
    bins = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit(float(edges[i])).alias("lower"),
                              F.lit(float(edges[i + 1])).alias("upper")) for i in range(nb)])
    grid = returns.select("policy").distinct().select("policy", F.explode(bins).alias("b")).select(
        "policy", "b.*")
    return (grid.join(counts, ["policy", "bin"], "left")
            .select("policy", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("n_episodes", F.lit(0)).cast("bigint").alias("n_episodes")))
