"""Greedy actions from exported action-value tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE = ["player_sum", "dealer_card", "usable_ace"]


def greedy_action(q: DataFrame, state: list[str] = STATE) -> DataFrame:
    """Per policy and state, the action with the largest non-NaN value; ties to
    the lower action. A partial/final aggregate with ``max(struct)``, so a hot
    state is combined map-side."""
    valid = q.filter(F.col("q_value").isNotNull() & ~F.isnan("q_value"))
    best = F.max(F.struct(F.col("q_value"), (-F.col("action")).alias("neg_action")))
    return (
        valid.groupBy("policy", *state)
        .agg(best.alias("b"), F.count_distinct("action").cast("int").alias("n_actions"))
        .select("policy", *state, (-F.col("b.neg_action")).cast("int").alias("action"),
                F.col("b.q_value").alias("q_value"), "n_actions")
    )


# Probe states with their known right actions: (player_sum, dealer_card, usable_ace, expected).
BLACKJACK_PROBES = [(6, 7, False, 1), (19, 3, True, 0)]


def policy_probes(q: DataFrame, probes=BLACKJACK_PROBES) -> DataFrame:
    """Check each policy's greedy action on probe states with known answers."""
    greedy = greedy_action(q)
    probe_arr = F.array(*[
        F.struct(F.lit(p).alias("player_sum"), F.lit(d).alias("dealer_card"),
                 F.lit(a).alias("usable_ace"), F.lit(e).alias("expected"))
        for p, d, a, e in probes])
    grid = q.select("policy").distinct().select("policy", F.explode(probe_arr).alias("p")).select(
        "policy", "p.*")
    return (
        grid.join(greedy.select("policy", *STATE, "action"), ["policy", *STATE], "left")
        .select("policy", F.col("player_sum").cast("int"), F.col("dealer_card").cast("int"),
                "usable_ace", F.col("expected").cast("int"), "action",
                F.coalesce(F.col("action") == F.col("expected"), F.lit(False)).alias("passed"))
    )
