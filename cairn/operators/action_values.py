"""Learning action values from logged episodes, without playing on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.episodes import counted_steps

TOLERANCE = 1e-9
# Actions whose values differ by less than this are equally good.
TIE = 1e-5


def transitions(steps: DataFrame, step_cap: int, state: list[str]) -> DataFrame:
    """Logged moves counted by ``state``, ``action`` and ``next`` state, which is null where the episode ended.

    A step whose successor was not logged, or with a NaN reward, is left out.
    """
    own = F.struct(*state, "action", "reward", "ends")
    # Each step is sent to its own place and, as the next state, to the place before it: one shuffle brings both together.
    paired = (
        counted_steps(steps, step_cap, [*state, "action", "reward"])
        .withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("episode_id", (F.col("step") - F.col("back")).alias("at"))
        .agg(F.any_value(F.when(F.col("back") == 0, own), F.lit(True)).alias("own"),
             F.any_value(F.when(F.col("back") == 1, F.struct(*state)), F.lit(True)).alias("next"))
        .where("own IS NOT NULL AND (own.ends OR next IS NOT NULL) AND NOT isnan(own.reward)")
    )
    return paired.select("own.*", F.when(~F.col("own.ends"), F.col("next")).alias("next")).groupBy(*state, "action", "next").agg(
        F.count("*").alias("n"), F.sum("reward").alias("reward"))


def solve(moves: pd.DataFrame, state: list[str], discount: float) -> pd.DataFrame:
    """``(state, action, n_steps, q_value, best)`` from counted moves, by repeated backups until no value moves."""
    states = pd.MultiIndex.from_frame(moves[state]).unique()
    at = states.get_indexer(pd.MultiIndex.from_frame(moves[state]))
    # A next state without logged actions is worth 0, like the end of an episode: both read the last place.
    after = np.array([states.get_loc(tuple(s)) if s is not None and tuple(s) in states else len(states) for s in moves["next"]], np.int64)
    pairs, pair = np.unique(np.column_stack([at, moves["action"]]), axis=0, return_inverse=True)
    pair = pair.reshape(-1)
    n = np.bincount(pair, moves["n"])
    reward, weight = np.bincount(pair, moves["reward"]) / n, moves["n"].to_numpy() / n[pair]
    value, change = np.zeros(len(states) + 1), np.inf
    while change > TOLERANCE * (1 - discount):
        q = reward + discount * np.bincount(pair, weight * value[after], len(pairs))
        new = np.full(len(value), -np.inf)
        np.maximum.at(new, pairs[:, 0], q)
        new[-1] = 0.0
        change, value = np.abs(new - value).max(), new
    good = q >= value[pairs[:, 0]] - TIE
    # Pairs are sorted by state and action, so the first good one of a state has its lowest action.
    best = np.zeros(len(pairs), bool)
    best[np.flatnonzero(good)[np.unique(pairs[good, 0], return_index=True)[1]]] = True
    out = states[pairs[:, 0]].to_frame(index=False)
    return out.assign(action=pairs[:, 1], n_steps=n.astype(np.int64), q_value=q, best=best)


def learn_action_values(steps: DataFrame, step_cap: int, state: list[str], discount: float) -> DataFrame:
    """Value of every logged action in its state when the best known action follows, and which action is best.

    The moves are counted in Spark. What reaches the driver is one row for each
    different move, whose number the rules of the game bound, not the log.
    """
    moves = transitions(steps, step_cap, state)
    types = {f.name: f.dataType.simpleString() for f in moves.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in [*state, "action"]) + ", n_steps bigint, q_value double, best boolean"
    rows = moves.collect()
    if not rows:
        return steps.sparkSession.createDataFrame([], schema)
    learned = solve(pd.DataFrame(rows, columns=moves.columns), state, discount)
    return steps.sparkSession.createDataFrame(learned.astype(object).values.tolist(), schema)
