"""Action values learned from logged games."""

import itertools

import numpy as np
import pytest

from cairn.operators.action_values import learn_action_values
from cairn.plans import episodes

STEPS = "episode_id long, step int, s int, action int, reward double, done boolean, truncated boolean"


def learn(spark, rows, discount=0.5):
    out = learn_action_values(spark.createDataFrame(rows, STEPS), 100, ["s"], discount)
    return {(r["s"], r["action"]): (r["n_steps"], pytest.approx(r["q_value"], abs=1e-6), r["best"]) for r in out.collect()}


def test_a_later_reward_counts_less(spark):
    rows = [(1, 0, 1, 0, 0.0, False, False), (1, 1, 2, 1, 8.0, True, False), (1, 2, 3, 0, 99.0, True, False),  # after the end
            (2, 0, 1, 1, 1.0, False, True), (2, 0, 1, 1, 1.0, False, True),  # delivered twice
            (3, 0, 2, 0, float("nan"), True, False), (4, 0, 2, 0, 5.0, False, False)]  # no reward; log cut off
    assert learn(spark, rows) == {(1, 0): (1, 4.0, True), (1, 1): (1, 1.0, False), (2, 1): (1, 8.0, True)}


def test_equal_values_give_the_lowest_action_and_loops_settle(spark):
    rows = [(1, 0, 1, 2, 1.0, True, False), (2, 0, 1, 1, 1.0, True, False), (3, 0, 5, 0, 1.0, False, False), (3, 1, 5, 0, 1.0, False, False),
            (3, 2, 5, 0, 2.0, True, False)]
    # The loop's value solves q = (1 + q/2 + 1 + q/2 + 2) / 3.
    assert learn(spark, rows) == {(1, 1): (1, 1.0, True), (1, 2): (1, 1.0, False), (5, 0): (3, 2.0, True)}
    assert learn(spark, []) == {}


def test_logged_games_satisfy_the_value_equations(spark, sf001):
    got = {(r[0], r[1], r[2], r[3]): r for r in episodes.blackjack_learn_from_log(spark, sf001).collect()}
    value = {s: max(r["q_value"] for r in rows) for s, rows in itertools.groupby(sorted(got.values(), key=lambda r: r[:3]), lambda r: r[:3])
             for rows in [list(rows)]}
    log = {}
    for r in spark.read.parquet(f"{sf001}/blackjack_steps.parquet").collect():
        log.setdefault(r["episode_id"], {})[r["step"]] = r
    backed = {}
    for game in log.values():
        end = min((n for n, r in game.items() if r["done"] or r["truncated"]), default=10**9)
        for n, r in game.items():
            after = game.get(n + 1)
            if n > end or (n < end and after is None) or np.isnan(r["reward"]):
                continue
            state = None if n == end else (after["player_sum"], after["dealer_card"], after["usable_ace"])
            backed.setdefault((r["player_sum"], r["dealer_card"], r["usable_ace"], r["action"]), []).append(r["reward"] + 0.99 * value.get(state, 0.0))
    assert {k: len(v) for k, v in backed.items()} == {k: r["n_steps"] for k, r in got.items()}
    assert all(np.mean(v) == pytest.approx(got[k]["q_value"], abs=1e-6) for k, v in backed.items())
    assert sum(r["best"] for r in got.values()) == len(value)
