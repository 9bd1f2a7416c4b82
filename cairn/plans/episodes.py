"""Jobs over the card-game and landing-control step logs and action values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import actions, episodes
from cairn.operators.action_values import learn_action_values
from cairn.sources.tables import read_table

BLACKJACK_STEP_CAP = 100_000
LANDER_STEP_CAP = 1_000
# Bin edges of the card-game return chart.
RETURN_BIN_EDGES = [-1.5, -0.5, 0.5, 1.25, 1.75]
# What a player sees of a card game.
BLACKJACK_STATE = ["player_sum", "dealer_card", "usable_ace"]
DISCOUNT = 0.99


def blackjack_episode_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, step count and completeness of every card-game episode."""
    return episodes.episode_returns(read_table(spark, tables_dir, "blackjack_steps"), BLACKJACK_STEP_CAP)


def blackjack_return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population spread of card-game returns per policy, against the random policy."""
    return episodes.return_stats(blackjack_episode_returns(spark, tables_dir))


def blackjack_return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-game returns counted in the chart's uneven bins, per policy."""
    return episodes.return_histogram(blackjack_episode_returns(spark, tables_dir), RETURN_BIN_EDGES)


def lander_episode_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of every landing episode within the step cap, with how it ended."""
    return episodes.episode_returns(read_table(spark, tables_dir, "lander_steps"), LANDER_STEP_CAP,
                                    with_truncated=True)


def lander_return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population spread of landing returns per policy, against the random policy."""
    return episodes.return_stats(lander_episode_returns(spark, tables_dir))


def greedy_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best action of each exported card-game agent in every state."""
    return actions.greedy_action(read_table(spark, tables_dir, "q_values"))


def policy_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent's action on the two probe states with known right answers."""
    return actions.policy_probes(read_table(spark, tables_dir, "q_values"))


def blackjack_learn_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action values and the best action of every card-game state, learned from the logged games of all policies."""
    return learn_action_values(read_table(spark, tables_dir, "blackjack_steps"), BLACKJACK_STEP_CAP, BLACKJACK_STATE, DISCOUNT)


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ----------

def _returns_sql(table: str, cap: int, with_truncated: bool) -> str:
    trunc = (", coalesce(bool_or(s.step = e.end_step AND s.trunc), false) AS truncated"
             if with_truncated else "")
    return f"""
WITH s AS (
  SELECT episode_id, step, any_value(policy) AS policy, any_value(reward) AS reward,
         bool_or(done OR truncated) AS ends, bool_or(truncated) AS trunc
  FROM {table} WHERE step < {cap} GROUP BY episode_id, step),
e AS (SELECT episode_id, min(step) AS end_step FROM s WHERE ends GROUP BY episode_id)
SELECT any_value(s.policy) AS policy, s.episode_id, CAST(count(*) AS INTEGER) AS n_steps,
       sum(s.reward) AS "return", bool_or(e.end_step IS NOT NULL) AS complete{trunc}
FROM s LEFT JOIN e USING (episode_id)
WHERE e.end_step IS NULL OR s.step <= e.end_step
GROUP BY s.episode_id"""


def _stats_sql(returns_sql: str) -> str:
    return f"""
WITH r AS ({returns_sql}),
st AS (SELECT policy, count(*) AS n_episodes, avg("return") AS mean_return,
              stddev_pop("return") AS std_return FROM r GROUP BY policy)
SELECT policy, n_episodes, mean_return, std_return,
       mean_return - (SELECT max(mean_return) FROM st WHERE policy = 'random') AS vs_baseline
FROM st"""


BLACKJACK_EPISODE_RETURNS_SQL = _returns_sql("blackjack_steps", BLACKJACK_STEP_CAP, False)
LANDER_EPISODE_RETURNS_SQL = _returns_sql("lander_steps", LANDER_STEP_CAP, True)
BLACKJACK_RETURN_STATS_SQL = _stats_sql(BLACKJACK_EPISODE_RETURNS_SQL)
LANDER_RETURN_STATS_SQL = _stats_sql(LANDER_EPISODE_RETURNS_SQL)

BLACKJACK_RETURN_HISTOGRAM_SQL = f"""
WITH r AS ({BLACKJACK_EPISODE_RETURNS_SQL}),
b AS (SELECT * FROM (VALUES (0, -1.5, -0.5), (1, -0.5, 0.5), (2, 0.5, 1.25), (3, 1.25, 1.75)) t(bin, lower, upper)),
p AS (SELECT DISTINCT policy FROM r),
c AS (SELECT policy, CASE WHEN "return" >= -1.5 AND "return" < -0.5 THEN 0
                          WHEN "return" >= -0.5 AND "return" < 0.5 THEN 1
                          WHEN "return" >= 0.5 AND "return" < 1.25 THEN 2
                          WHEN "return" >= 1.25 AND "return" <= 1.75 THEN 3 END AS bin, count(*) AS n
      FROM r GROUP BY ALL)
SELECT p.policy, CAST(b.bin AS INTEGER) AS bin, CAST(b.lower AS DOUBLE) AS lower, CAST(b.upper AS DOUBLE) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_episodes
FROM p CROSS JOIN b LEFT JOIN c ON c.policy = p.policy AND c.bin = b.bin"""

GREEDY_ACTION_SQL = """
WITH v AS (SELECT * FROM q_values WHERE q_value IS NOT NULL AND NOT (NOT isfinite(q_value) AND NOT isinf(q_value))),
r AS (SELECT *, row_number() OVER (PARTITION BY policy, player_sum, dealer_card, usable_ace
                                   ORDER BY q_value DESC, action ASC) AS rn,
             count(DISTINCT action) OVER (PARTITION BY policy, player_sum, dealer_card, usable_ace) AS n
      FROM v)
SELECT policy, player_sum, dealer_card, usable_ace, action, q_value, CAST(n AS INTEGER) AS n_actions
FROM r WHERE rn = 1"""

POLICY_PROBES_SQL = f"""
WITH g AS ({GREEDY_ACTION_SQL}),
p AS (SELECT * FROM (VALUES (6, 7, false, 1), (19, 3, true, 0)) t(player_sum, dealer_card, usable_ace, expected)),
pol AS (SELECT DISTINCT policy FROM q_values)
SELECT pol.policy, CAST(p.player_sum AS INTEGER) AS player_sum, CAST(p.dealer_card AS INTEGER) AS dealer_card,
       p.usable_ace, CAST(p.expected AS INTEGER) AS expected, g.action,
       coalesce(g.action = p.expected, false) AS passed
FROM pol CROSS JOIN p
LEFT JOIN g ON g.policy = pol.policy AND g.player_sum = p.player_sum AND g.dealer_card = p.dealer_card
           AND g.usable_ace = p.usable_ace"""
