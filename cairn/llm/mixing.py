"""Mixing sources to target weights by raking token counts to several marginals at once.

Iterative proportional fitting scales the corpus's token table until its shares
by source, language and topic all match their targets, while it changes the
corpus's own pattern inside each combination as little as possible. A document
is then drawn with a probability in proportion to its combination's weight.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "*"


def rake(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], rounds: int = 1000,
         precision: float = 1e-9) -> np.ndarray:
    """Tokens of each cell, scaled so that ``groups[d]``, its category in dimension d, holds the share ``targets[d]``.

    Targets of categories without tokens are spread over the others. If the
    targets contradict each other, the last dimension's hold.
    """
    fitted = tokens / max(tokens.sum(), 1e-300)
    for _ in range(rounds):
        worst = 0.0
        for group, target in zip(groups, targets):
            held = np.bincount(group, fitted, len(target))
            wanted = np.where(held > 0, target, 0)
            factor = np.divide(wanted / max(wanted.sum(), 1e-300), held, out=np.zeros(len(target)), where=held > 0)
            worst = max(worst, np.abs(factor[held > 0] - 1).max(initial=0))
            fitted = fitted * factor[group]
        if worst < precision:
            break
    return fitted * tokens.sum()


def tempered_targets(docs: DataFrame, tokens: str, powers: dict[str, float], least: float = 0.01) -> dict[str, dict[str, float]]:
    """Targets that flatten the corpus: shares in proportion to today's shares to the given power below 1.

    Only values with at least the share ``least`` of all tokens get their own
    target, so there are at most ``1 / least`` of each column; the rest keep
    their joint share.
    """
    total = docs.agg(F.sum(F.col(tokens).cast("double"))).first()[0]
    out = {}
    for name, power in powers.items():
        held = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("v")).agg(
            F.sum(F.col(tokens).cast("double")).alias("n")).where(F.col("n") >= F.lit(least * (total or 0))).where("n > 0").collect()
        shares = {r["v"]: r["n"] / total for r in sorted(held, key=lambda r: r["v"])}
        scale = sum(shares.values()) / max(sum(p**power for p in shares.values()), 1e-300)
        out[name] = {v: scale * p**power for v, p in shares.items()}
    return out


def _category(name: str, target: dict[str, float]) -> Column:
    return F.when(F.col(name).isin(*target), F.col(name)).otherwise(F.lit(OTHER)) if target else F.lit(OTHER)


def sampling_weights(docs: DataFrame, tokens: str, targets: dict[str, dict[str, float]]) -> list[tuple[tuple[str, ...], float]]:
    """``(categories, probability)`` of each combination, the likeliest with probability 1.

    ``targets`` gives each column the shares of some of its values; all other
    values, null included, are one category that keeps what is left to 1. The
    table has at most the product of the targets' sizes rows, whatever the corpus.
    """
    names = list(targets)
    cells = docs.groupBy(*(_category(c, targets[c]).alias(f"c{i}") for i, c in enumerate(names))).agg(
        F.sum(F.col(tokens).cast("double")).alias("n")).where("n > 0").collect()
    cells = sorted(cells, key=lambda r: tuple(r)[:-1])
    if not cells:
        return []
    groups, shares = [], []
    for i, name in enumerate(names):
        values = [*targets[name], OTHER]
        groups.append(np.array([values.index(r[i]) for r in cells]))
        shares.append(np.array([*targets[name].values(), max(1 - sum(targets[name].values()), 0)]))
    held = np.array([r["n"] for r in cells])
    ratio = rake(held, groups, shares) / held
    return [(tuple(r)[:-1], float(p)) for r, p in zip(cells, ratio / max(ratio.max(), 1e-300))]


def sample_to_targets(docs: DataFrame, key: str, tokens: str, targets: dict[str, dict[str, float]], seed: int = 7) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``; the sampled tokens meet all targets in expectation.

    The sample is the largest that needs no document twice. The draw hashes the
    key, so it repeats on every run; a document without tokens or key is
    drawn like the others of its combination, or always if that has no tokens.
    Columns of the added names are replaced.
    """
    cells = [(*cell, p) for cell, p in sampling_weights(docs, tokens, targets)]
    keys = [f"_category{i}" for i in range(len(targets))]
    chances = docs.sparkSession.createDataFrame(cells, ", ".join([*(f"{k} string" for k in keys), "_chance double"]))
    placed = docs.withColumns({k: _category(c, targets[c]) for k, c in zip(keys, targets)})
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))
    # The table of chances has at most one row for each combination of target values.
    return placed.join(F.broadcast(chances), keys, "left").withColumn("probability", F.coalesce("_chance", F.lit(1.0))).withColumn(
        "sampled", draw < F.col("probability")).drop(*keys, "_chance")
