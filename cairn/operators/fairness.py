"""Unequal treatment of groups by a scoring model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.trees import TreeModel, sigmoid


def _distinguished_values(df: DataFrame, model: TreeModel, attributes: list[str]) -> dict[str, list[float]]:
    """Of each attribute's occurring values, one for every range that the model tells apart: at most one more than its thresholds."""
    parts = []
    for a in attributes:
        value = F.col(a).cast("double")
        above = sum((F.when(value > F.lit(t), 1).otherwise(0) for t in model.thresholds(a)), F.lit(0))
        parts.append(F.struct(F.lit(a).alias("attribute"), above.alias("range"), value.alias("value")))
    rows = df.select(F.inline(F.array(*parts))).where("value IS NOT NULL AND NOT isnan(value)").groupBy("attribute", "range").agg(
        F.min("value").alias("value")).collect()
    return {a: sorted(r["value"] for r in rows if r["attribute"] == a) for a in attributes}


def group_audit(df: DataFrame, model: TreeModel, key: str, label: str, attributes: list[str], threshold: float) -> DataFrame:
    """Decisions and errors of a model for each value of each attribute, one row of ``df`` per ``key``.

    ``changed_share`` tells how often the decision would differ if only that
    attribute had another value that occurs. Missing values form their own group.
    """
    columns = sorted({*attributes, *model.used_features})
    values = _distinguished_values(df, model, attributes)
    decided = model.with_margin(df, [key, label, *columns]).withColumn("_decision", (sigmoid(F.col("margin")) >= threshold).cast("int"))

    def tries(i: int, attribute: str):
        own = F.col(attribute).cast("double")
        others = F.array(own, *map(F.lit, values[attribute])) if attribute in model.used_features else F.array(own)
        return F.transform(others, lambda v: F.struct(
            F.lit(i).alias("_a"), F.coalesce(F.col(attribute).cast("string"), F.lit("missing")).alias("value"), v.alias("_new")))

    tried = decided.select(key, label, "_decision", *columns, F.inline(F.flatten(F.array(*(tries(i, a) for i, a in enumerate(attributes))))))
    forced = {a: F.when(F.col("_a") == i, F.col("_new")).otherwise(F.col(a)) for i, a in enumerate(attributes) if a in model.used_features}
    # All tries of a row stand in one partition, so they are merged before the shuffle.
    turned = (sigmoid(F.col("margin")) >= threshold).cast("int") != F.col("_decision")
    people = model.with_margin(tried, [key, label, "_decision", "_a", "value"], forced).groupBy(key, "_a", "value", label, "_decision").agg(
        F.max(turned).cast("int").alias("_changed"))
    groups = people.groupBy("_a", "value").agg(
        F.count("*").alias("n_applicants"), F.avg("_decision").alias("selected_share"),
        F.avg(F.when(F.col(label) == 1, F.col("_decision"))).alias("hit_rate"),
        F.avg(F.when(F.col(label) == 0, F.col("_decision"))).alias("false_rate"), F.avg("_changed").alias("changed_share"))
    highest = F.max("selected_share").over(Window.partitionBy("_a"))
    return groups.withColumn("impact_ratio", F.when(highest > 0, F.col("selected_share") / highest)).select(
        F.get(F.array(*map(F.lit, attributes)), F.col("_a")).alias("attribute"), "value", "n_applicants", "selected_share",
        "impact_ratio", "hit_rate", "false_rate", "changed_share")
