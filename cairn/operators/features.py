"""Feature preparation fitted on one set of rows and applied to any rows.

Fitting collects only statistics (means, deviations, quantiles, category
lists) to the driver; applying them is a narrow projection with the fitted
values as literals, so it runs in generated code with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.quantiles import exact_quantiles

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def clean(c: str | Column) -> Column:
    """A column as double with NaN read as missing."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(F.isnan(col), None).otherwise(col)


def long_format(df: DataFrame, key: list[str], values: dict[str, Column], value_name: str = "value",
                feature_name: str = "feature") -> DataFrame:
    """One row per input row and entry of ``values`` (feature name -> expression)."""
    arr = F.array(*[F.struct(F.lit(n).alias(feature_name), v.alias(value_name)) for n, v in values.items()])
    return df.select(*key, F.explode(arr).alias("_kv")).select(*key, f"_kv.{feature_name}", f"_kv.{value_name}")


# ---- standardisation --------------------------------------------------------

def fit_standard(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation per column over non-null values; 0 deviation becomes 1."""
    row = df.agg(*[F.avg(clean(c)).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(clean(c)).alias(f"s_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if (sd is None or sd == 0.0) else float(sd))
    return out


def standard_values(stats: dict[str, tuple[float | None, float]]) -> dict[str, Column]:
    return {c: (clean(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()}


# ---- robust scaling ---------------------------------------------------------

def fit_quantiles(df: DataFrame, columns: list[str], probs: list[float], approx: bool = False
                  ) -> dict[str, list[float | None]]:
    """Quantiles per column ignoring nulls and NaN.

    Exact: interpolated at position (n-1)p from sorted value counts
    (``cairn.operators.quantiles``), which never holds a column in one task.
    ``approx`` uses ``percentile_approx`` with rank error below n / 10,000.
    """
    if not approx:
        return exact_quantiles(df, columns, probs)
    aggs = [F.percentile_approx(clean(c), probs, APPROX_ACCURACY).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}


def robust_values(quantiles: dict[str, list[float | None]]) -> dict[str, Column]:
    """``(x - median) / (q3 - q1)`` from [q1, median, q3]; a zero range divides by 1."""
    out = {}
    for c, (q1, med, q3) in quantiles.items():
        iqr = None if q1 is None else q3 - q1
        scale = 1.0 if (iqr is None or iqr == 0.0) else iqr
        out[c] = (clean(c) - F.lit(med)) / F.lit(scale)
    return out


# ---- one-hot ----------------------------------------------------------------

def fit_categories(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """Distinct non-null values per column, ascending. Each becomes a column of the encoded table."""
    return {c: sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect()) for c in columns}


def one_hot_values(categories: dict[str, list]) -> dict[str, Column]:
    """Slot ``<column>_<value>`` is 1 when the row has that value; null or unseen gives 0."""
    out = {}
    for c, vals in categories.items():
        for v in vals:
            out[f"{c}_{v}"] = F.when(F.col(c) == F.lit(v), 1).otherwise(0)
    return out


# ---- the whole column transform ---------------------------------------------

@dataclass
class ColumnTransform:
    """Standardised numeric slots first, then one-hot slots, in fixed order."""

    standard: dict[str, tuple[float | None, float]]
    categories: dict[str, list]
    slot_names: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.slot_names = list(self.standard) + [f"{c}_{v}" for c, vs in self.categories.items() for v in vs]

    def slot_values(self, impute: bool = False) -> dict[str, Column]:
        """Slot expressions. ``impute`` replaces a missing numeric by 0, the
        training mean after scaling, for learners that reject missing values."""
        vals = standard_values(self.standard)
        if impute:
            vals = {k: F.coalesce(v, F.lit(0.0)) for k, v in vals.items()}
        hot = {k: v.cast("double") for k, v in one_hot_values(self.categories).items()}
        return {**vals, **hot}

    def features_array(self) -> Column:
        return F.array(*self.slot_values().values())

    def sql_select(self, impute: bool = True) -> str:
        """The transform as a SQL projection, for a saveable ``SQLTransformer`` stage."""
        parts = []
        for c, (m, s) in self.standard.items():
            m_lit = "CAST(NULL AS DOUBLE)" if m is None else repr(float(m))
            x = f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL ELSE CAST(`{c}` AS DOUBLE) END"
            e = f"({x} - {m_lit}) / {float(s)!r}"
            if impute:
                e = f"coalesce({e}, 0.0D)"
            parts.append(f"{e} AS `f__{c}`")
        for c, vs in self.categories.items():
            for v in vs:
                lit = f"'{v}'" if isinstance(v, str) else repr(v)
                parts.append(f"CASE WHEN `{c}` = {lit} THEN 1.0D ELSE 0.0D END AS `f__{c}_{v}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    @property
    def slot_columns(self) -> list[str]:
        return [f"f__{n}" for n in self.slot_names]


def fit_column_transform(df: DataFrame, numeric: list[str], categorical: list[str]) -> ColumnTransform:
    return ColumnTransform(fit_standard(df, numeric), fit_categories(df, categorical))


# ---- class weights, completeness --------------------------------------------

def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Weight ``n / (k n_c)`` per label over rows with a label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("n_rows").over(w).cast("double") / (F.count(F.lit(1)).over(w) * F.col("n_rows")))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any listed column is null or NaN; ``na.drop`` treats both as missing."""
    return df.na.drop(how="any", subset=columns)


# ---- box-plot figures -------------------------------------------------------

def box_stats(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier count per column.

    Two scans, no shuffle: one aggregate for the quartiles, then one for the
    whiskers and outliers with the fences as literals.
    """
    q = fit_quantiles(df, columns, [0.25, 0.5, 0.75], approx=approx)
    aggs = []
    for c in columns:
        q1, _, q3 = q[c]
        if q1 is None:
            lo = hi = None
        else:
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x = clean(c)
        aggs += [
            F.count(x).alias(f"n_{c}"),
            F.min(F.when(x >= F.lit(lo), x)).alias(f"lw_{c}"),
            F.max(F.when(x <= F.lit(hi), x)).alias(f"uw_{c}"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o_{c}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for c in columns:
        q1, med, q3 = q[c]
        structs.append(F.struct(
            F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"),
            F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
            F.lit(q3).cast("double").alias("q3"),
            F.lit(None if q1 is None else q3 - q1).cast("double").alias("iqr"),
            F.col(f"lw_{c}").alias("lower_whisker"), F.col(f"uw_{c}").alias("upper_whisker"),
            F.col(f"o_{c}").alias("outliers")))
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
