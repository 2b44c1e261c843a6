"""Feature scaling and filter-style feature selection from distributed moments.

Each statistic is one partial aggregation producing a table with one row per
feature (or per class and feature); only those small tables reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.schema import KEY, LABEL

# The logistic job's variance thresholds 0.1, 0.2, ..., 1.0.
SWEEP_THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 11))


def long_from_columns(df: DataFrame, columns, label: str | None = None) -> DataFrame:
    """(patient_no, [label,] position, feature, value) from wide numeric columns."""
    cells = F.array(
        *[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]
    )
    return df.select(KEY, *([label] if label else []), F.inline(cells))


def standard_scale_long(long_df: DataFrame) -> DataFrame:
    """(patient_no, feature, value): (x - mean) / population sd per feature; 0 if sd is 0, NULL stays NULL."""
    stats = long_df.groupBy("feature").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    joined = long_df.join(F.broadcast(stats), "feature")
    scaled = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        F.col("sd") == 0, F.lit(0.0)
    ).otherwise((F.col("value") - F.col("mu")) / F.col("sd"))
    return joined.select(KEY, "feature", scaled.alias("value"))


def scaling_moments(vectors: DataFrame, d: int, column: str = "features") -> list[tuple[float, float]]:
    """[(mean, population sd)] per element of an array<double> column."""
    aggs = []
    for j in range(d):
        x = F.col(column)[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_pop(x).alias(f"s{j}")]
    r = vectors.agg(*aggs).first()
    return [(r[f"m{j}"], r[f"s{j}"]) for j in range(d)]


def scale_vectors(vectors: DataFrame, moments, column: str = "features") -> DataFrame:
    """Standardise an array<double> column with fitted (mean, sd) pairs; sd 0 gives 0."""
    parts = []
    for j, (mu, sd) in enumerate(moments):
        x = F.col(column)[j]
        parts.append(F.lit(0.0) if not sd else (x - F.lit(float(mu))) / F.lit(float(sd)))
    return vectors.withColumn(column, F.array(*parts))


def variance_table(variances: list[tuple[int, str, float]], thresholds=SWEEP_THRESHOLDS) -> list[tuple]:
    """(threshold, feature, position, variance, kept) rows for every threshold and feature."""
    return [(t, name, pos, var, var is not None and var > t) for t in thresholds for pos, name, var in variances]


def anova_f(vectors: DataFrame, names: list[str], label: str = LABEL, column: str = "features") -> list[tuple]:
    """One-way ANOVA F of each array element against the label.

    Per (class, feature): count, mean and population variance, from one
    aggregation over the exploded vectors. Returns (position, name, F).
    """
    ex = vectors.select(label, F.posexplode(column).alias("position", "x"))
    per = ex.groupBy(label, "position").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mu"), F.var_pop("x").alias("v")
    ).collect()
    by_pos: dict[int, list] = {}
    for r in per:
        by_pos.setdefault(r["position"], []).append((r["n"], r["mu"], r["v"]))
    out = []
    for pos, name in enumerate(names):
        groups = by_pos.get(pos, [])
        n = sum(g[0] for g in groups)
        c = len(groups)
        if n == 0 or c < 2 or n - c <= 0:
            out.append((pos, name, None))
            continue
        grand = sum(g[0] * g[1] for g in groups) / n
        ssb = sum(g[0] * (g[1] - grand) ** 2 for g in groups)
        ssw = sum(g[0] * g[2] for g in groups)
        if ssw == 0 and ssb == 0:
            f = None
        elif ssw == 0:
            f = float("inf")
        else:
            f = (ssb / (c - 1)) / (ssw / (n - c))
        out.append((pos, name, f))
    return out


def rank_scores(scores: list[tuple], k: int) -> list[tuple]:
    """(name, position, score, rank, kept): score descending, NULL last, later position first on ties."""
    ordered = sorted(scores, key=lambda s: (s[2] is None, -(s[2] if s[2] is not None else 0.0), -s[0]))
    return [(name, pos, f, i + 1, i + 1 <= k) for i, (pos, name, f) in enumerate(ordered)]
