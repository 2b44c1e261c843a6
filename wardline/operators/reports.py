"""Small report tables: class balance, a preview, and the per-class pair histogram."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.tokens import distinct_patients
from wardline.schema import KEY, LABEL, NUMERIC_FEATURES


def class_balance(patients: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct patients per class and their share of all patients."""
    counts = distinct_patients(patients).groupBy(label).agg(F.count(F.lit(1)).alias("patients"))
    # the window runs over one row per class
    total = F.sum("patients").over(Window.partitionBy())
    return counts.select(label, "patients", (F.col("patients") / total).alias("share"))


def table_preview(patients: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest distinct keys with their columns, plus the table's row and column counts."""
    total_rows = patients.count()
    cols = [c for c in patients.columns]
    head = distinct_patients(patients).orderBy(KEY).limit(n)
    return head.select(
        *cols, F.lit(total_rows).cast("long").alias("total_rows"), F.lit(len(cols)).cast("int").alias("total_columns")
    )


def pair_profile(frame: DataFrame, features=NUMERIC_FEATURES, label: str = LABEL, bins: int = 10) -> DataFrame:
    """Per class, a bins x bins histogram of every pair of features (a feature with itself included).

    Bounds are one aggregation; each patient then emits one row per pair and
    the counts are a partial aggregation, so no class or bin is a hot spot.
    """
    stats = frame.agg(*[F.min(c).alias(f"lo_{c}") for c in features], *[F.max(c).alias(f"hi_{c}") for c in features]).first()

    def bin_of(c: str):
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None:
            return F.lit(None).cast("int")
        if hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(0))
        b = F.floor(F.lit(float(bins)) * (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo)))
        # least() skips NULLs, so keep a NULL value out of the last bin explicitly
        return F.when(F.col(c).isNotNull(), F.least(b, F.lit(bins - 1)).cast("int"))

    binned = frame.select(label, *[bin_of(c).alias(c) for c in features])
    pairs = [(a, b) for a, b in itertools.combinations_with_replacement(features, 2)]
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
            for a, b in pairs
        ]
    )
    return (
        binned.select(label, F.inline(cells))
        .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy(label, "feature_a", "feature_b", "bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
