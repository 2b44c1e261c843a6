"""Global row numbers and running sums without a single-partition window.

A window with no partition key sends the whole table to one task. Instead,
rows are cut into buckets at fixed quantile bounds of the sort key (bounds are
computed once and become literals, so a recomputed task sees the same
buckets), numbered inside each (group, bucket) partition, and shifted by the
totals of earlier buckets from a small table with one row per bucket.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.joins import small_side

ROWS_PER_BUCKET = 1_000_000


def bucket_bounds(df: DataFrame, order_col: str, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float]:
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if n_buckets == 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    return sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))))


def bucket_of(c: Column, bounds: list[float]) -> Column:
    """Number of bounds strictly below the value: monotone in the value."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.aggregate(arr, F.lit(0), lambda acc, b: acc + F.when(c.cast("double") > b, 1).otherwise(0))


def _bucketed(df: DataFrame, order_col: str, rows_per_bucket: int) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    bounds = bucket_bounds(df, order_col, n, rows_per_bucket)
    return df.withColumn("_bucket", bucket_of(F.col(order_col), bounds))


def _offsets(b: DataFrame, group_cols, value_cols) -> DataFrame:
    """Per (group, bucket): the totals of all earlier buckets of the group."""
    sums = [F.sum(c).alias(c) for c in value_cols] if value_cols else [F.count(F.lit(1)).alias("_n")]
    totals = b.groupBy(*group_cols, "_bucket").agg(*sums)
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    names = value_cols if value_cols else ["_n"]
    return totals.select(
        *group_cols, "_bucket", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}") for c in names]
    )


def row_number_within(
    df: DataFrame, order_cols, group_cols=(), out: str = "rn", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add a 0-based row number per group, ordered by order_cols (unique within a group).

    The first order column must be numeric; it decides the buckets.
    """
    order_cols = list(order_cols)
    group_cols = list(group_cols)
    b = _bucketed(df, order_cols[0], rows_per_bucket)
    off = small_side(_offsets(b, group_cols, []))
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    return (
        b.join(off, [*group_cols, "_bucket"])
        .withColumn(out, (F.col("_off__n") + F.row_number().over(w) - 1).cast("long"))
        .drop("_bucket", "_off__n")
    )


def running_sums(
    df: DataFrame, order_col: str, value_cols, group_cols=(), rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add cum_<c>: the sum of c over all rows of the group up to and including this one.

    Rows are ordered by order_col ascending, which must be unique within a group.
    """
    group_cols = list(group_cols)
    b = _bucketed(df, order_col, rows_per_bucket)
    off = small_side(_offsets(b, group_cols, list(value_cols)))
    w = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = b.join(off, [*group_cols, "_bucket"])
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(w))
    return out.drop("_bucket", *[f"_off_{c}" for c in value_cols])


def dense_codes(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Map each distinct value of a numeric column to its 0-based rank in ascending order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = row_number_within(distinct, [col], out="_rn")
    return ranked.select(col, F.col("_rn").cast("int").alias(out))
