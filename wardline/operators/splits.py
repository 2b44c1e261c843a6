"""Repeatable splits: exact-size holdout, stratified k-fold, stratified shuffle.

Every random draw is a 64-bit hash of (seed, [split,] key), so a split depends
only on the seed and the keys, never on partitioning or row order, and all
model families compared on a split see the same rows. Sizes are exact: rows
are ranked by their hash with the bucketed global row number of ``ranks``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ranks import row_number_within
from wardline.schema import KEY, LABEL


def exact_ceil(n: int, fraction: float) -> int:
    """ceil(n * fraction) in exact decimal arithmetic (0.1 * 30 is 3, not 4)."""
    return math.ceil(Fraction(str(fraction)) * n)


def draw(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def holdout_split(df: DataFrame, fraction: float, seed: int = 0, key: str = KEY) -> DataFrame:
    """(key, is_test): exactly ceil(n * fraction) test rows, each row equally likely."""
    keys = df.select(key).distinct()
    n = keys.count()
    n_test = exact_ceil(n, fraction)
    ranked = row_number_within(keys.withColumn("_h", draw(seed, key)), ["_h", key], out="_rn")
    return ranked.select(key, (F.col("_rn") < n_test).alias("is_test"))


def class_sizes(df: DataFrame, label: str = LABEL, key: str = KEY) -> list[tuple]:
    """[(class, rows, first key)] in order of first appearance by key; one row per class."""
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first")).collect()
    return sorted(((r[label], r["n"], r["first"]) for r in rows), key=lambda t: t[2])


def fold_sizes(offset: int, m: int, k: int) -> list[int]:
    """How many integers of [offset, offset + m) are congruent to each i modulo k."""
    return [len(range((i - offset) % k + offset, offset + m, k)) for i in range(k)]


def stratified_kfold(df: DataFrame, k: int = 5, label: str = LABEL, key: str = KEY) -> DataFrame:
    """(key, label, fold): unshuffled stratified folds.

    Classes are taken in order of first appearance by key. A class with m rows
    after o rows of earlier classes gives fold i as many rows as there are
    integers in [o, o + m) congruent to i mod k, as contiguous runs in key order.
    """
    rows = df.select(key, label)
    sizes = class_sizes(rows, label, key)
    ranked = row_number_within(rows, [key], group_cols=[label], out="_rn")
    fold = None
    offset = 0
    for cls, m, _ in sizes:
        counts = fold_sizes(offset, m, k)
        bounds, acc = [], 0
        for c in counts[:-1]:
            acc += c
            bounds.append(acc)
        expr = F.lit(0)
        for b in bounds:
            expr = expr + F.when(F.col("_rn") >= b, 1).otherwise(0)
        cond = F.col(label).eqNullSafe(F.lit(cls))
        fold = F.when(cond, expr) if fold is None else fold.when(cond, expr)
        offset += m
    return ranked.select(key, label, fold.cast("int").alias("fold"))


def largest_remainder(total: int, weights: list[int]) -> list[int]:
    """Split total in proportion to weights: floors, then +1 to the largest remainders."""
    s = sum(weights)
    exact = [Fraction(total * w, s) for w in weights]
    base = [math.floor(x) for x in exact]
    left = total - sum(base)
    order = sorted(range(len(weights)), key=lambda i: (-(exact[i] - base[i]), i))
    for i in order[:left]:
        base[i] += 1
    return base


def stratified_shuffle(
    df: DataFrame, n_splits: int = 10, test_fraction: float = 0.1, seed: int = 0, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """(split, key, is_test) for n_splits independent stratified draws.

    Each split tests exactly ceil(n * fraction) rows; each class gets the floor
    or the ceiling of its proportional share; within a class every row is
    equally likely.
    """
    rows = df.select(key, label)
    sizes = class_sizes(rows, label, key)
    n = sum(m for _, m, _ in sizes)
    quotas = largest_remainder(exact_ceil(n, test_fraction), [m for _, m, _ in sizes])
    exploded = rows.select(key, label, F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"))
    exploded = exploded.withColumn("_h", draw(seed, "split", key))
    ranked = row_number_within(exploded, ["_h", key], group_cols=["split", label], out="_rn")
    quota = None
    for (cls, _, _), q in zip(sizes, quotas):
        cond = F.col(label).eqNullSafe(F.lit(cls))
        quota = F.when(cond, F.lit(q)) if quota is None else quota.when(cond, F.lit(q))
    return ranked.select(F.col("split").cast("int").alias("split"), key, (F.col("_rn") < quota).alias("is_test"))


def stratified_kfold_within(
    df: DataFrame, k: int, group_col: str, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """(group, key, label, fold): unshuffled stratified folds drawn separately inside each group.

    The rule of ``stratified_kfold`` applied to each group's rows, for example
    to the training part of every shuffle split at once; the ranks come from
    one bucketed row numbering partitioned by (group, label).
    """
    rows = df.select(group_col, key, label)
    stats = rows.groupBy(group_col, label).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first")).collect()
    by_group: dict = {}
    for r in stats:
        by_group.setdefault(r[group_col], []).append((r[label], r["n"], r["first"]))
    ranked = row_number_within(rows, [key], group_cols=[group_col, label], out="_rn")
    fold = None
    for g, sizes in by_group.items():
        offset = 0
        for cls, m, _ in sorted(sizes, key=lambda t: t[2]):
            counts = fold_sizes(offset, m, k)
            expr, acc = F.lit(0), 0
            for c in counts[:-1]:
                acc += c
                expr = expr + F.when(F.col("_rn") >= acc, 1).otherwise(0)
            cond = F.col(group_col).eqNullSafe(F.lit(g)) & F.col(label).eqNullSafe(F.lit(cls))
            fold = F.when(cond, expr) if fold is None else fold.when(cond, expr)
            offset += m
    if fold is None:
        fold = F.lit(None)
    return ranked.select(group_col, key, label, fold.cast("int").alias("fold"))
