"""Approximate nearest neighbours by the largest inner product.

Vectors are hashed by p-stable projections cut into cells. A query visits, in every
table, the buckets in which its neighbours are most likely: its own and those that
differ in the projections that lie closest to a cell's edge. The candidates of all
buckets are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import cut_lineage, ship_package

#: Vectors of a bucket that one task compares at a time; a fuller bucket is dealt out to several.
BUCKET_ROWS = 20_000
#: Queries that are compared with them at a time.
QUERIES = 500


class Projections:
    """The hash functions of all tables: ``functions`` random lines each, cut into cells of ``width``."""

    def __init__(self, size: int, tables: int, functions: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(tables, size, functions)) / width
        self.shift = rng.random((tables, functions))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Positions in units of a cell: (table, vector, function)."""
        return np.einsum("nd,tdf->tnf", vectors, self.lines) + self.shift[:, None]


def probes(position: np.ndarray, most: int) -> list[tuple[int, ...]]:
    """Up to ``most`` cells, the likeliest first, that differ from the query's by one step in some functions.

    A step costs the square of the way to the cell's edge. Sets of steps come from
    a heap in order of their sum, by moving the last step on or adding the next.
    """
    home = np.floor(position).astype(int)
    inside = position - home
    steps = sorted([(float(x * x), i, -1) for i, x in enumerate(inside)] + [(float((1 - x) ** 2), i, 1) for i, x in enumerate(inside)])
    out, heap = [tuple(home.tolist())], [(steps[0][0], (0,))]
    while heap and len(out) < most:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < len(steps):
            heapq.heappush(heap, (cost - steps[last][0] + steps[last + 1][0], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + steps[last + 1][0], (*chosen, last + 1)))
        if len({steps[s][1] for s in chosen}) == len(chosen):
            cell = home.copy()
            for s in chosen:
                cell[steps[s][1]] += steps[s][2]
            out.append(tuple(cell.tolist()))
    return out


def _bucket(table: int, cells: np.ndarray) -> np.ndarray:
    """One number for each row of cells."""
    mixed = np.full(len(cells), table + 1, np.uint64)
    for column in cells.T.astype(np.int64).view(np.uint64):
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 8, functions: int = 8, width: float = 2.5, visits: int = 40,
    vector: str = "embedding", vec_id: str = "vec_id", seed: int = 7,
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products found for each query, ties to the smaller vec_id.

    ``queries`` are rows of ``vectors``; a query is no candidate for itself. Vectors
    that are null, zero, of another length than most, or that hold null, NaN or
    infinite parts take no part, nor do rows with a null vec_id. Equal vectors are
    searched once and share their neighbours, of which only the k + 1 smallest ids
    of each vector can matter. Vectors are scaled to the longest one and given one
    more part that makes them equally long, so that the nearest are those of the
    largest product.

    More ``tables`` and ``visits`` find more; more ``functions`` make buckets
    smaller, as larger collections need.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    valid = lambda df: df.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("v")).where(F.col("vec_id").isNotNull() & v.isNotNull() & usable)
    rows = valid(vectors)
    longest = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)).alias("norm")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if longest is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == longest["size"])
    order = Window.partitionBy("v").orderBy("vec_id")
    copies = rows.distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    copies = cut_lineage(copies.groupBy("v").agg(F.min("vec_id").alias("rep"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = cut_lineage(valid(queries).distinct().join(copies.select("v", "rep"), "v").select("vec_id", "rep"))
    projections = spark.sparkContext.broadcast(Projections(longest["size"] + 1, tables, functions, width, seed))
    norm = float(longest["norm"])

    def place(batches, visits: int):
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["v"].to_numpy()) / np.sqrt(norm)
            square = (x * x).sum(1)
            x = x / np.sqrt(square)[:, None] if visits > 1 else x
            rest = np.zeros(len(x)) if visits > 1 else np.sqrt(np.maximum(1 - square, 0))
            positions = projections.value.of(np.column_stack([x, rest]))
            for t, own in enumerate(positions):
                cells = [probes(p, visits) for p in own]
                at = np.repeat(np.arange(len(own)), [len(c) for c in cells])
                bucket = _bucket(t, np.array([c for some in cells for c in some]))
                yield pd.DataFrame({"bucket": bucket, "rep": batch["rep"].to_numpy()[at], "v": batch["v"].to_numpy()[at]})

    kind = "bucket long, rep long, v array<double>"
    index = cut_lineage(copies.select("rep", "v").mapInPandas(lambda b: place(b, 1), kind))
    searched = copies.join(asked.select("rep").distinct(), "rep", "left_semi").select("rep", "v").mapInPandas(lambda b: place(b, visits), kind)
    deals = index.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("deals"))
    parts = int(index.count() // BUCKET_ROWS + 1) * 8
    part = F.pmod(F.xxhash64("bucket", "deal"), F.lit(parts)).alias("part")
    index = index.join(deals, "bucket").withColumn("deal", F.pmod(F.xxhash64("rep"), F.col("deals")).cast("int")).select(part, "bucket", "deal", "rep", "v")
    searched = searched.join(deals, "bucket").withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)))
    searched = searched.select(part, *(F.col(c).alias(c) for c in ("bucket", "deal", "rep", "v")))

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        members = own.groupby(["bucket", "deal"]).indices
        ids, data = own["rep"].to_numpy(), np.stack(own["v"].to_numpy()) if len(own) else None
        for key, at in asking.groupby(["bucket", "deal"]).indices.items():
            if key not in members:
                continue
            there = members[key][np.argsort(ids[members[key]])]
            for some in np.split(at, range(QUERIES, len(at), QUERIES)):
                scores = np.stack(asking["v"].to_numpy()[some]) @ data[there].T
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                out.append(pd.DataFrame({"rep": np.repeat(asking["rep"].to_numpy()[some], best.shape[1]), "near": ids[there][best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()}))
        return pd.concat(out) if out else pd.DataFrame({"rep": [], "near": [], "score": []})

    best = Window.partitionBy("rep").orderBy(F.desc("score"), "near")

    def compared(index: DataFrame, searched: DataFrame) -> DataFrame:
        found = index.groupBy("part").cogroup(searched.groupBy("part")).applyInPandas(compare, "rep long, near long, score double")
        found = found.groupBy("rep", "near").agg(F.max("score").alias("score"))
        return found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)

    found = cut_lineage(compared(index, searched))
    # Queries whose cells hold too few others are compared with all vectors, in blocks.
    held = found.join(copies.select(F.col("rep").alias("near"), F.size("ids").alias("n")), "near").groupBy("rep").agg(F.sum("n").alias("n"))
    short = asked.select("rep").distinct().join(held.where(F.col("n") > k), "rep", "left_anti")
    short = cut_lineage(copies.join(short, "rep", "left_semi").select("rep", "v"))
    if not short.isEmpty():
        blocks = copies.count() // BUCKET_ROWS + 1
        placed = lambda rows, deal: rows.select("rep", "v", F.lit(0).alias("bucket"), deal.alias("deal")).withColumn("part", F.col("deal"))
        every = placed(short, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        all_found = compared(placed(copies, F.pmod(F.xxhash64("rep"), F.lit(blocks)).cast("int")), every)
        found = found.join(short, "rep", "left_anti").unionByName(all_found)
    ids = found.join(copies.select(F.col("rep").alias("near"), "ids"), "near").select("rep", "score", F.explode("ids").alias("vec_id"))
    lists = ids.groupBy("rep").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("all"))
    lists = lists.select("rep", F.slice("all", 1, k + 1).alias("all"))
    own = asked.join(lists, "rep").select(F.col("vec_id").alias("query_id"), F.filter("all", lambda x: x["vec_id"] != F.col("vec_id")).alias("all"))
    return own.select("query_id", F.posexplode(F.slice("all", 1, k)).alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score")
    )
