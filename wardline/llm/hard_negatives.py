"""Hard negatives: for an anchor and a row like it, the rows of other labels that come close.

Blocks of anchors are multiplied with blocks of all rows. The first pass finds each
anchor's positives, the second what may be a negative of one of them. What is left of
the scores is sorted once by (anchor, falling score, id): the sorted stream opens a
window at each positive and fills it from the rows that follow, so that no anchor's
rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import ship_package, stored

#: Rows in a block at most.
BLOCK = 4096
#: Groups that the blocks of rows are dealt to; every anchor is sent once to each.
GROUPS = 64
#: Stands for the score of no row; below all others.
NONE = np.iinfo(np.int64).min


def window_bounds(scores: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest whole number from low to high hundredths of each score, without overflow."""
    share = lambda x, percent: x // 100 * percent + x % 100 * percent // 100
    return -share(-scores, low), share(scores, high)


def _pack(some: pd.DataFrame) -> dict:
    """Equally long vectors by ascending id, in the smallest type that holds them."""
    some = some.sort_values("vec_id")
    data = np.stack(some["v"].to_numpy())
    kind = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= data.min() and data.max() <= np.iinfo(t).max)
    return {
        "width": data.shape[1], "kind": kind, "data": data.astype(kind).tobytes(),
        "ids": some["vec_id"].to_numpy("<i8").tobytes(), "labels": some["label"].to_numpy("<i8").tobytes(),
    }


def _blocks(rows: DataFrame, parts: int) -> DataFrame:
    """The rows (vec_id, label, v, anchor) in numbered blocks, and the anchors among them once more in their own."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for anchor, own in ((False, batch), (True, batch[batch["anchor"]])):
                for _, alike in own.groupby(own["v"].map(len)):
                    for low in range(0, len(alike), BLOCK):
                        yield pd.DataFrame([{"anchor": anchor, "number": number, **_pack(alike.iloc[low : low + BLOCK])}])
                        number += parts

    return rows.mapInPandas(pack, "anchor boolean, number long, width int, kind string, data binary, ids binary, labels binary")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products as 64-bit whole numbers; through floating point where that is exact."""
    largest = max(abs(int(a.min())), int(a.max())) * max(abs(int(b.min())), int(b.max())) * a.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k largest of each line; ``ids`` ascend, so that ties go to the smaller one."""
    scores, lines, out = scores.copy(), np.arange(len(scores)), []
    for _ in range(k):
        at = scores.argmax(axis=1)
        out.append((scores[lines, at], ids[at]))
        scores[lines, at] = NONE
    return np.stack([s for s, _ in out], 1), np.stack([i for _, i in out], 1)


def _merge(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The first of both along the last axis, as many as each holds."""
    scores, ids = (np.concatenate(both, axis=-1) for both in zip(one, other, strict=True))
    # ~x falls as x grows, and can't overflow.
    order = np.lexsort((ids, ~scores), axis=-1)[..., : one[0].shape[-1]]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


class _Pair:
    """A block of anchors and a block of rows: their scores, and which rows have the anchor's label or are the anchor."""

    def __init__(self, row):
        (a, self.anchors, asked), (b, self.ids, labels) = (
            (np.frombuffer(r["data"], r["kind"]).reshape(-1, r["width"]), np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["labels"], "<i8"))
            for r in (row["asking"], row["own"])
        )
        self.scores = _products(a, b)
        self.alike = asked[:, None] == labels
        self.same = self.anchors[:, None] == self.ids


def _runs(rows: Iterable, best) -> Iterator[tuple]:
    """(row of the first pair, merged best) of each run of pairs with one block of anchors."""
    first, found = None, None
    for row in rows:
        if first is not None and row["asking"]["number"] == first["asking"]["number"]:
            found = _merge(found, best(row))
            continue
        if first is not None:
            yield first, found
        first, found = row, best(row)
    if first is not None:
        yield first, found


def mine_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    vector: str = "vector", label: str = "label", vec_id: str = "vec_id",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Vectors hold whole numbers, and a score is an inner product of two; higher scores come
    first, ties by smaller id. The positives of an anchor (a row for which ``anchor``
    holds) are its first ``positives`` other rows of the same label. For each of them, the
    first ``negatives`` rows of other labels are returned whose score is ``low`` to ``high``
    (at most 100) hundredths of the positive's.

    Rows with a null id, label, vector or component take no part; rows with one id count
    as one, with the smallest label and vector among them. Vectors of different lengths
    have no score. Other columns are left out. Scores are 64-bit numbers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("v"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL)")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "v", "anchor")).alias("row")).select("vec_id", "row.*")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(_blocks(rows.repartition(parts, "vec_id"), parts), "vector-blocks")
    block = F.struct("number", "kind", "width", "data", "ids", "labels")
    own = blocks.where("NOT anchor").select("width", F.pmod("number", F.lit(GROUPS)).alias("group"), block.alias("own"))
    asking = blocks.where("anchor").select("number", "width", block.alias("asking"))
    every = F.explode(F.array(*[F.lit(g).cast("long") for g in range(GROUPS)])).alias("group")

    def nearest_alike(row) -> tuple[np.ndarray, np.ndarray]:
        pair = _Pair(row)
        return _first(np.where(pair.alike & ~pair.same, pair.scores, NONE), pair.ids, positives)

    pairs = asking.select("width", "asking", every).join(own, ["width", "group"]).select("asking", "own")
    found = pairs.rdd.mapPartitions(lambda some: ((r["asking"]["number"], best) for r, best in _runs(some, nearest_alike)))
    found = found.reduceByKey(_merge).map(lambda x: (x[0], x[1][0].tobytes(), x[1][1].tobytes()))
    found = stored(spark.createDataFrame(found, "number long, scores binary, positives binary"), "positives")
    asking = asking.join(found, "number")

    def nearest_others(row) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and positive, the first rows in the positive's window."""
        pair, out = _Pair(row), []
        least, most = window_bounds(np.frombuffer(row["scores"], np.int64).reshape(-1, positives), low, high)
        for j in range(positives):
            inside = ~pair.alike & ~pair.same & (pair.scores >= least[:, j, None]) & (pair.scores <= most[:, j, None])
            out.append(_first(np.where(inside, pair.scores, NONE), pair.ids, negatives))
        return np.stack([s for s, _ in out], 1), np.stack([i for _, i in out], 1)

    def keys(anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, other: int) -> Iterator[tuple]:
        """The packed keys of each anchor's rows. At one score the positives come first, as their windows may start there."""
        for key, line, names in zip(anchors.tolist(), scores.reshape(len(anchors), -1), ids.reshape(len(anchors), -1), strict=True):
            some = {(s, i) for s, i in zip(line.tolist(), names.tolist(), strict=True) if s != NONE}
            yield from (((key, -s, other, i), None) for s, i in some)

    def positive_keys(row) -> Iterator[tuple]:
        scores, ids = (np.frombuffer(row[c], np.int64) for c in ("scores", "positives"))
        return keys(np.frombuffer(row["asking"]["ids"], "<i8"), scores, ids, 0)

    def negative_keys(some: Iterable) -> Iterator[tuple]:
        for row, (scores, ids) in _runs(some, nearest_others):
            yield from keys(np.frombuffer(row["asking"]["ids"], "<i8"), scores, ids, 1)

    def emit(stream: Iterable[tuple]) -> Iterator[tuple]:
        now, windows = None, []
        for (key, fallen, other, name), _ in stream:
            if key != now:
                now, windows = key, []
            if not other:
                least, most = window_bounds(np.array([-fallen]), low, high)
                windows.append([name, -fallen, int(least[0]), int(most[0]), 0])
                continue
            for window in windows:
                positive, score, least, most, full = window
                if full < negatives and least <= -fallen <= most:
                    window[4] += 1
                    yield key, positive, full + 1, name, score, -fallen

    pairs = asking.select("width", "asking", "scores", every).join(own, ["width", "group"]).select("asking", "scores", "own")
    scored = asking.select("asking", "scores", "positives").rdd.flatMap(positive_keys).union(pairs.rdd.mapPartitions(negative_keys))
    mined = scored.repartitionAndSortWithinPartitions(parts, lambda key: hash(key[0])).mapPartitions(emit)
    return spark.createDataFrame(mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
