"""Quality filtering from document evidence and the record of each site.

A classifier turns the words and the layout of a text into log-odds. The labels of
a site's pages give a prior: the share of good pages of a path is shrunk towards
its host, the host's towards the whole corpus. Prior and evidence add up in
log-odds, so that a sparse site says little and a text speaks for itself.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import ship_package

SLOTS = 1 << 20
#: Labelled rows that the document classifier is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Pages that the share of the level above is worth beside what was counted on a path or a host.
SITE_WEIGHT = 20.0
_TOKEN = re.compile(r"\w+|[^\w\s]+")


@lru_cache(maxsize=200_000)
def _slot(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "surrogatepass")) % SLOTS


def features(text: str) -> np.ndarray:
    """Slots of the distinct lower-cased words and signs of a text, and of its layout in tenths."""
    tokens = _TOKEN.findall(text)
    distinct = set(tokens)
    lower, n = {t.lower() for t in distinct}, max(1, len(distinct))
    layout = (
        f"distinct {10 * n // max(1, len(tokens))}", f"upper {10 * sum(t.isupper() for t in distinct) // n}",
        f"signs {10 * sum(not t[0].isalnum() for t in distinct) // n}", f"size {len(tokens).bit_length()}",
    )
    return np.unique(np.fromiter(map(_slot, (*lower, *(f"\n{x}" for x in layout))), np.int32))


def train_classifier(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """What each slot of ``features`` adds to the log-odds that ``label`` is 1; the last number is added to every text.

    A logistic model with both classes weighted alike, fitted on at most
    ``sample_rows`` labelled documents, spread over all ids by a hash. Only these
    documents' slots reach the driver. Slots that fewer than three of them have,
    or fewer than one in 500, count as 0. Null labels and texts take no part. If
    the sample lacks a class, every text scores 0.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.select("doc_id", F.col(label).cast("int").alias("y")).dropna().groupBy("doc_id").agg(F.min("y").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    @F.pandas_udf("binary")
    def slots(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).dropna().join(F.broadcast(sample), "doc_id")
    found = rows.select("y", slots("text").alias("slots")).toPandas()
    own = [np.frombuffer(x, np.int32) for x in found["slots"]]
    return fit(own, (found["y"] > 0).to_numpy(float))


def fit(documents: list[np.ndarray], y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a logistic model on the slots of some documents, by gradient steps with a size for each weight."""
    weights = np.zeros(SLOTS + 1)
    if not 0 < y.sum() < len(y):
        return weights.astype(np.float32)
    seen = np.bincount(np.concatenate(documents), minlength=SLOTS)
    used = np.flatnonzero(seen >= max(3, len(documents) / 500))
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    slot = place[np.concatenate(documents)]
    owner, slot = owner[slot >= 0], slot[slot >= 0]
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    w, squares = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-8)
    for _ in range(steps):
        odds = np.bincount(owner, w[slot], len(y)) + w[-1]
        off = balance * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y)
        slope = np.append(np.bincount(slot, off[owner], len(used)), off.sum()) + penalty * w
        squares += slope * slope
        w -= 0.15 * slope / np.sqrt(squares)
    weights[used], weights[-1] = w[:-1], w[-1]
    return weights.astype(np.float32)


def evidence(docs: DataFrame, model: np.ndarray, text: str = "text") -> Column:
    """A double column: the log-odds that a whole text lends to the label. Null and empty texts lend what their layout does."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weights = shared.value
        return texts.fillna("").map(lambda t: float(weights[features(t)].sum(dtype=float) + weights[-1])).astype(float)

    return scored(F.col(text).cast("string"))


def site_priors(docs: DataFrame, labels: DataFrame, label: str, host: str, path: str) -> DataFrame:
    """The shrunken share of pages whose ``label`` is 1 for each (host, path) with a labelled page: host, path, prior.

    Counted over all labelled documents. A share is its own count mixed with the
    share above as if that had been seen on SITE_WEIGHT pages.
    """
    outcome = labels.select("doc_id", (F.col(label) > 0).cast("double").alias("y")).dropna().groupBy("doc_id").agg(F.min("y").alias("y"))
    seen = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path")).join(outcome, "doc_id")
    paths = seen.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("hn"), F.sum("y").alias("hy"))
    whole = hosts.agg((F.sum("hy") + 0.5) / (F.sum("hn") + 1)).scalar()
    above = hosts.select(F.col("host").alias("of"), ((F.col("hy") + SITE_WEIGHT * whole) / (F.col("hn") + SITE_WEIGHT)).alias("above"))
    return paths.join(above, F.col("host").eqNullSafe(F.col("of"))).select(
        "host", "path", ((F.col("y") + SITE_WEIGHT * F.col("above")) / (F.col("n") + SITE_WEIGHT)).alias("prior")
    )


def score_documents(docs: DataFrame, labels: DataFrame, label: str, host: str = "source", path: str = "lang") -> DataFrame:
    """doc_id and the posterior chance that ``label`` is 1, one row per input row.

    Sites without a labelled page take the corpus-wide share, and without any
    label at all the chance is a half. Labels of one document that differ count
    as 0. Null hosts and paths are sites of their own.
    """
    model = train_classifier(docs, labels, label)
    priors = site_priors(docs, labels, label, host, path)
    whole = labels.agg((F.sum((F.col(label) > 0).cast("double")) + 0.5) / (F.count(label) + 1)).scalar()
    rows = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), evidence(docs, model).alias("evidence"))
    priors = priors.select(F.col("host").alias("of"), F.col("path").alias("at"), "prior")
    joined = rows.join(priors, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("at")), "left")
    prior = F.coalesce("prior", whole, F.lit(0.5))
    odds = F.log(prior / (1 - prior)) + F.col("evidence")
    return joined.select("doc_id", "host", "path", prior.alias("prior"), "evidence", (1 / (1 + F.exp(-odds))).alias("chance"))
