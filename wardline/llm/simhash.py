"""SimHash fingerprints and groups of near-duplicate documents.

Two fingerprints at most 2r bits apart share a value within r bits of both. Every
distinct fingerprint therefore emits all values within half the radius, and those
that meet on a value are verified and linked. The distinct fingerprints that can
meet on one value are bounded by the size of that ball, however many documents
share a text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.groups import connected
from wardline.session import cut_lineage, numbered, ship_package

SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit majority fingerprint of the text's shingles as a signed long; 0 without any word."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(words, len(found))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(found) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)),
        np.uint64, len(found) - span + 1,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> Column:
    """A long column with the fingerprint of each whole text.

    A-Z are lower-cased, words are parted by ASCII white space, and repeated
    shingles count again. A text with fewer words is one shingle; a null text or
    one without a word has fingerprint 0.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(docs[text].cast("string"))


def near_pairs(distinct: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``f`` at most ``bits`` apart; ``bits`` must be even.

    Every two that meet on a value are within half the radius of it, and so within
    the radius of each other. Linking each to the least of them keeps them
    connected; the distance of each link is checked all the same.
    """
    if bits % 2:
        raise ValueError("bits must be even, so that both sides emit values within half of it")
    flips = [sum(1 << b for b in chosen) for r in range(bits // 2 + 1) for chosen in combinations(range(64), r)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips))
    balls = distinct.select("f", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("f")))).alias("value"))
    met = balls.groupBy("value").agg(F.collect_list("f").alias("fs")).where(F.size("fs") > 1)
    pairs = met.select(F.array_min("fs").alias("a"), F.explode("fs").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)).distinct()


def near_duplicate_groups(docs: DataFrame, bits: int = 2, words: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: doc_id, f (the fingerprint) and component_id.

    Documents are linked when their fingerprints differ in at most ``bits`` bits;
    component_id is the smallest doc_id that can be reached over links, the own
    one included. Rows with a null doc_id get the group of their fingerprint, which
    is null if no other row has an id. An empty table gives an empty result.
    """
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(docs, text, words).alias("f")))
    distinct = rows.groupBy("f").agg(F.min("doc_id").alias("least"))
    linked = connected(near_pairs(distinct, bits))
    roots = distinct.join(linked.select(F.col("node").alias("f"), "root"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = roots.join(least, "root").select("f", "component_id")
    return rows.join(groups, "f").select("doc_id", "f", "component_id")


def drop_near_duplicates(docs: DataFrame, bits: int = 2, words: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one of the smallest doc_id.

    Of repeated rows with one doc_id a single one stays. Rows with a null doc_id
    stay only if their group has no document with an id, and then one of them does.
    """
    placed = numbered(docs, "_row")
    rows = cut_lineage(placed.select("_row", "doc_id", fingerprints(placed, "text", words).alias("f")))
    distinct = rows.groupBy("f").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    linked = connected(near_pairs(distinct, bits))
    roots = distinct.join(linked.select(F.col("node").alias("f"), "root"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    stay = roots.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first._row").alias("_row"))
    return placed.join(stay, "_row", "left_semi").select(*docs.columns)
