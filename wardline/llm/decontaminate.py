"""Finding benchmark items inside training documents.

The items form an inverted index with BM25 weights. Every passage of every
document queries it: block maxima rule out most blocks of items at once, a
block-max WAND search scores the rest, and whatever passes is checked for the
words of the item's question and answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.texts import slices
from wardline.session import ship_package

K1, B = 1.2, 0.75
BLOCK = 4
#: Items in one index. More items are searched in several passes, so that what is broadcast stays bounded.
ITEMS_PER_PASS = 2_000
_WORD = re.compile(r"\w+")


def _shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def question_and_answer(text: str) -> tuple[str, str]:
    """What stands up to the first question mark, and the rest. A text without a question, or with nothing else, is one part."""
    at = text.find("?") + 1
    return (text[:at], text[at:]) if _WORD.search(text, 0, at) and _WORD.search(text, at) else (text, "")


class Index:
    """Postings of the items' words. Weights are shares of the score that a passage needs for the item.

    A passage that holds enough of the item's shingles can lack only so many of
    its words. The score needed is what remains without the heaviest of those, so
    the search loses no passage that the check would accept.
    """

    def __init__(self, items: list[tuple[int, str]], words: int, similarity: float):
        self.size, self.similarity = words, similarity
        self.items, counted = [], []
        for item_id, text in items:
            parts = [_WORD.findall(part.lower()) for part in question_and_answer(text)]
            if any(parts):
                shingles = [_shingles(part, words) for part in parts if part]
                self.items.append((item_id, shingles))
                tokens = sum(parts, [])
                spare = sum(int((1 - similarity) * max(1, len(part) - words + 1) + 1e-9) for part in parts if part)
                counted.append((pd.Series(tokens).value_counts(), len(tokens), spare))
        n, mean = len(counted), np.mean([c[1] for c in counted]) if counted else 1.0
        frequency = pd.concat([pd.Series(1, c[0].index) for c in counted]).groupby(level=0).size() if counted else pd.Series(dtype=int)
        self.terms = {t: i for i, t in enumerate(frequency.index)}
        idf = np.log(1 + (n - frequency + 0.5) / (frequency + 0.5))
        self.postings: list[tuple[list, list]] = [([], []) for _ in self.terms]
        self.block_max = np.zeros((len(self.terms), -(-n // BLOCK)), np.float32)
        for at, (tf, length, spare) in enumerate(counted):
            weight = idf[tf.index] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean))
            need = max(weight.sort_values().iloc[: max(1, len(weight) - spare)].sum() * (1 - 1e-6), 1e-9)
            for term, w in (weight / need).items():
                t = self.terms[term]
                self.postings[t][0].append(at)
                self.postings[t][1].append(w)
                self.block_max[t, at // BLOCK] = max(self.block_max[t, at // BLOCK], w)
        self.list_max = self.block_max.max(1, initial=0).tolist()
        self.longest = max((c[1] for c in counted), default=1)

    def search(self, terms: list[int]) -> list[int]:
        """Items of at least the score they need for a passage with these terms: WAND with block maxima.

        Blocks whose maxima can't reach the score are passed over. In the others the
        lists stand in order of their next item, and the pivot is the first item at
        which the list maxima could reach the score; only pivots are scored.
        """
        least = 1 - 1e-5
        blocks = np.flatnonzero(self.block_max[terms].sum(0) >= least).tolist()
        lists = [[*self.postings[t], 0, self.list_max[t]] for t in terms] if blocks else []
        found = []
        for block in blocks:
            end = (block + 1) * BLOCK
            for x in lists:
                x[2] = bisect_left(x[0], block * BLOCK, x[2])
            inside = [x for x in lists if x[2] < len(x[0]) and x[0][x[2]] < end]
            while inside:
                inside.sort(key=lambda x: x[0][x[2]])
                bound, pivot = 0.0, None
                for x in inside:
                    bound += x[3]
                    if bound >= least:
                        pivot = x[0][x[2]]
                        break
                if pivot is None:
                    break
                score = 0.0
                for x in inside:
                    x[2] = bisect_left(x[0], pivot, x[2])
                    if x[2] < len(x[0]) and x[0][x[2]] == pivot:
                        score += x[1][x[2]]
                        x[2] += 1
                if score >= 1:
                    found.append(pivot)
                inside = [x for x in inside if x[2] < len(x[0]) and x[0][x[2]] < end]
        return found

    def holds(self, item: int, words: list[str]) -> bool:
        """Whether the passage has the given share of both the question's and the answer's shingles."""
        for wanted in self.items[item][1]:
            size = len(next(iter(wanted)))
            seen = _shingles(words, size)
            if len(wanted & seen) < self.similarity * len(wanted) - 1e-9:
                return False
        return True


def _leaks(texts: list[str], index: Index) -> list[set[int]]:
    """Of each text, the ids of the items that one of its passages holds.

    Passages are two steps of words long and start at every step. A step is longer
    than the longest item, so every copy of an item lies within one passage.
    """
    step = index.longest * 5 // 4 + 1
    found: list[set[int]] = [set() for _ in texts]
    words = [_WORD.findall(t.lower()) for t in texts]
    first = np.cumsum([0, *(len(w) // step + 2 for w in words)])
    get = index.terms.get
    ids = np.fromiter((get(w, -1) for own in words for w in own), np.int64, sum(map(len, words)))
    parts = [np.arange(len(own)) // step + at for own, at in zip(words, first, strict=False)]
    known = ids >= 0
    if not known.any():
        return found
    keys = np.unique(np.concatenate(parts)[known] * len(index.terms) + ids[known])
    part, term = np.divmod(keys, len(index.terms))
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = np.zeros((first[-1] + 1, index.block_max.shape[1]), np.float32)
    bounds[part[starts]] = np.add.reduceat(index.block_max[term], starts, axis=0)
    bounds[:-1] += bounds[1:].copy()
    for p in np.flatnonzero(bounds.max(1, initial=0) >= 1 - 1e-4).tolist():
        doc = int(np.searchsorted(first, p, side="right")) - 1
        at = (p - int(first[doc])) * step
        passage = words[doc][at : at + 2 * step] if at >= 0 else []
        terms = sorted({t for w in passage if (t := get(w)) is not None})
        for item in index.search(terms):
            if index.items[item][0] not in found[doc] and index.holds(item, passage):
                found[doc].add(index.items[item][0])
    return found


def _held_by(shared: Broadcast):
    """A function of a text column that gives the items of the shared index that each text holds."""

    @F.pandas_udf("array<long>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(own) for part in slices(texts.fillna("")) for own in _leaks(part, shared.value)])

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8, text: str = "text") -> DataFrame:
    """``docs`` with the added column leaks: the sorted ids of the benchmark items each document holds.

    An item is held if one passage has at least ``similarity`` of the shingles of
    ``words`` words of its question, and as much of its answer; an item without a
    question mark counts as a whole. Parts with fewer words count as one shingle. Case and punctuation don't count. Texts that are
    null or empty hold nothing, and items without a word are never held. Repeated
    items and ties are all named. A column named leaks is replaced.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna().distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    out = docs.withColumn("leaks", F.array().cast("array<long>"))
    for i in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(Index([tuple(r) for r in some], words, similarity))
        out = out.withColumn("leaks", F.array_sort(F.array_union("leaks", _held_by(shared)(F.col(text).cast("string")))))
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return find_leaks(docs, benchmark, words, similarity).where(F.size("leaks") == 0).select(*docs.columns)
