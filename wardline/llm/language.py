"""Language identification of whole texts, with spans where the language changes.

Training counts hashed character trigrams and scripts per language over all
labelled texts. A word is then scored only against the languages written in its
script, and a Viterbi pass with a switching penalty labels the words of a text,
so that a quotation in another language becomes a span of its own.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.texts import slices
from wardline.session import ship_package

SLOTS = 1 << 16
#: First code point of each range, and the script that holds from there on.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
RESULT = "lang string, score double, spans array<struct<start:int,end:int,lang:string>>"


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every code point: its lower case (0 if it is no letter), and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            lower[i] = ord(c.lower()[0])
    starts = np.array([start for start, _ in SCRIPT_RANGES])
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.uint8)
    return lower, lower > 0, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


class Words:
    """The words of some texts: runs of letters, with the trigram slot of each letter."""

    def __init__(self, texts: list[str]):
        lower, _, script = _characters()
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        low = lower[codes]
        at = np.flatnonzero(low)
        before, after = np.append(np.uint32(0), low[:-1])[at], np.append(low[1:], np.uint32(0))[at]
        mixed = before * np.uint32(2654435761) ^ low[at] * np.uint32(2246822519) ^ after * np.uint32(3266489917)
        self.slots = (mixed ^ mixed >> np.uint32(15)) * np.uint32(2654435761) >> np.uint32(16)
        self.first = np.flatnonzero(before == 0)
        self.letters = np.diff(np.append(self.first, len(at)))
        self.script = script[codes[at[self.first]]]
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(offsets, at[self.first], side="right") - 1
        self.start = at[self.first] - offsets[self.text]


def viterbi(scores: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The best label of each position; ``penalty`` is what a change costs on entering it.

    Blocks of positions are solved side by side for every label that may stand
    before them, and are then joined from left to right, so a text of any
    length takes about two square roots of its words in NumPy steps.
    """
    n, k = scores.shape
    steps = max(1, int(np.sqrt(n)))
    blocks = -(-n // steps)
    score = np.zeros((blocks * steps, k))
    score[:n] = scores
    cost = np.zeros(blocks * steps)
    cost[:n] = penalty
    score, cost = score.reshape(blocks, steps, k), cost.reshape(blocks, steps)
    came = np.empty((steps, blocks, k, k), np.int16)
    best = np.where(np.eye(k, dtype=bool), 0.0, -np.inf)[None].repeat(blocks, 0)
    own = np.arange(k, dtype=np.int16)
    for t in range(steps):
        change = best.max(2, keepdims=True) - cost[:, t, None, None]
        came[t] = np.where(change > best, best.argmax(2)[..., None], own)
        best = np.maximum(best, change) + score[:, t, None, :]
    total, entered = np.zeros(k), np.empty((blocks, k), np.int16)
    for b in range(blocks):
        paths = total[:, None] + best[b]
        entered[b] = paths.argmax(0)
        total = paths.max(0) - paths.max()
    last, before = np.empty(blocks, np.int16), np.empty(blocks, np.int16)
    state = int(total.argmax())
    for b in range(blocks - 1, -1, -1):
        last[b], state = state, int(entered[b, state])
        before[b] = state
    labels, every = np.empty((blocks, steps), np.int16), np.arange(blocks)
    for t in range(steps - 1, -1, -1):
        labels[:, t] = last
        last = came[t, every, before, last]
    return labels.reshape(-1)[:n]


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Trigram and script counts per language over all rows whose text and language are not null.

    What reaches the driver has one number for each language and slot, however
    many texts there are. Without any labelled text the model has no language.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang")["text"]:
                total = seen.setdefault(name, np.zeros(SLOTS + len(SCRIPTS), np.int64))
                for some in slices(rows.tolist()):
                    words = Words(some)
                    total[:SLOTS] += np.bincount(words.slots, minlength=SLOTS)
                    total[SLOTS:] += np.bincount(words.script, words.letters, len(SCRIPTS)).astype(np.int64)
        for name, total in seen.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "slot": slots, "n": total[slots]})

    labelled = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = labelled.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    names = sorted(found["lang"].unique())
    table = np.zeros((len(names), SLOTS + len(SCRIPTS)))
    table[np.searchsorted(names, found["lang"]) if names else [], found["slot"]] = found["n"]
    trigrams, scripts = table[:, :SLOTS] + 0.5, table[:, SLOTS:]
    share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
    return {
        "names": names,
        "scores": np.log(trigrams / trigrams.sum(1, keepdims=True)).T.astype(np.float32),
        "candidates": (share >= SCRIPT_SHARE).T,
    }


def _label(texts: list[str], model: dict, penalty: float) -> list[tuple]:
    """Language, share of letters and spans of each text."""
    out: list[tuple] = [("und", 0.0, [])] * len(texts)
    words = Words(texts)
    if not len(words.first) or not model["names"]:
        return out
    scores = np.add.reduceat(model["scores"][words.slots], words.first, axis=0)
    allowed = model["candidates"][words.script]
    scores = np.where(allowed, scores, np.where(allowed.any(1, keepdims=True), scores.min() - 100.0, 0.0))
    opens = np.diff(words.text, prepend=-1) > 0
    labels = viterbi(scores, np.where(opens, 0.0, penalty))
    k = len(model["names"])
    letters = np.bincount(words.text * k + labels, words.letters, len(texts) * k).reshape(-1, k)
    turns = np.flatnonzero(opens | (np.diff(labels, prepend=-1) != 0))
    ends = np.append(turns[1:], len(labels)) - 1
    spans: dict[int, list] = {}
    for a, b in zip(turns.tolist(), ends.tolist(), strict=True):
        spans.setdefault(int(words.text[a]), []).append(
            {"start": int(words.start[a]), "end": int(words.start[b] + words.letters[b]), "lang": model["names"][labels[a]]}
        )
    for i, found in spans.items():
        best = int(letters[i].argmax())
        out[i] = (model["names"][best], float(letters[i, best] / letters[i].sum()), found)
    return out


def identify_language(docs: DataFrame, model: dict, text: str = "text", penalty: float = 12.0) -> Column:
    """A struct column: ``lang``, ``score`` and the ``spans`` (start, end, lang) of each text.

    ``lang`` is the language of most letters, ``score`` its share of them. A text
    that is null or has no letter is ``und`` with score 0 and no span. Ties go to
    the language first in the alphabet. Other columns play no part.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = [row for some in slices(texts.fillna("").tolist()) for row in _label(some, shared.value, penalty)]
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return label(docs[text].cast("string"))
