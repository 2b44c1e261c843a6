"""Fill-in-the-middle training texts, and the way back to the original.

A text is cut into prefix, middle and suffix, and its parts are put in an order in
which a model that reads from left to right sees both ends before the middle. The
parts are exchanged in place: the marks are inserted where the cuts are, and two
neighbouring blocks change places by three reversals. The same rotation the other
way round restores the text byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Rows in an Arrow batch, so that a task holds few long texts at once.
BATCH_ROWS = 500


def rotate(block: bytearray, start: int, cut: int) -> None:
    """Let block[start:cut] and block[cut:] change places, in place."""
    for low, high in ((start, cut), (cut, len(block)), (start, len(block))):
        part = block[low:high]
        part.reverse()
        block[low:high] = part


def character_starts(text: bytes) -> np.ndarray:
    """The byte at which each code point starts, and the end of the text."""
    units = np.frombuffer(text, np.uint8)
    return np.append(np.flatnonzero((units & 0xC0) != 0x80), len(text))


def draws(doc_id: str | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def arrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """The text with marks at its cuts (bytes ``first`` <= ``second``) and its middle at the end."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[:0] = PREFIX
    suffix = second + len(PREFIX) + len(MIDDLE)
    # <P>prefix<M>middle | <S>suffix: the suffix passes the middle, or both other parts.
    rotate(out, 0 if suffix_first else first + len(PREFIX), suffix)
    return bytes(out)


def rearrange(output: bytes, form: str) -> bytes:
    """The original text of an output of ``arrange``, or of a plain one."""
    if form == "plain":
        return output
    out = bytearray(output)
    if form == "spm":
        rotate(out, 0, out.index(PREFIX))
    else:
        rotate(out, out.index(SUFFIX), out.index(MIDDLE))
    # Again <P>prefix<M>middle<S>suffix; the marks go from the last to the first.
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(mark)
        del out[at : at + len(mark)]
    return bytes(out)


def fill_in_middle(
    docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and output (UTF-8).

    ``rate`` of 100 documents are cut at two code points drawn from their id and the
    seed; of these, ``suffix_first`` of 100 start with the suffix (form ``spm``) and the
    others with the prefix (``psm``). All others stay as they are (``plain``), as do empty
    and null texts and those that hold a mark already. Rows with equal ids are cut by the
    same draws, and texts of any length are taken whole. Other columns are left out.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), BATCH_ROWS):
                some = batch.iloc[low : low + BATCH_ROWS]
                rows = [one(key, bytes(own)) for key, own in zip(some["key"], some["text"], strict=True)]
                made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
                made.insert(0, "doc_id", some["key"].to_numpy())
                yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    def one(key, own: bytes) -> tuple:
        starts = character_starts(own)
        n = len(starts) - 1
        h1, h2, h3, h4 = draws(key, seed)
        if not own or h3 % 100 >= rate or any(mark in own for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, own
        first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
        spm = h4 % 100 < suffix_first
        return n, "spm" if spm else "psm", first, second - first, arrange(own, starts[first], starts[second], spm)

    own = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    # Ids travel as text, as pandas has no whole numbers beside nulls.
    schema = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output binary"
    made = docs.select(F.col(doc_id).cast("string").alias("key"), own.alias("text")).mapInPandas(cut, schema)
    return made.withColumn("doc_id", F.col("doc_id").cast("long"))


def restore_text(output: Column, form: Column) -> Column:
    """The original text (UTF-8) of each output, from the output and its form alone."""

    @F.pandas_udf("binary")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([rearrange(bytes(o), f) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return restored(output, form)
