"""Best-fit packing of documents into training sequences of several permitted lengths.

Tasks pack blocks of documents without a shuffle. In each block the pieces go, the
longest first, into the open sequence with the least room that still holds them.
Every permitted length is tried as the one to open, each sequence is then cut down
to the shortest length that holds its contents, and the cheapest outcome stays.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import ship_package

LENGTHS = (512, 1024, 2048, 4096)
RESULT = "length int, n_tokens int, pieces array<struct<doc_id:long,start:int,end:int>>, text string"


def best_fit(pieces: list[int], lengths: tuple[int, ...], opening: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``pieces``, which are sorted from long to short.

    A piece that fits nowhere opens a sequence of the shortest permitted length
    that holds both it and ``opening`` tokens.
    """
    packed: list[list[int]] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with r free tokens is open
    for i, size in enumerate(pieces):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room = next(n for n in lengths if n >= max(size, opening))
            at = len(packed)
            packed.append([])
        packed[at].append(i)
        if room > size:
            open_by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    return packed


def pack(pieces: list[int], lengths: tuple[int, ...], overhead: int) -> list[tuple[int, list[int]]]:
    """The cheapest packing: (permitted length, indexes into ``pieces``) of each sequence.

    A sequence costs its length and ``overhead`` tokens more. Of equally cheap
    packings the one opened with the shorter length stays.
    """
    order = sorted(range(len(pieces)), key=lambda i: -pieces[i])
    sizes = [pieces[i] for i in order]
    best: tuple[int, list[tuple[int, list[int]]]] | None = None
    for opening in lengths:
        fitted = best_fit(sizes, lengths, opening)
        cut = [(next(n for n in lengths if n >= sum(sizes[i] for i in own)), own) for own in fitted]
        cost = sum(n + overhead for n, _ in cut)
        if best is None or cost < best[0]:
            best = cost, cut
    return [(n, [order[i] for i in own]) for n, own in best[1]]


def _pieces(text: str, most: int) -> list[tuple[int, int, int]]:
    """Start, end and number of tokens of a text's pieces, each closed by a separator token."""
    n = len(text.split())
    if n < most:
        return [(0, len(text), n + 1)] if n else []
    starts = np.fromiter((m.start() for m in re.finditer(r"\S+", text)), np.int64)
    cuts = [0, *starts[most - 1 :: most - 1].tolist(), len(text)]
    counts = [min(most - 1, n - i) + 1 for i in range(0, n, most - 1)]
    return list(zip(cuts[:-1], cuts[1:], counts, strict=True))


def pack_documents(
    docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, overhead: int = 64, block_tokens: int = 1_000_000, separator: str = "\n\n",
) -> DataFrame:
    """One row per training sequence: sequence_id, length, n_tokens, pieces and text.

    A token is a word between white space, and each piece takes one more for the
    separator. ``pieces`` names the parts of documents in order (code points, end
    exclusive); together they cover every text with a word, however long, exactly
    once. Texts that are null or blank have nothing to pack. Repeated rows are
    packed as often as they come; other columns play no part.
    """
    ship_package(docs.sparkSession)
    lengths = tuple(sorted(lengths))

    def sequences(block: list[tuple]) -> pd.DataFrame:
        packed = pack([p[3] for p in block], lengths, overhead)
        return pd.DataFrame({
            "length": [n for n, _ in packed],
            "n_tokens": [sum(block[i][3] for i in own) for _, own in packed],
            "pieces": [[{"doc_id": block[i][0], "start": block[i][1], "end": block[i][2]} for i in own] for _, own in packed],
            "text": [separator.join(block[i][4] for i in own) for _, own in packed],
        })

    def blocks(batches):
        block, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for start, end, n in _pieces(text, lengths[-1]):
                    block.append((None if pd.isna(doc_id) else int(doc_id), start, end, n, text[start:end]))
                    tokens += n
                    if tokens >= block_tokens:
                        yield sequences(block)
                        block, tokens = [], 0
        if block:
            yield sequences(block)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).where("text is not null")
    return rows.mapInPandas(blocks, RESULT).select(F.monotonically_increasing_id().alias("sequence_id"), "*")
