"""Removing byte strings that an earlier document already has.

The minimizer of a string is the least hash of the stretches of some bytes inside it,
so equal strings have the same one wherever they stand. Blocks of documents first tell
each other their minimizers. Only strings whose minimizer stands in several documents
can be repeats, and only these travel: to the task of their minimizer, or, where too
many strings have it, to the task of the string itself. Neighbouring strings with one
minimizer travel as one short segment. A task sorts the suffixes of its segments column
by column: each round puts two more symbols in front of every segment and updates the
Burrows-Wheeler transform and the common prefixes of the collection. Strings that share
a long enough prefix are then neighbours, and all but those of the first document are
repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import cut_lineage, ship_package, stored

BLOCK_BYTES = 2_000_000
#: Strings of one minimizer in a row that a segment holds at most; repetitive text would make endless ones.
SEGMENT_STARTS = 64
#: Texts whose suffixes are sorted at a time, and the most that one minimizer may have before its strings are sorted singly.
SORTED_TEXTS, MINIMIZER_TEXTS = 2_000, 50_000
#: Strings that are hashed at a time, which bounds the memory of the running sums.
HASHED_STRINGS = 200_000
#: Bytes of text whose minimizers one task compares.
COMPARED_BYTES = 24_000_000
#: Segments that one task sorts, about.
PART_SEGMENTS = 100_000
#: Segments of one minimizer from which on its strings are dealt out one by one.
COMMON_SEGMENTS = 100_000
#: Minimizers are compared by their upper 40 bits; an accidental match only lets a string travel in vain.
_KEY_SHIFT = np.uint64(24)
_FACTOR = 0x9E3779B97F4A7C15


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one mixed number; the data need seven more bytes at the end."""
    out = np.empty(len(data) - 7, np.uint64)
    raw = data.tobytes()
    for o in range(min(8, len(out))):
        out[o::8] = np.frombuffer(raw, "<u8", (len(out) - o + 7) // 8, o)
    out *= np.uint64(_FACTOR)
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2^bits powers of an odd factor and of its inverse, modulo 2^64."""
    factors = np.array([[_FACTOR | 1], [pow(_FACTOR | 1, -1, 1 << 64)]], np.uint64).repeat(1 << bits, 1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


class Hashes:
    """Hashes of any stretch of the data from running sums, the same for equal bytes anywhere."""

    def __init__(self, words: np.ndarray):
        power, self.back = _powers(len(words).bit_length())
        self.sums = np.append(np.uint64(0), np.cumsum(words * power[: len(words)], dtype=np.uint64))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Of the stretches from ``start`` that cover ``size`` bytes, eight at least."""
        return (self.sums[start + size - 7] - self.sums[start]) * self.back[start]


def _minimizers(words: np.ndarray, length: int) -> np.ndarray:
    """The minimizer of the string of ``length`` bytes from each position on, among its stretches of two fifths of that."""
    seed = max(length * 2 // 5, 8)
    if seed > 8:
        # Words that overlap cover the stretch.
        mixed, used = words[: len(words) - seed + 8].copy(), len(words) - seed + 8
        for n, o in enumerate([*range(8, seed - 8, 8), seed - 8], 1):
            mixed ^= (words[o : o + used] >> np.uint64(n)) * np.uint64(_FACTOR + 2 * n)
        words = mixed ^ mixed >> np.uint64(31)
    least, window, width = words, length - seed + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: -(window - width)], least[window - width :]) if window > width else least


def segments(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Piece, start in it and in the joined data, number of strings and minimizer of all segments; the data's words and the data."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces) + bytes(16 + length), np.uint8)
    offsets = np.cumsum(sizes) - sizes
    words = _words(data)
    least = _minimizers(words, length)
    counts = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[piece] + within
    value = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (value[1:] != value[:-1]) | (within[1:] == 0)
    run = np.flatnonzero(new)
    new[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % SEGMENT_STARTS == 0] = True
    first = np.flatnonzero(new)
    return piece[first], within[first], at[first], np.diff(np.append(first, len(at))), value[first], words, data


def column_wise(rows: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, length and common prefix with the one before of all suffixes in sorted order.

    Each row takes part twice, as it is and with an end mark, so that pairs of symbols
    begin at each of its bytes. Round j puts the j-th last pair of every row in front.
    The rows of the transform that begin with one pair keep the order in which it stands
    there, so a stable sort by pair gives the places of the new suffixes. The prefix
    shared with the one before is two more than the least between the two places they
    come from. Prefixes count up to ``length``, which is 250 at most.
    """
    n, width = 2 * len(rows), max(map(len, rows)) + 2 & ~1
    marked = b"".join(r.rjust(width - 1, b"\xff") + b"\xff" for r in rows)
    symbols = np.frombuffer(marked + b"".join(r.rjust(width, b"\xff") for r in rows), np.uint8) + np.uint8(1)
    pairs = symbols.view(">u2").astype(np.uint16).reshape(n, -1).T.copy()
    pairs[pairs < 256] = 0
    transform, common = np.zeros(n, np.uint16), np.zeros(n, np.uint8)
    # A suffix is its row and n times the number of its pairs.
    suffix, newest = np.arange(n, dtype=np.int32), np.arange(n)
    for j in range(1, width // 2 + 1):
        transform[newest] = pairs[-j][suffix[newest] % n]
        order = np.argsort(transform, kind="stable")[np.count_nonzero(transform == 0) :]
        fresh = np.zeros(len(transform), bool)
        fresh[newest] = True
        places = np.flatnonzero(fresh[order])
        # Only the new suffixes and those that follow one have another neighbour than before.
        moved = np.zeros(len(order) + 1, bool)
        moved[places], moved[places + 1] = True, True
        moved = np.flatnonzero(moved[1:-1]) + 1
        before, after = order[moved - 1], order[moved]
        pair = transform[after]
        differs = transform[before] ^ pair
        prefix = (differs < 256).astype(np.uint8)
        same = np.flatnonzero(differs == 0)
        prefix[same] = np.minimum(_least_between(common, before[same], after[same]) + np.where(pair[same] & 255, 2, 1), length)
        grown = suffix[order[places]] + n
        old = np.ones(n + len(order), bool)
        old[n + places] = False
        merged = np.zeros(len(old), np.uint16), np.zeros(len(old), np.uint8), np.zeros(len(old), np.int32)
        for column, values in zip(merged, (transform, common, suffix), strict=True):
            column[old] = values
        transform, common, suffix = merged
        newest = n + places
        common[n + moved], suffix[newest] = prefix, grown
    # The marked rows begin with nothing but their mark.
    suffix, common = suffix[len(rows) :], common[len(rows) :]
    row = suffix % n
    return row % len(rows), 2 * (suffix // n) - (row < len(rows)), common


def _least_between(values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """The least of values[after + 1 .. upto] for each pair.

    reduceat also works out what lies between the ranges it is given; from the last
    range to the first there is nothing between them.
    """
    last = np.argsort(-after)
    ranges = np.stack([after[last] + 1, upto[last] + 1], 1).ravel()
    out = np.empty(len(after), np.uint8)
    out[last] = np.minimum.reduceat(np.append(values, np.uint8(0)), ranges)[::2] if len(ranges) else out
    return out


def _merged(block: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Ranges of each block that touch or overlap as one; sorted by block and start. A range is start * 2^32 + end."""
    new = np.ones(len(block), bool)
    new[1:] = (block[1:] != block[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True)[: len(block)]
    return pd.DataFrame({"block": block[new], "range": start[new] << 32 | end[last]})


def _pack(*columns: np.ndarray, data: bytes = b"") -> bytes:
    """Columns of whole numbers by their differences, which are small, byte by byte, and bytes."""
    return zstandard.compress(b"".join(np.diff(c, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns) + data, 3)


def _unpack(packed: bytes, n: int, columns: int) -> tuple[np.ndarray, bytes]:
    raw = zstandard.decompress(packed)
    differences = np.frombuffer(raw, np.uint8, 8 * n * columns).reshape(columns, 8, n).transpose(0, 2, 1)
    return np.cumsum(np.ascontiguousarray(differences).view("<i8")[..., 0], axis=1), raw[8 * n * columns :]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows as one: their ids, the sizes of their texts and the texts, compressed together."""

    def block(ids, texts):
        packed = zstandard.compress(b"".join(texts), 3)
        sizes = [len(t) for t in texts]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays(ids)), pa.array([sizes], pa.list_(pa.int64())), pa.array([sum(sizes)], pa.int64()), pa.array([packed], pa.binary())],
            ["ids", "sizes", "n_bytes", "texts"],
        )

    ids, texts, held = [], [], 0
    for batch in batches:
        begin = 0
        for i, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held >= BLOCK_BYTES:
                yield block([*ids, batch.column(0)[begin : i + 1]], texts)
                ids, texts, held, begin = [], [], 0, i + 1
        if begin < batch.num_rows:
            ids.append(batch.column(0)[begin:])
    if texts:
        yield block(ids, texts)


def _pieces(ids: np.ndarray, sizes: np.ndarray, packed: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Doc, start in the block and bytes of the texts that have an id and a string, some at a time; long texts in pieces."""
    texts = zstandard.decompress(packed)
    doc, begin, pieces, held = [], [], [], 0
    for own, size, end in zip(ids, sizes.tolist(), np.cumsum(sizes).tolist(), strict=True):
        for start in range(end - size, end - length + 1 if own is not None else 0, BLOCK_BYTES):
            doc.append(own)
            begin.append(start)
            pieces.append(texts[start : min(start + BLOCK_BYTES + length - 1, end)])
            held += len(pieces[-1])
            if held >= BLOCK_BYTES:
                yield np.array(doc, np.int64), np.array(begin, np.int64), pieces
                doc, begin, pieces, held = [], [], [], 0
    if pieces:
        yield np.array(doc, np.int64), np.array(begin, np.int64), pieces


def _minimizer_counts(block: int, pieces: Iterator, length: int, parts: int) -> pd.DataFrame:
    """The different minimizers of a block for the part of each: key, and twice its segments, plus one if several documents have it."""
    keys, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for doc, _, texts in pieces:
        piece, _, _, _, least, _, _ = segments(texts, length)
        keys.append((least >> _KEY_SHIFT).astype(np.int64))
        docs.append(doc[piece])
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    head = np.flatnonzero(np.diff(key, prepend=-1))
    if not len(head):
        return pd.DataFrame(columns=["part", "block", "n", "packed"])
    count = 2 * np.diff(np.append(head, len(key))) + (np.minimum.reduceat(doc, head) != np.maximum.reduceat(doc, head))
    key = key[head]
    part = key % parts
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    out = [(int(part[own[0]]), block, len(own), _pack(key[own], count[own])) for own in np.split(order, cuts[1:])]
    return pd.DataFrame(out, columns=["part", "block", "n", "packed"])


def _shared_minimizers(part: pd.DataFrame) -> pd.DataFrame:
    """For each block those of its keys that several documents have: twice the key, plus one if its strings are dealt out one by one."""
    key, count = np.concatenate([_unpack(p, n, 2)[0] for n, p in zip(part["n"], part["packed"], strict=True)], axis=1)
    block = np.repeat(np.arange(len(part)), part["n"])
    order = np.argsort(key, kind="stable")
    head = np.flatnonzero(np.diff(key[order], prepend=-1))
    blocks = np.diff(np.append(head, len(key)))
    several = (blocks > 1) | (np.bitwise_or.reduceat(count[order], head) & 1 > 0)
    common = np.add.reduceat(count[order] >> 1, head) >= COMMON_SEGMENTS
    told = np.full(len(key), -1)
    told[order] = np.repeat(np.where(several, 2 * key[order[head]] + common, -1), blocks)
    chosen = np.flatnonzero(told >= 0)
    cuts = np.flatnonzero(np.diff(block[chosen], prepend=-1))
    out = [(part["block"].iloc[block[own[0]]], len(own), _pack(told[own])) for own in np.split(chosen, cuts[1:]) if len(own)]
    return pd.DataFrame(out, columns=["block", "n", "packed"])


def _send(block: int, doc: np.ndarray, begin: np.ndarray, pieces: list[bytes], shared: np.ndarray, length: int, parts: int) -> pd.DataFrame:
    """The segments with a shared minimizer of some pieces of a block, packed for the part that looks at them.

    Of equal segments in the block only those of the first document travel; the
    others are known to be repeats, whatever other blocks hold.
    """
    piece, within, at, starts, least, words, data = segments(pieces, length)
    key = (least >> _KEY_SHIFT).astype(np.int64)
    found = np.minimum(np.searchsorted(shared, 2 * key), len(shared) - 1)
    chosen = shared[found] >> 1 == key
    single = chosen & (shared[found] & 1 > 0)
    # A common minimizer's segments go as single strings.
    times = np.where(single, starts, chosen)
    own = np.repeat(np.arange(len(times)), times)
    if not len(own):
        return pd.DataFrame(columns=["part", "block", "n", "repeats", "packed"])
    nth = np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times)
    at, size = at[own] + nth, np.where(single, 1, starts)[own] + length - 1
    start, doc = (begin[piece] + within)[own] + nth, doc[piece[own]]
    hashes = Hashes(words)
    content = hashes.of(at, size) ^ size.astype(np.uint64)
    target = np.where(single[own], content, least[own])
    order = np.lexsort((doc, target, content))
    new = np.ones(len(order), bool)
    new[1:] = (content[order][1:] != content[order][:-1]) | (target[order][1:] != target[order][:-1])
    head = np.flatnonzero(new)
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(doc[order[head]], np.diff(np.append(head, len(order))))
    known = np.flatnonzero(first < doc)
    ranges = _merged(np.zeros(len(known), np.int64), start[known], start[known] + size[known])["range"].to_numpy()
    part = ((target >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    out = [(int(part[0]), block, len(ranges), True, _pack(ranges))] if len(ranges) else []
    asked = np.flatnonzero(first == doc)
    asked = asked[np.argsort(part[asked], kind="stable")]
    cuts = np.flatnonzero(np.diff(part[asked], prepend=-1))
    for own in np.split(asked, cuts[1:]):
        where = np.repeat(at[own] - np.cumsum(size[own]) + size[own], size[own]) + np.arange(size[own].sum())
        out.append((int(part[own[0]]), block, len(own), False, _pack(doc[own], start[own], size[own], data=data[where].tobytes())))
    return pd.DataFrame(out, columns=["part", "block", "n", "repeats", "packed"])


def _repeats(part: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of a part's segments whose strings a document with a smaller id has."""
    known = part[part["repeats"]]
    out = [pd.DataFrame({"block": b, "range": _unpack(p, n, 1)[0][0]}) for b, n, p in zip(known["block"], known["n"], known["packed"], strict=True)]
    sent = part[~part["repeats"]]
    if len(sent):
        columns, texts = zip(*(_unpack(p, n, 3) for n, p in zip(sent["n"], sent["packed"], strict=True)), strict=True)
        doc, begin, size = np.concatenate(columns, axis=1)
        block = np.repeat(sent["block"].to_numpy(), sent["n"])
        raw = b"".join(texts)
        starts = size - length + 1
        owner = np.repeat(np.arange(len(size)), starts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        repeated = np.flatnonzero(_find(raw, within + (np.cumsum(size) - size)[owner], owner, doc, length))
        start = begin[owner[repeated]] + within[repeated]
        order = np.lexsort((start, block[owner[repeated]]))
        out.append(_merged(block[owner[repeated]][order], start[order], start[order] + length))
    return pd.concat(out)


def _find(raw: bytes, at: np.ndarray, owner: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Whether a document with a smaller id has the string at each place; ``owner`` names its segment, ``doc`` the segment's document.

    Strings whose hash only one document has are left out first. What remains of
    the segments is sorted column by column, equal texts once, some minimizers at a
    time. Should one have too many texts, single strings are sorted instead, dealt
    out by their hash.
    """
    repeated = np.zeros(len(at), bool)
    value, least = np.empty(len(at), np.uint64), np.empty(len(at), np.uint64)
    for i in range(0, len(at), HASHED_STRINGS):
        own = at[i : i + HASHED_STRINGS]
        words = _words(np.frombuffer(raw[own[0] : own[-1] + length] + bytes(16 + length), np.uint8))
        value[i : i + HASHED_STRINGS] = Hashes(words).of(own - own[0], length)
        least[i : i + HASHED_STRINGS] = _minimizers(words, length)[own - own[0]]
    order = np.argsort(value)
    group = np.flatnonzero(np.append(True, value[order][1:] != value[order][:-1]))
    docs = doc[owner[order]]
    several = np.minimum.reduceat(docs, group) != np.maximum.reduceat(docs, group)
    shared = np.zeros(len(at), bool)
    shared[order] = np.repeat(several, np.diff(np.append(group, len(order))))
    chosen = np.flatnonzero(shared)
    new = np.ones(len(chosen), bool)
    new[1:] = (np.diff(chosen) != 1) | (np.diff(owner[chosen]) != 0)
    first = chosen[new]
    deals = np.uint64(len(first) // SORTED_TEXTS + 1)
    dealt = (least[first] >> np.uint64(8)) % deals
    if len(first) and np.bincount(dealt.astype(np.int64)).max() > MINIMIZER_TEXTS:
        new[:] = True
        first = chosen
        deals = np.uint64(len(first) // SORTED_TEXTS + 1)
        dealt = (value[first] >> np.uint64(8)) % deals
    last = chosen[np.append(np.flatnonzero(new)[1:], len(chosen)) - 1] if len(chosen) else chosen
    for own in np.split(np.argsort(dealt, kind="stable"), np.cumsum(np.bincount(dealt.astype(np.int64), minlength=int(deals)))[:-1]):
        same: dict[bytes, list[int]] = {}
        for i, a, b in zip(own.tolist(), at[first[own]].tolist(), (at[last[own]] + length).tolist(), strict=True):
            same.setdefault(raw[a:b], []).append(i)
        if not same:
            continue
        count = np.fromiter(map(len, same.values()), np.int64, len(same))
        member = np.array([i for own in same.values() for i in own])
        head = np.cumsum(count) - count
        ids = doc[owner[first[member]]]
        least = np.minimum.reduceat(ids, head)
        for i in member[ids > np.repeat(least, count)].tolist():
            repeated[first[i] : last[i] + 1] = True
        text, size, common = column_wise(list(same), length)
        group = np.flatnonzero(common < length)
        earliest = np.repeat(np.minimum.reduceat(least[text], group), np.diff(np.append(group, len(text))))
        found = np.flatnonzero((size >= length) & (earliest < least[text]))
        lengths = np.fromiter(map(len, same), np.int64, len(same))
        text, offset = text[found], (lengths[text] - size)[found]
        each = np.repeat(np.arange(len(text)), count[text])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(count[text]) - count[text], count[text])
        repeated[first[member[head[text[each]] + nth]] + offset[each]] = True
    return repeated


def _without(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Id, length in bytes, bytes removed, maximal removed runs and what is left of each text of some blocks."""
    for i in range(batch.num_rows):
        sizes, packed, ranges = (batch.column(c)[i].as_py() for c in ("sizes", "texts", "ranges"))
        texts = np.frombuffer(zstandard.decompress(packed), np.uint8)
        gone = np.zeros(len(texts), bool)
        for r in ranges or ():
            gone[r >> 32 : r & 0xFFFFFFFF] = True
        rows, end = [], 0
        for size in sizes:
            own, end = slice(end, end + size), end + size
            removed = gone[own]
            runs = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].sum())
            rows.append((size, int(removed.sum()), int(runs), texts[own][~removed].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
        numbers = [pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)]
        yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes).

    Removed is each byte of a string of ``length`` bytes that also starts in a
    document with a smaller doc_id, judged on the texts as given. A null text is
    empty. Rows with a null doc_id keep all their bytes and take none from others.
    Rows that share a doc_id are one document. ``length`` is 20 at least and 250 at most.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    # The numbers depend on how Spark splits the input, so all steps read one stored copy.
    blocks = given.mapInArrow(_blocks, f"ids array<{kind}>, sizes array<long>, n_bytes long, texts binary")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    compared = (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // COMPARED_BYTES + 1

    def tell(batches):
        for batch in batches:
            for block, ids, sizes, texts in zip(*(batch.column(c) for c in ("block", "ids", "sizes", "texts")), strict=True):
                pieces = _pieces(ids.as_py(), np.array(sizes.as_py(), np.int64), texts.as_py(), length)
                yield pa.RecordBatch.from_pandas(_minimizer_counts(block.as_py(), pieces, length, compared), told, preserve_index=False)

    told = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("packed", pa.binary())])
    minimizers = blocks.mapInArrow(tell, "part long, block long, n long, packed binary")
    shared = minimizers.groupBy("part").applyInPandas(_shared_minimizers, "block long, n long, packed binary")
    shared = cut_lineage(shared.groupBy("block").agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", "packed")).alias("shared")))
    parts = (shared.agg(F.sum("n")).first()[0] or 0) // PART_SEGMENTS + 1

    def send(batches):
        for batch in batches:
            for block, ids, sizes, texts, keys in zip(*(batch.column(c) for c in ("block", "ids", "sizes", "texts", "shared")), strict=True):
                keys = np.sort(np.concatenate([_unpack(k["packed"], k["n"], 1)[0][0] for k in keys.as_py()]))
                for doc, begin, pieces in _pieces(ids.as_py(), np.array(sizes.as_py(), np.int64), texts.as_py(), length):
                    yield pa.RecordBatch.from_pandas(_send(block.as_py(), doc, begin, pieces, keys, length, parts), sent, preserve_index=False)

    sent = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("repeats", pa.bool_()), ("packed", pa.binary())])
    # Both joins read the blocks by the same plan, so that Spark deals them out once.
    dealt = blocks.where("block is not null").select("block", "ids", "sizes", "texts")
    asking = dealt.join(shared.select("block", "shared").hint("shuffle_hash"), "block")
    segments_sent = asking.mapInArrow(send, "part long, block long, n long, repeats boolean, packed binary")
    ranges = segments_sent.groupBy("part").applyInPandas(lambda part: _repeats(part, length), "block long, range long")
    joined = dealt.join(ranges.groupBy("block").agg(F.collect_list("range").alias("ranges")).hint("shuffle_hash"), "block", "left")
    return joined.mapInArrow(lambda batches: (out for b in batches for out in _without(b)), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
