"""Token sequences in length-delimited binary records, with an index of their places.

A record is framed as TensorFlow's record files are, so that common loaders read
it: the payload's length (8 bytes, little-endian), the masked CRC-32C of these
bytes, the payload and its masked CRC-32C. A payload is one document's token ids as
little-endian numbers of 16 bits, or of 32 if the vocabulary is larger. The index is a
table beside the files with one row per record, by which a loader reads single records
in any order.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.texts import slices
from wardline.session import ship_package

#: The polynomial of CRC-32C with its bits reversed, and what TensorFlow adds to a rotated checksum.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8
#: Four bytes that turn an empty register into all ones, with which a checksum begins.
START = np.frombuffer(bytes.fromhex("54641f64"), np.uint8)
#: Bytes of a message that one lane of the checksum runs over.
LANE = 64
#: Bytes of a frame before the payload and after it.
HEAD, TAIL = 12, 4
#: Bytes of records that are read and checked together.
READ_BYTES = 8_000_000
#: Pieces of texts whose ids a task remembers at most; it then starts anew.
PIECES = 1_000_000


@functools.cache
def _byte_table() -> np.ndarray:
    """What a register holding each byte becomes after eight steps of the polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table.astype(np.uint32)


@functools.cache
def _skip(level: int) -> np.ndarray:
    """Tables (one for each byte of a register) of what LANE * 2**level zero bytes make of it."""
    registers = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if level:
        return _skipped(_skipped(registers, level - 1), level - 1)
    for _ in range(LANE):
        registers = _byte_table()[registers & 255] ^ (registers >> 8)
    return registers


def _skipped(registers: np.ndarray, level: int) -> np.ndarray:
    tables = _skip(level)
    return tables[0][registers & 255] ^ tables[1][registers >> 8 & 255] ^ tables[2][registers >> 16 & 255] ^ tables[3][registers >> 24]


def masked_checksums(messages: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of every message.

    Messages are cut into lanes that run side by side, since zeros before a message
    don't change an empty register; neighbouring lanes are then joined in pairs.
    """
    if not messages:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(m) for m in messages])
    lanes = -(-(sizes + len(START)) // LANE)
    ends = np.cumsum(lanes)
    data = np.zeros(ends[-1] * LANE, np.uint8)
    for end, size, message in zip(ends * LANE, sizes, messages, strict=True):
        data[end - size : end] = np.frombuffer(message, np.uint8)
        data[end - size - len(START) : end - size] = START
    registers = np.zeros(ends[-1], np.uint32)
    for column in data.reshape(-1, LANE).T:
        registers = _byte_table()[(registers ^ column) & 255] ^ (registers >> 8)
    level = 0
    while len(registers) > len(messages):
        # An odd number of lanes gets an empty one in front.
        odd = lanes % 2
        starts = np.cumsum(lanes) - lanes
        registers = np.insert(registers, starts[odd > 0], 0)
        registers = _skipped(registers[::2], level) ^ registers[1::2]
        lanes = (lanes + odd) // 2
        level += 1
    registers = ~registers
    return (registers >> 15 | registers << 17) + np.uint32(MASK)


def frame(payloads: list[bytes]) -> list[bytes]:
    """The record of every payload."""
    heads = [len(p).to_bytes(8, "little") for p in payloads]
    sums = zip(masked_checksums(heads).astype("<u4"), masked_checksums(payloads).astype("<u4"), strict=True)
    return [b"".join((h, a.tobytes(), p, b.tobytes())) for h, p, (a, b) in zip(heads, payloads, sums, strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The payload of every record; a damaged record raises a ValueError."""
    payloads = [r[HEAD:-TAIL] for r in records]
    for position, (record, right) in enumerate(zip(records, frame(payloads), strict=True)):
        if record != right:
            raise ValueError(f"record {position} of {len(records)} is damaged")
    return payloads


class Encoder(dict):
    """The token ids of pieces of text, as little-endian numbers; each piece is encoded when it is first asked for.

    Texts are cut at ``breaks``: characters at which the tokenizer always ends a word and
    for which it gives no id. Without any, texts are encoded whole.
    """

    def __init__(self, definition: str, breaks: str):
        from tokenizers import Tokenizer

        super().__init__()
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.breaks = Tokenizer.from_str(definition), breaks
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{'H' if self.kind == '<u2' else 'I'}", *ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES:
            self.clear()
        self[piece] = ids = self._encode(piece)
        return ids

    def encode(self, text: str, end_id: int) -> bytes:
        """The ids of a text and the end id."""
        end = np.array([end_id], self.kind).tobytes()
        if not self.breaks:
            return self._encode(text) + end
        for other in self.breaks[1:]:
            text = text.replace(other, self.breaks[0])
        return b"".join(map(self.__getitem__, text.split(self.breaks[0]))) + end


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, breaks: str) -> Encoder:
    return Encoder(definition, breaks)


def write_sequences(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, breaks: str = "", text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Write every document's token ids in ascending order of ids, and return the index (see ``sequence_index``).

    ``folder`` is new, and shared by all machines; it may be a path or the address of a
    store that pyarrow opens. ``tokenizer`` is a file of the tokenizers library;
    if it drops white space, name some in ``breaks``, and each different word is encoded
    once a task instead of every time.
    A null text counts as empty, and a null id comes first; rows with one id are ordered by
    their text. Texts are encoded whole, and other columns are left out. A task that is run
    again writes a file of its own, and the index names only the files of tasks that ended.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        store, path = fs.FileSystem.from_uri(folder)
        encoder = _encoder(definition.value, breaks)
        width = np.dtype(encoder.kind).itemsize
        out, offset, start = None, 0, 0
        for batch in batches:
            if out is None and len(batch):
                out = store.open_output_stream(f"{path}/{name}")
            done = 0
            for some in slices(batch["text"]):
                payloads = [encoder.encode(own, end_id) for own in some]
                out.write(b"".join(frame(payloads)))
                sizes = np.array([len(p) for p in payloads])
                tokens, framed = sizes // width, sizes + HEAD + TAIL
                yield pd.DataFrame({
                    "doc_id": batch["key"].iloc[done : done + len(some)].to_numpy(), "part": part, "file": name,
                    "offset": offset + np.cumsum(framed) - framed, "n_bytes": framed,
                    "start": start + np.cumsum(tokens) - tokens, "n_tokens": tokens,
                })
                done, offset, start = done + len(some), offset + int(framed.sum()), start + int(tokens.sum())
        if out is not None:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col(doc_id).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    # Ids travel as text, as pandas has no whole numbers beside nulls.
    schema = "doc_id string, part int, file string, offset long, n_bytes long, start long, n_tokens long"
    places = rows.select(F.col("key").cast("string").alias("key"), "text").mapInPandas(write, schema)
    places.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(f"{folder}/index")
    return sequence_index(spark, folder)


def sequence_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: doc_id, file, offset and n_bytes of the record, start and n_tokens.

    ``start`` is the number of ids in all records before it.
    """
    places = spark.read.parquet(f"{folder}/index")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("all")).select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    return places.join(files, "part").select(
        "doc_id", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "offset", "n_bytes", (F.col("before") + F.col("start")).alias("start"), "n_tokens"
    )


def read_sequences(index: DataFrame) -> DataFrame:
    """doc_id, start and the ids (little-endian 32-bit numbers) of each record that the rows of an index name, in any order."""
    ship_package(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, places in batch.groupby("file", sort=False):
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as source:
                    for _, some in places.groupby(places["n_bytes"].cumsum() // READ_BYTES):
                        records = [source.read_at(n, at) for n, at in zip(some["n_bytes"], some["offset"], strict=True)]
                        widths = (some["n_bytes"] - HEAD - TAIL) // some["n_tokens"]
                        ids = [np.frombuffer(p, f"<u{w}").astype("<u4").tobytes() for p, w in zip(unframe(records), widths, strict=True)]
                        yield some[["doc_id", "start"]].assign(ids=ids)

    places = index.select(F.col("doc_id").cast("string").alias("doc_id"), "file", "offset", "n_bytes", "start", "n_tokens")
    return places.mapInPandas(read, "doc_id string, start long, ids binary").withColumn("doc_id", F.col("doc_id").cast("long"))
