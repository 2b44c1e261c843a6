"""Removing lines that repeat an earlier line up to one changed word.

Two lines are within one word of each other exactly if they agree after leaving out
one word of either or both. Every line therefore emits hashed keys of itself without
each of its words, equal keys are joined, and the earliest line on a key is kept.
Only lines that share a half with a different line emit: one changed word leaves
either the first or the last half as it was. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import numbered, stored

#: Shorter lines repeat only equal ones: with few words, one is most of the line.
LEAST_WORDS = 5


def line_words(line: Column) -> Column:
    """The words of a line between ASCII white space, with one space between them."""
    plain = F.when(line.rlike("[\\t\\r\\x0B\\f]|  "), F.regexp_replace(line, "[ \\t\\r\\x0B\\f]+", " ")).otherwise(line)
    return F.trim(plain)


def _halves(words: Column, n: Column) -> Column:
    """Keys of the first and the last half of n words, for its own length and that of a line with one word less."""
    part = lambda size: F.call_function("substring_index", words, F.lit(" "), size.cast("int"))
    keys = lambda h: (F.xxhash64(F.lit("first"), part(h)), F.xxhash64(F.lit("last"), part(-h)))
    half, less = F.floor(n / 2), F.floor((n - 1) / 2)
    return F.when(half == less, F.array(*keys(half))).otherwise(F.array(*keys(half), *keys(less)))


def _running(values: Column) -> Column:
    """The XOR of all values up to each place, in as many rounds as the length has binary digits."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    before = lambda x, i, k: F.coalesce(F.get(x, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0).cast("long"))
    return F.aggregate(rounds, values, lambda x, k: F.transform(x, lambda v, i: v.bitwiseXOR(before(x, i, k))))


def _keyed(texts: DataFrame) -> DataFrame:
    """A row for each word of each line: line, place, n words, whole (a hash of the line), i and rest (one without word i).

    The hash is the XOR of a hash of each word with its place, so it depends on the
    order of the words. Without word i, those before it keep their places and those
    after it move down by one.
    """
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda x, v: x.bitwiseXOR(v))
    hashed = texts.select("line", "place", F.split("words", " ").alias("words"))
    hashed = hashed.select("line", "place", F.transform("words", lambda w, i: F.xxhash64(w, i)).alias("here"), F.transform("words", lambda w, i: F.xxhash64(w, i - 1)).alias("down"))
    hashed = hashed.withColumn("moves", _running(F.zip_with("here", "down", lambda a, b: a.bitwiseXOR(b)))).withColumn("all_down", total(F.col("down")))
    rest = F.zip_with("moves", "here", lambda m, a: m.bitwiseXOR(a).bitwiseXOR(F.col("all_down")))
    return hashed.select("line", "place", F.size("here").alias("n"), total(F.col("here")).alias("whole"), F.posexplode(rest).alias("i", "rest"))


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether word lists are equal but for one word changed, added or left out."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    differs = F.array_position(F.zip_with(short, long, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = lambda words, at: F.slice(words, at, F.size(words) + 1)
    return (F.size(long) - F.size(short) <= 1) & (
        (differs == 0) | rest(long, differs + 1).eqNullSafe(rest(short, differs + F.when(F.size(a) == F.size(b), 1).otherwise(0)))
    )


def repeated_lines(docs: DataFrame, row: str | None = None) -> DataFrame:
    """The lines that repeat an earlier one: doc_id, row, line_no, first_doc_id, first_line_no.

    A line repeats another that has the same words, or, from LEAST_WORDS words on,
    the same but for one word changed, added or left out. Earlier is the smaller
    doc_id, then the row and the line; null ids come last. Blank lines never
    repeat. The row is what the column named ``row`` holds, or else a number given
    to each row as it is read, which doesn't hold for another reading.
    Equal lines are told by a 64-bit hash, lines one word apart by their words.
    """
    placed = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    every = placed.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    every = every.select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line_no").alias("place"), line_words(F.col("line")).alias("words"))
    spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit("")))
    lines = stored(every.where("words != ''").select("place", F.xxhash64("words").alias("line"), (spaces + 1).alias("n"), "words"), "lines")

    distinct = stored(lines.groupBy("line").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.first("n").alias("n")), "distinct-lines")
    long = lines.where(F.col("n") >= LEAST_WORDS)
    halves = long.select("line", F.explode(_halves(F.col("words"), F.col("n"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("half")
    near = halves.join(shared, "half", "left_semi").select("line").distinct()
    firsts = distinct.where(F.col("n") >= LEAST_WORDS).join(near, "line").select("place")
    texts = stored(long.join(firsts, "place").select("line", "place", "words"), "near-lines")

    # A line asks on the keys on which the lines one word away from it offer themselves.
    keyed = stored(_keyed(texts), "line-keys")
    once = keyed.where("i = 0")
    changed = F.xxhash64(F.lit("changed"), "n", "i", "rest")
    whole, less = F.xxhash64(F.lit("whole"), "n", "whole"), F.xxhash64(F.lit("whole"), F.col("n") - 1, "rest")
    longer, shorter = F.xxhash64(F.lit("less"), "n", "whole"), F.xxhash64(F.lit("less"), F.col("n") - 1, "rest")
    row = lambda df, key: df.select("line", "place", key.alias("key"))
    offers = row(keyed, changed).union(row(keyed, shorter)).union(row(once, whole))
    asks = row(keyed, changed).union(row(keyed, less)).union(row(once, longer))
    earliest = offers.groupBy("key").agg(F.min(F.struct("place", "line")).alias("of"))
    pairs = asks.join(earliest, "key").where("of.place < place").groupBy("line").agg(F.min("of").alias("of"))
    words = texts.select("line", F.split("words", " ").alias("words"))
    checked = (
        pairs.join(words, "line").select("line", "of", F.col("words").alias("own"))
        .join(words.select(F.col("line").alias("other"), "words"), F.col("of.line") == F.col("other"))
        .where(_within_one_word(F.col("own"), F.col("words"))).select("line", F.col("of.place").alias("near"))
    )
    keep = distinct.join(checked, "line", "left").where("copies > 1 or near is not null").select("line", F.coalesce("near", "place").alias("first"))
    found = lines.select("place", "line").join(keep, "line").where(F.col("place") != F.col("first"))
    return found.select("place.doc_id", "place.row", "place.line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each text less its repeated lines; documents of which nothing but blank lines is left go.

    Other columns stay as they are, but for n_chars, which is counted anew where
    there is one. Texts without a repeated line stay as they are, null and blank
    ones too.
    """
    placed = numbered(docs, "_row")
    repeats = repeated_lines(placed, "_row").groupBy("row").agg(F.collect_set("line_no").alias("_lines"))
    joined = placed.join(repeats.withColumnRenamed("row", "_row").hint("shuffle_hash"), "_row", "left")
    kept = F.array_join(F.filter(F.split(F.col("text"), "\n"), lambda line, i: ~F.array_contains("_lines", i)), "\n")
    out = joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept))
    out = out.where(F.col("_lines").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
