"""The corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    decontaminate, hard_negatives, infill, language, lines, neighbours, packing, pii, quality, records, repeats, simhash, url_filter,
)
from wardline.llm.url_filter import Rule
from wardline.session import scratch_path

URL_RULES = [Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False), Rule("com/fr/", True), Rule("com/de/", False)]
#: Least chance of being good of a document that is kept.
LEAST_CHANCE = 0.75


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _good(labels: DataFrame) -> DataFrame:
    """doc_id and good: 1 if the quality label is 1 and the document isn't labelled toxic."""
    good = (F.col("quality") > 0) & ~F.coalesce(F.col("toxic") > 0, F.lit(False))
    return labels.select("doc_id", good.cast("int").alias("good"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's url, by rule or by the reputation of its host.

    A labelled page is good if its quality label is 1 and it isn't toxic; the
    label of a page is that of the document with its number.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _good(_table(spark, folder, "labels")).groupBy(F.col("doc_id").alias("page_id")).agg(F.min("good").alias("good"))
    outcomes = pages.select("page_id", url_filter.url_host(F.col("url")).alias("host")).join(labels, "page_id")
    judged = url_filter.filter_urls(pages, url_filter.host_reputation(outcomes), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bound")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every row whose vec_id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good and not toxic, and whether it is kept.

    The host of a document is its source, and the path its language there.
    """
    scored = quality.score_documents(_table(spark, folder, "documents"), _good(_table(spark, folder, "labels")), "good")
    return scored.select("doc_id", "prior", "evidence", "chance", (F.col("chance") >= LEAST_CHANCE).alias("keep"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train_languages(docs.where(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", "text").withColumn("found", language.identify_language(docs, model))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).alias(kind) for kind in pii.KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, pii.KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(base), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one up to a word, with the first of its kind."""
    return lines.repeated_lines(_table(spark, folder, "documents")).drop("row")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items it holds."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "leaks", (F.size("leaks") > 0).alias("leaked"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every row whose vec_id is divisible by 50.

    Components are taken in steps of 1/256. Every seventh row counts under the next label,
    as if it were labelled wrongly, so that close rows of other labels exist.
    """
    rows = _table(spark, folder, "embeddings")
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform(x, lambda c: F.floor(c.cast("double") * 256))
    rows = rows.where(finite).select("vec_id", label.alias("label"), steps.alias("vector"))
    return hard_negatives.mine_negatives(rows, F.col("vec_id") % 50 == 0)


def binary_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place and checksum among the token ids, from the record files that hold them.

    ``tokenizer`` is a file of the tokenizers library, by default one in the folder that
    the environment variable TOKENIZER_DIR names. The files stay in a new folder under
    the shared checkpoint folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = records.write_sequences(_table(spark, folder, "documents"), scratch_path(spark, "sequences"), tokenizer, breaks=" \n")
    ids = records.read_sequences(index)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut for filling in its middle, with digests of the output and of the text restored from it."""
    made = infill.fill_in_middle(_table(spark, folder, "documents"))
    restored = infill.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
