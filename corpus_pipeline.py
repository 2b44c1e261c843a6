"""From raw documents to training sequences.

The stages run in order, and each reads what the one before has written:

1. ``language``: documents whose language can't be told, or of which less than half
   is in one language, go.
2. ``lines``: lines that repeat an earlier one up to a word go.
3. ``near_duplicates``: one document of each group of near-duplicates stays.
4. ``benchmark``: documents that hold a benchmark item go.
5. ``packing``: what is left is packed into sequences of permitted lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import decontaminate, language, lines, packing, simhash
from wardline.session import scratch_path

#: Least share of a document's letters in its main language.
LEAST_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mostly in one of the languages that the corpus' own labels teach."""
    model = language.train_languages(docs)
    found = docs.withColumn("_language", language.identify_language(docs, model))
    return found.where((found["_language.lang"] != "und") & (found["_language.score"] >= LEAST_SHARE)).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document, or an earlier line, has."""
    return lines.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of fingerprints at most two bits apart."""
    return simhash.drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of the permitted lengths that hold every word that is left."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes a table under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
