"""Preparation jobs: list cleaning, vocabularies, readings and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import featurize, tokens, vitals as vit
from wardline.operators.ranks import dense_codes
from wardline.schema import KEY, LIST_COLUMNS
from wardline.session import scratch_path, stored
from wardline.sources import saved, tables

VOCABULARY = "vocabulary"
#: Each patient repeats all features. Pages of many patients are compressed to little more than one of them.
LONG_PAGES = {"parquet.page.row.count.limit": 1_000_000}


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.null_sentinels(tables.patients(spark, folder), ("comorbidities", "antibiotics", "bacteria"))


def strip_dosage(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.strip_dosages(tables.patients(spark, folder))


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.split_tokens(tables.patients(spark, folder))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.vocabulary(tables.patients(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.token_counts(tables.patients(spark, folder))


def frequent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.frequent_rows(tables.patients(spark, folder))


def frequent_text_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.frequent_text_vocabulary(tables.patients(spark, folder))


def frequent_code_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.frequent_code_vocabulary(tables.patients(spark, folder))


def unseen_scoring_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.unseen_scoring_tokens(tables.patients(spark, folder), tables.scoring_patients(spark, folder))


def measurement_means(spark: SparkSession, folder: str) -> DataFrame:
    return vit.measurement_means(tables.vitals(spark, folder))


def entity_join(spark: SparkSession, folder: str) -> DataFrame:
    return vit.entity_join(tables.patients(spark, folder), tables.vitals(spark, folder))


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    keys = entity_join(spark, folder).select(KEY)
    return dense_codes(keys, KEY, "code")


def vitals_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return vit.vitals_dedup(tables.vitals(spark, folder))


def vitals_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return vit.latest_readings(tables.vitals(spark, folder))


def unmatched_patients(spark: SparkSession, folder: str) -> DataFrame:
    return vit.unmatched_patients(
        tables.patients(spark, folder), tables.scoring_patients(spark, folder), tables.vitals(spark, folder)
    )


def vitals_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return vit.quality_report(tables.vitals(spark, folder))


def late_vitals_report(spark: SparkSession, folder: str) -> DataFrame:
    return vit.late_report(tables.vitals(spark, folder))


def fitted_layout(spark: SparkSession, folder: str) -> featurize.FeatureLayout:
    """The features of a folder's labelled cohort. Their vocabularies are fitted once for these patients and kept as a table."""
    patients = tables.patients(spark, folder)
    key = saved.digest(patients)
    path = saved.find(spark, VOCABULARY, key)
    if path is None:
        path = scratch_path(spark, VOCABULARY)
        tokens.vocabulary(patients).write.parquet(path)
        saved.register(spark, VOCABULARY, key, path)
    return featurize.layout_from_vocabulary(featurize.collect_vocabulary(spark.read.parquet(path)))


def training_frame(spark: SparkSession, folder: str):
    """(layout, labelled patient frame) for the cohort in a folder."""
    patients = tables.patients(spark, folder)
    layout = fitted_layout(spark, folder)
    frame = featurize.patient_frame(patients, tables.vitals(spark, folder))
    return layout, frame


def scoring_frame(spark: SparkSession, folder: str) -> DataFrame:
    return featurize.patient_frame(tables.scoring_patients(spark, folder), tables.vitals(spark, folder), labelled=False)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training feature table, written under the shared checkpoint folder."""
    layout, frame = training_frame(spark, folder)
    return stored(featurize.long_table(frame, layout), "feature-table", **LONG_PAGES)


def scoring_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The same features of the unlabelled patients, by the vocabularies kept from training."""
    return featurize.long_table(scoring_frame(spark, folder), fitted_layout(spark, folder), labelled=False)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    layout, frame = training_frame(spark, folder)
    return featurize.vectors(frame, layout)


def encode_exact(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.operators.encode import collect_tokens, encode_long

    patients = tables.patients(spark, folder)
    vocab = collect_tokens(tokens.vocabulary(patients))
    return encode_long(tokens.null_sentinels(patients, LIST_COLUMNS), vocab, "exact")


def encode_token(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.operators.encode import collect_tokens, encode_long

    patients = tables.patients(spark, folder)
    vocab = collect_tokens(tokens.vocabulary(patients))
    return encode_long(tokens.null_sentinels(patients, LIST_COLUMNS), vocab, "token")


def substring_cells(patients: DataFrame) -> DataFrame:
    """Normalised cells of the comparison job: stripped drug and bacteria lists, raw codes."""
    from wardline.functions.cleaning import strip_dosage as strip

    return tokens.distinct_patients(patients).select(
        KEY,
        F.coalesce(F.col("comorbidities"), F.lit("")).alias("comorbidities"),
        strip("antibiotics").alias("antibiotics"),
        strip("bacteria").alias("bacteria"),
    )


def substring_vocabularies(patients: DataFrame) -> dict[str, list[str]]:
    from wardline.operators.encode import collect_tokens

    text = collect_tokens(tokens.frequent_text_vocabulary(patients))
    codes = collect_tokens(tokens.frequent_code_vocabulary(patients), column="comorbidities")
    return {
        "comorbidities": codes.get("comorbidities", []),
        "antibiotics": text.get("antibiotics", []),
        "bacteria": text.get("bacteria", []),
    }


def encode_substring(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.operators.encode import encode_long

    patients = tables.patients(spark, folder)
    return encode_long(substring_cells(patients), substring_vocabularies(patients), "substring")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.operators.reports import class_balance as balance

    return balance(tables.patients(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.operators.reports import table_preview as preview

    return preview(tables.patients(spark, folder))


def pair_profile(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.operators.reports import pair_profile as profile

    return profile(entity_join(spark, folder))
