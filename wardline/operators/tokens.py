"""List-cell tokens: cleaning, splitting, vocabularies and token statistics.

A list cell such as 'Alphacin 500mg,po' is a comma-separated list. These
operators unpivot the three list columns into one long table of token
occurrences (patient, column, position, token) and aggregate it. Hot tokens are
common (a route such as 'po' may appear in a third of all cells), so every
aggregate is partial (map-side) and joins against token tables use a
size-checked broadcast instead of a shuffle on the token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.cleaning import null_sentinel, split_pieces, strip_dosage
from wardline.operators.joins import small_side
from wardline.schema import KEY, LIST_COLUMNS

STRIPPED_COLUMNS = ("antibiotics", "bacteria")


def distinct_patients(patients: DataFrame) -> DataFrame:
    """One row per patient_no; repeated exports of a patient are identical copies."""
    return patients.dropDuplicates([KEY])


def null_sentinels(patients: DataFrame, columns=LIST_COLUMNS, zero: str = "contains") -> DataFrame:
    """Every way of writing 'none' in the list columns becomes NULL."""
    return distinct_patients(patients).select(KEY, *[null_sentinel(c, zero).alias(c) for c in columns])


def strip_dosages(patients: DataFrame, columns=STRIPPED_COLUMNS) -> DataFrame:
    """Antibiotic and bacteria lists with doses, units, tabs and spaces deleted."""
    return distinct_patients(patients).select(KEY, *[strip_dosage(c).alias(c) for c in columns])


def unpivot_cells(df: DataFrame, columns) -> DataFrame:
    """(patient_no, list_column, cell) for each named column; a projection, no shuffle."""
    cells = F.array(*[F.struct(F.lit(c).alias("list_column"), F.col(c).alias("cell")) for c in columns])
    return df.select(KEY, F.inline(cells))


def occurrences(cells: DataFrame, drop_empty: bool = True) -> DataFrame:
    """(patient_no, list_column, position, token): one row per comma piece of each non-NULL cell."""
    out = cells.where(F.col("cell").isNotNull()).select(
        KEY, "list_column", F.posexplode(split_pieces("cell")).alias("position", "token")
    )
    if drop_empty:
        out = out.where(F.col("token") != "")
    return out


def split_tokens(patients: DataFrame, columns=("comorbidities", "antibiotics", "bacteria")) -> DataFrame:
    """Raw list cells exploded into pieces with their 0-based position; empty pieces kept."""
    cells = unpivot_cells(distinct_patients(patients), columns)
    return occurrences(cells, drop_empty=False)


def cleaned_occurrences(patients: DataFrame, columns=LIST_COLUMNS, zero: str = "contains") -> DataFrame:
    """Non-empty tokens of the NULL-cleaned cells."""
    return occurrences(unpivot_cells(null_sentinels(patients, columns, zero), columns))


def stripped_occurrences(patients: DataFrame, columns=STRIPPED_COLUMNS) -> DataFrame:
    """Non-empty tokens of the dose-stripped cells."""
    return occurrences(unpivot_cells(strip_dosages(patients, columns), columns))


def code_occurrences(patients: DataFrame, column: str = "comorbidities") -> DataFrame:
    """Non-empty code tokens of a raw cell (NULL read as ''), dropping codes that contain '0'."""
    df = distinct_patients(patients).select(KEY, F.coalesce(F.col(column), F.lit("")).alias(column))
    occ = occurrences(unpivot_cells(df, [column]))
    return occ.where(~F.col("token").contains("0"))


def number_by_first_seen(stats: DataFrame, group_cols=("list_column",)) -> DataFrame:
    """Add idx: tokens numbered from 0 per group in order of their first occurrence.

    The window runs over the aggregated token table (one row per distinct
    token), never over patient rows.
    """
    w = Window.partitionBy(*group_cols).orderBy("first_patient", "first_position")
    return stats.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def token_stats(occ: DataFrame, group_cols=("list_column",)) -> DataFrame:
    """Per token: occurrences, distinct patients and first occurrence (patient, position)."""
    keys = [*group_cols, "token"]
    first = F.min(F.struct(F.col(KEY), F.col("position")))
    return occ.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(KEY).alias("patients"),
        first.getField(KEY).alias("first_patient"),
        first.getField("position").alias("first_position"),
    )


def vocabulary_from(occ: DataFrame, min_count: int = 1, group_cols=("list_column",)) -> DataFrame:
    """(group..., token, idx, occurrences) for tokens occurring at least min_count times."""
    keys = [*group_cols, "token"]
    first = F.min(F.struct(F.col(KEY), F.col("position")))
    stats = occ.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occurrences"),
        first.getField(KEY).alias("first_patient"),
        first.getField("position").alias("first_position"),
    )
    if min_count > 1:
        stats = stats.where(F.col("occurrences") >= min_count)
    return number_by_first_seen(stats, group_cols).select(*keys, "idx", "occurrences")


def vocabulary(patients: DataFrame, columns=LIST_COLUMNS, zero: str = "contains") -> DataFrame:
    """Distinct tokens of each cleaned list column, numbered by first appearance."""
    return vocabulary_from(cleaned_occurrences(patients, columns, zero))


def token_counts(patients: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """Occurrences versus distinct patients per cleaned token."""
    return token_stats(cleaned_occurrences(patients, columns)).select(
        "list_column", "token", "occurrences", "patients"
    )


def frequent_rows(patients: DataFrame, min_count: int = 4) -> DataFrame:
    """Dose-stripped token occurrences whose token occurs at least min_count times in its column."""
    occ = stripped_occurrences(patients)
    frequent = (
        occ.groupBy("list_column", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
        .select("list_column", "token")
    )
    return occ.join(small_side(frequent), ["list_column", "token"], "left_semi").select(
        KEY, "list_column", "position", "token"
    )


def frequent_text_vocabulary(patients: DataFrame, min_count: int = 4) -> DataFrame:
    """Frequent dose-stripped antibiotic and bacteria tokens, numbered by first appearance."""
    return vocabulary_from(stripped_occurrences(patients), min_count=min_count)


def frequent_code_vocabulary(patients: DataFrame, min_count: int = 4) -> DataFrame:
    """Frequent comorbidity codes (codes containing '0' dropped), numbered by first appearance."""
    return vocabulary_from(code_occurrences(patients), min_count=min_count).drop("list_column")


def unseen_scoring_tokens(patients: DataFrame, scoring: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """Scoring-cohort tokens missing from the training vocabulary of the same column."""
    known = cleaned_occurrences(patients, columns).select("list_column", "token").distinct()
    stats = token_stats(cleaned_occurrences(scoring, columns))
    unseen = stats.join(small_side(known), ["list_column", "token"], "left_anti")
    return unseen.select(
        "list_column", "token", F.col("patients").alias("scoring_patients"), "occurrences"
    )
