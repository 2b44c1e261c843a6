"""Column roles shared by every job.

The cohort tables carry one row per patient with three comma-separated list
columns; the readings table carries five numeric measures per reading.
"""

from pyspark.sql import types as T

KEY = "patient_no"
LABEL = "target"

# List columns in the order their indicator blocks appear in the feature table.
LIST_COLUMNS = ("bacteria", "comorbidities", "antibiotics")

# The five vital-sign measures, in table order.
MEASURES = ("temperature", "pulse", "resp_rate", "nbp_sys", "nbp_dia")
MEAN_COLUMNS = tuple(f"mean_{m}" for m in MEASURES)

# The seven numeric patient features, in feature-table order.
NUMERIC_FEATURES = ("gender", "age") + MEAN_COLUMNS

PATIENT_SCHEMA = T.StructType(
    [
        T.StructField("patient_no", T.LongType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("comorbidities", T.StringType()),
        T.StructField("antibiotics", T.StringType()),
        T.StructField("bacteria", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]
)

VITALS_SCHEMA = T.StructType(
    [
        T.StructField("patient_no", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pulse", T.DoubleType()),
        T.StructField("resp_rate", T.DoubleType()),
        T.StructField("nbp_sys", T.DoubleType()),
        T.StructField("nbp_dia", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
