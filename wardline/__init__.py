"""wardline: patient-cohort feature engineering and binary classification on Spark.

The library turns a table of patients and a table of their repeated vital-sign
readings into model features, fits and compares classifiers, and scores new
patients. Every step is a Spark job over DataFrames: cleaning and tokenising
multi-valued text columns, averaging readings, one-hot encoding against fitted
vocabularies, scaling and feature selection, splits, model fitting and metrics.
"""

__all__ = ["session", "schema"]
