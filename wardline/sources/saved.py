"""Finding fitted jobs again, in this session or a later one, by the data they were fitted on.

A job writes its tables under a new folder and then registers that folder under a
digest of its input. Changed input has another digest, so it is fitted anew. Nothing
is overwritten, and a job that broke off is never found.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import checkpoint_root


def digest(*tables: DataFrame) -> str:
    """A digest of the rows of some tables, whatever their order."""
    sums = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    text = repr([(t.columns, *map(str, s)) for t, s in zip(tables, sums, strict=True)])
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def _register(spark: SparkSession, job: str, key: str) -> str:
    return os.path.join(checkpoint_root(spark), "fitted", f"{job}-{key}")


def find(spark: SparkSession, job: str, key: str) -> str | None:
    """The folder of a job fitted on data of this digest, if there is one."""
    try:
        return spark.read.schema("path string").json(_register(spark, job, key)).agg(F.min("path")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register(spark: SparkSession, job: str, key: str, path: str) -> None:
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(_register(spark, job, key))
