"""Time expressions that read timestamps as UTC whatever the session time zone.

Readings may carry TIMESTAMP_NTZ (wall-clock UTC) or TIMESTAMP (an instant);
both are turned into microseconds since the epoch in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, F.col(name))
    return F.unix_micros(F.col(name))


def utc_day(df: DataFrame, name: str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(epoch_micros(df, name) / F.lit(MICROS_PER_DAY)).cast("int"))
