"""Join helpers that only broadcast a side whose size was checked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a side small enough to ship to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Persist an aggregated side and broadcast it only if its row count is within bounds.

    Beyond the bound the side is returned as is, so the join shuffles both
    sides and adaptive execution may split skewed partitions.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
