"""Compare a Spark DataFrame with rows computed by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("patients", "scoring_patients", "submission_template", "vitals", "workbook_cells", "csv_lines")


class Result:
    """Rows and column names from DuckDB, NULL and NaN kept apart."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("4val", v)


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def _close(a, b, rel, abs_tol) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        # integer versus float of the same value
        if {na[0], nb[0]} == {"2num", "4val"} and isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return False
    if na[0] == "1nan":
        return True
    if na[0] == "2num":
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if na[0] == "3list":
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: Result, rel: float = 1e-9, abs_tol: float = 1e-9, key=None):
    """Same multiset of rows, floats compared within tolerance, columns by name."""
    columns = list(spark_df.columns)
    assert expected.columns == columns, (expected.columns, columns)
    g = [tuple(_plain(v) for v in r) for r in spark_df.collect()]
    e = [tuple(_plain(v) for v in r) for r in expected.rows]
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    sort_cols = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def sort_key(r):
        return tuple(_norm(r[i]) for i in sort_cols)

    g.sort(key=sort_key)
    e.sort(key=sort_key)
    for a, b in zip(g, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)), f"row differs:\n spark     {a}\n reference {b}"
