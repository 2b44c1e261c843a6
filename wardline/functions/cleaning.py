"""Cleaning rules for comma-separated list cells, as column expressions.

All rules run inside the JVM (whole-stage codegen); none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deletions that normalise a drug or bacteria list, applied one after another,
# each to the previous result: digit runs, 'mg', ' g', any character before 'g'
# (the dot is a wildcard on purpose: 'Tigacin .g' loses '.g'), tabs, spaces.
# '[^\n]' is the wildcard so that, as in Python regexes, only '\n' is excluded.
DOSAGE_PATTERNS = ("[0-9]+", "mg", " g", "[^\n]g", "\t", " ")


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c, zero: str = "contains") -> Column:
    """NULL when the cell is NULL, '' or ' ', or holds a zero; else the cell unchanged.

    ``zero='contains'`` treats any cell containing the character '0' as 'none', so
    a dose such as '500mg' voids the whole list; ``zero='equals'`` only voids '0'.
    """
    c = as_column(c)
    if zero == "contains":
        zero_rule = c.contains("0")
    elif zero == "equals":
        zero_rule = c == "0"
    else:
        raise ValueError(f"zero must be 'contains' or 'equals', got {zero!r}")
    return F.when(c.isNull() | c.isin("", " ") | zero_rule, F.lit(None).cast("string")).otherwise(c)


def strip_dosage(c, patterns=DOSAGE_PATTERNS) -> Column:
    """Delete each pattern in turn; a NULL cell becomes ''."""
    out = F.coalesce(as_column(c), F.lit(""))
    for p in patterns:
        out = F.regexp_replace(out, p, "")
    return out


def split_pieces(c) -> Column:
    """All comma-separated pieces of a cell, untrimmed, empty pieces kept."""
    return F.split(as_column(c), ",", -1)


def nonempty_pieces(c) -> Column:
    """Comma-separated pieces of a cell with empty pieces dropped; NULL for NULL."""
    return F.filter(split_pieces(c), lambda t: t != "")
