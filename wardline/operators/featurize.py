"""The patient feature table: demographics, averaged readings and list indicators.

``fit_layout`` fits the three vocabularies once on the labelled cohort and
returns a ``FeatureLayout``: the ordered list of features (position, name and
how to compute it). The layout is model state of the size of the vocabulary,
held on the driver like any fitted encoder, and is reused unchanged to encode
the scoring cohort, so training and scoring columns always line up.

Every encoding is a projection over one row per patient: no join and no
shuffle beyond the per-patient aggregation of readings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.cleaning import nonempty_pieces, null_sentinel
from wardline.operators.encode import hit, spread
from wardline.operators.tokens import distinct_patients, vocabulary
from wardline.operators.vitals import measurement_means
from wardline.schema import KEY, LABEL, LIST_COLUMNS, MEASURES, NUMERIC_FEATURES

# Refuse to hold a vocabulary larger than this on the driver.
MAX_VOCABULARY = 5_000_000


@dataclass(frozen=True)
class Feature:
    position: int
    name: str
    column: str  # source column: a numeric feature or a list column
    token: str | None = None  # None for numeric features


@dataclass
class FeatureLayout:
    """Ordered features: numeric columns, then one indicator block per list column."""

    features: list[Feature] = field(default_factory=list)
    match: str = "exact"

    @property
    def size(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def block(self, column: str) -> list[Feature]:
        return [f for f in self.features if f.column == column and f.token is not None]

    def numeric(self) -> list[Feature]:
        return [f for f in self.features if f.token is None]

    def without(self, column: str) -> "FeatureLayout":
        """The layout with one indicator block removed and positions renumbered."""
        kept = [f for f in self.features if not (f.column == column and f.token is not None)]
        return FeatureLayout([Feature(i, f.name, f.column, f.token) for i, f in enumerate(kept)], self.match)

    def select(self, positions) -> "FeatureLayout":
        """The layout restricted to some positions (in their original order), renumbered."""
        keep = sorted(set(positions))
        return FeatureLayout(
            [Feature(i, self.features[p].name, self.features[p].column, self.features[p].token) for i, p in enumerate(keep)],
            self.match,
        )

    def expr(self, f: Feature) -> Column:
        """The value of one feature on a row of ``patient_frame``, as a double."""
        if f.token is None:
            return F.col(f.column).cast("double")
        cell = F.col(f.column)
        if self.match == "exact":
            hit = cell.eqNullSafe(F.lit(f.token))
        elif self.match == "substring":
            hit = F.coalesce(cell.contains(f.token), F.lit(False))
        elif self.match == "token":
            hit = F.coalesce(F.array_contains(F.split(cell, ",", -1), f.token), F.lit(False))
        else:
            raise ValueError(f"unknown match rule {self.match!r}")
        return hit.cast("double")

    def values(self) -> Column:
        """array<double> of every feature in position order.

        Each indicator block is one higher-order function over a literal token
        array, so the expression stays small whatever the vocabulary size.
        """
        parts: list[Column] = [F.array(*[self.expr(f) for f in self.numeric()])] if self.numeric() else []
        for column in self.block_columns():
            toks = [f.token for f in self.block(column)]
            cell = F.col(column)
            lit_toks = F.array(*[F.lit(t) for t in toks])
            if self.match == "exact":
                parts.append(F.transform(lit_toks, lambda t: cell.eqNullSafe(t).cast("double")))
            else:
                parts.append(F.array(*[self.expr(f) for f in self.block(column)]))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def block_columns(self) -> list[str]:
        seen: list[str] = []
        for f in self.features:
            if f.token is not None and f.column not in seen:
                seen.append(f.column)
        return seen

    def check_contiguous(self) -> None:
        pos = 0
        for column in [None, *self.block_columns()]:
            group = self.numeric() if column is None else self.block(column)
            for f in group:
                if f.position != pos:
                    raise ValueError("numeric features must come first and blocks must be contiguous")
                pos += 1


def layout_from_vocabulary(vocab_rows, columns=LIST_COLUMNS, numeric=NUMERIC_FEATURES, match="exact") -> FeatureLayout:
    """Build a layout from collected (list_column, token, idx) rows."""
    feats = [Feature(i, c, c) for i, c in enumerate(numeric)]
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in vocab_rows:
        by_col[r["list_column"]].append((r["idx"], r["token"]))
    for c in columns:
        for _, tok in sorted(by_col[c]):
            feats.append(Feature(len(feats), f"{c}={tok}", c, tok))
    return FeatureLayout(feats, match)


def collect_vocabulary(vocab: DataFrame, max_tokens: int = MAX_VOCABULARY):
    n = vocab.count()
    if n > max_tokens:
        raise ValueError(f"vocabulary of {n} tokens exceeds the driver-held limit of {max_tokens}")
    return vocab.select("list_column", "token", "idx").collect()


def fit_layout(patients: DataFrame, columns=LIST_COLUMNS, numeric=NUMERIC_FEATURES) -> FeatureLayout:
    """Fit the vocabularies of the list columns on the labelled cohort, once."""
    rows = collect_vocabulary(vocabulary(patients, columns))
    return layout_from_vocabulary(rows, columns, numeric)


def patient_frame(patients: DataFrame, vitals: DataFrame, columns=LIST_COLUMNS, labelled: bool = True) -> DataFrame:
    """One row per measured patient: key, gender, age, five means, NULL-cleaned list cells, label.

    Patients are deduplicated on their key and inner-joined to the per-patient
    means, so both sides are hash-partitioned on patient_no and the join
    needs no further exchange.
    """
    p = distinct_patients(patients)
    cols = [KEY, "gender", "age", *[null_sentinel(c).alias(c) for c in columns]]
    if labelled:
        cols.append(LABEL)
    return p.select(*cols).join(measurement_means(vitals), KEY, "inner")


def complete(frame: DataFrame, numeric=NUMERIC_FEATURES) -> Column:
    """True where no numeric feature is NULL (indicators never are)."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    return cond


def long_table(frame: DataFrame, layout: FeatureLayout, labelled: bool = True) -> DataFrame:
    """(patient_no, position, feature, value[, target]): one row per patient and feature.

    A patient is repeated for each feature before the values are worked out, which lets Spark compile them.
    """
    layout.check_contiguous()
    numeric, label = layout.numeric(), [LABEL] if labelled else []
    cells = {column: nonempty_pieces(column) if layout.match == "token" else F.col(column) for column in layout.block_columns()}
    rows = spread(frame.select(
        KEY, *label, F.array(*[F.col(f.column).cast("double") for f in numeric]).alias("_numeric"),
        *[cell.alias(f"_{column}") for column, cell in cells.items()],
    ))
    tokens = F.array(*[F.lit(f.token).cast("string") for f in layout.features])
    rows = rows.select("*", F.posexplode(tokens).alias("position", "_token"))
    value, end = F.when(F.col("position") < len(numeric), F.get("_numeric", F.col("position"))), len(numeric)
    for column in cells:
        end += len(layout.block(column))
        value = value.when(F.col("position") < end, hit(F.col(f"_{column}"), F.col("_token"), layout.match).cast("double"))
    names = F.array(*[F.lit(n) for n in layout.names])
    return rows.select(KEY, "position", F.get(names, F.col("position")).alias("feature"), value.alias("value"), *label)


def vectors(frame: DataFrame, layout: FeatureLayout, labelled: bool = True, only_complete: bool = True) -> DataFrame:
    """(patient_no, features array<double>[, target]) in position order."""
    df = frame.where(complete(frame, [f.column for f in layout.numeric()])) if only_complete else frame
    return df.select(KEY, layout.values().alias("features"), *([LABEL] if labelled else []))


def hot_indices(layout: FeatureLayout) -> Column:
    """Positions of the exact-match indicators equal to 1 (at most one per block)."""
    parts = []
    for column in layout.block_columns():
        block = layout.block(column)
        toks = F.array(*[F.lit(f.token) for f in block])
        p = F.array_position(toks, F.col(column))
        parts.append(F.when(p > 0, (p - 1 + F.lit(block[0].position)).cast("int")))
    if not parts:
        return F.array().cast("array<int>")
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def compact(frame: DataFrame, layout: FeatureLayout, labelled: bool = True) -> DataFrame:
    """Complete patients as numeric values plus the positions of their 1-valued indicators.

    A sparse form of the exact-match feature rows for the gradient-descent
    trainer: a patient carries at most one indicator per list column.
    """
    if layout.match != "exact":
        raise ValueError("the compact form needs exact-match indicators")
    layout.check_contiguous()
    num = [f.column for f in layout.numeric()]
    df = frame.where(complete(frame, num))
    return df.select(
        KEY,
        F.array(*[F.col(c).cast("double") for c in num]).alias("num"),
        hot_indices(layout).alias("hot"),
        *([LABEL] if labelled else []),
    )


def feature_variances(compact_df: DataFrame, layout: FeatureLayout) -> list[tuple[int, str, float | None]]:
    """Population variance of every feature over the rows of a compact frame.

    Numeric features take one aggregation; an exact-match indicator with k ones
    among n rows has variance p(1 - p) with p = k / n, from one count per
    indicator position. Returns (position, name, variance) in position order.
    """
    num = layout.numeric()
    aggs = [F.count(F.lit(1)).alias("n")] + [F.var_pop(F.col("num")[i]).alias(f"v{i}") for i in range(len(num))]
    r = compact_df.agg(*aggs).first()
    n = r["n"]
    ones = {row["p"]: row["count"] for row in compact_df.select(F.explode("hot").alias("p")).groupBy("p").count().collect()}
    out = []
    for f in layout.features:
        if f.token is None:
            out.append((f.position, f.name, r[f"v{f.position}"]))
        elif n == 0:
            out.append((f.position, f.name, None))
        else:
            p = ones.get(f.position, 0) / n
            out.append((f.position, f.name, p * (1.0 - p)))
    return out
