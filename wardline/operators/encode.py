"""One-hot encodings of list cells against a fixed vocabulary, in long form.

Three rules decide whether a patient carries a token:

* ``exact``: the whole cleaned cell equals the token (so a cell listing two
  tokens is all zeros), the rule of the logistic and ensemble jobs;
* ``substring``: the token occurs anywhere inside the normalised cell, the
  rule of the comparison job;
* ``token``: the token is one of the cell's comma-separated pieces.

The vocabulary is fitted model state and enters the plan as a literal array.
Every patient is repeated once for each token, and only then compared with it, so
that Spark compiles the comparison. No join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.cleaning import nonempty_pieces
from wardline.schema import KEY


#: Tasks for each core when every patient becomes many rows.
TASKS_PER_CORE = 4


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt among all cores by patient, as each is about to become many.

    Adaptive execution would join them in few tasks, as it knows only their size before that.
    """
    return rows.repartition(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism, KEY)


def hit(cell: Column, token: Column, match: str) -> Column:
    """Whether a cell carries a token. For the rule ``token``, the cell is the array of its pieces."""
    if match == "exact":
        return cell.eqNullSafe(token)
    if match == "substring":
        return F.coalesce(F.instr(cell, token) > 0, F.lit(False))
    if match == "token":
        return F.coalesce(F.array_contains(cell, token), F.lit(False))
    raise ValueError(f"unknown match rule {match!r}")


def encode_long(frame: DataFrame, vocabularies: dict[str, list[str]], match: str) -> DataFrame:
    """(patient_no, list_column, token, value) for every patient and vocabulary token."""
    blocks = {column: toks for column, toks in vocabularies.items() if toks}
    if not blocks:
        raise ValueError("empty vocabulary")
    cells = [(nonempty_pieces(c) if match == "token" else F.col(c)).alias(f"_{c}") for c in blocks]
    tokens = F.array(*[F.lit(t) for toks in blocks.values() for t in toks])
    rows = spread(frame.select(KEY, *cells)).select("*", F.posexplode(tokens).alias("_at", "token"))
    name, value, end = F, F, 0
    for column, toks in blocks.items():
        end += len(toks)
        inside = F.col("_at") < end
        name = name.when(inside, F.lit(column))
        value = value.when(inside, hit(F.col(f"_{column}"), F.col("token"), match).cast("int"))
    return rows.select(KEY, name.alias("list_column"), "token", value.alias("value"))


def collect_tokens(vocab: DataFrame, column: str | None = None) -> dict[str, list[str]]:
    """{list_column: tokens in idx order} from a fitted (list_column, token, idx) table."""
    if column is not None:
        vocab = vocab.withColumn("list_column", F.lit(column))
    out: dict[str, list[tuple[int, str]]] = {}
    for r in vocab.select("list_column", "token", "idx").collect():
        out.setdefault(r["list_column"], []).append((r["idx"], r["token"]))
    return {c: [t for _, t in sorted(v)] for c, v in out.items()}
