"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Addresses, card and phone numbers in their usual form are found by pattern. Spans in
looser forms are only candidates. Labelers vote on each span: its shape, a list of
known values and the words around it. Expectation-maximisation estimates from all
votes how reliable each labeler is, and a classifier fitted on the outcome decides
which candidates are personal data.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import cut_lineage, ship_package

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("shape", "gazetteer", "context")
SPAN = "struct<kind:int,start:int,end:int,base:boolean,pattern:int>"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms: written-out and bracketed addresses, other separators, numbers without a country code.
LOOSE = (
    re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[({](?:at|AT|@)[\])}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({](?:dot|DOT|\.)[\])}]) ?[A-Za-z0-9-]{1,63}){1,8}"),
    re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9.])"),
    re.compile(r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])"),
    re.compile(r"(?<![0-9+.()-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
)
#: Top-level domains, first parts of private networks, first digits of card issuers and toll-free prefixes.
GAZETTEER = (
    ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"),
    ("10", "127", "172", "192"), ("34", "37", "4", "51", "52", "53", "54", "55", "6011"), ("800", "888", "877", "866", "555"),
)
#: Words before a span that speak for its kind, and words that speak against personal data.
CONTEXT = (
    ("mail", "email", "e-mail", "contact", "write", "correo", "courriel"), ("ip", "host", "server", "address", "adresse"),
    ("card", "visa", "mastercard", "credit", "karte", "tarjeta", "carte"), ("phone", "tel", "call", "fax", "mobile", "telefon", "teléfono", "téléphone"),
)
AGAINST = ("isbn", "issn", "version", "order", "invoice", "ticket", "serial", "doi", "page")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every exact match, leftmost and non-overlapping within a kind, in linear time."""
    found = []
    last = at = 0
    while (at := text.find("@", at)) >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > last and not _LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                found.append((0, start, domain.end()))
                last = domain.end()
        at += 1
        if at <= last:
            at = last
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m[0] if "0" <= c <= "9")
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _vote(text: str, kind: int, start: int, end: int, base: bool) -> int:
    """The labelers' votes (0 against, 1 none, 2 for) as one number in base 3."""
    span, before = text[start:end].lower(), text[max(0, start - 40) : start].lower()
    digits = re.sub(r"[^0-9]", "", span)
    shape = 2 if base or kind == 2 and luhn(digits) else 0 if kind == 2 else 1
    key = re.split(r"[^a-z]+", span.strip("])} "))[-1] if kind == 0 else digits if kind == 2 else re.split(r"[^0-9]+", span.strip("(+"))[0]
    known = key.startswith(GAZETTEER[kind]) if kind == 2 else key in GAZETTEER[kind]
    words = set(re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)?", before))
    context = 0 if words & set(AGAINST) else 2 if words & set(CONTEXT[kind]) else 1
    return (kind * 27) + shape * 9 + (2 if known else 1) * 3 + context


def find_spans(text: str) -> list[dict]:
    """Base spans and looser candidates that touch none of them, with their votes."""
    base = base_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    starts, ends = np.array([t[0] for t in taken], np.int64), np.maximum.accumulate(np.array([t[1] for t in taken], np.int64))
    found = [(*span, True) for span in base]
    for kind, pattern in enumerate(LOOSE):
        for m in pattern.finditer(text):
            i = int(np.searchsorted(starts, m.end()))
            if not i or ends[i - 1] <= m.start():
                found.append((kind, *m.span(), False))
    found.sort(key=lambda s: (s[1], s[0]))
    return [{"kind": k, "start": a, "end": b, "base": own, "pattern": _vote(text, k, a, b, own)} for k, a, b, own in found]


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chance of personal data for each vote pattern, and what each labeler votes on either class.

    Expectation-maximisation over two classes with labelers independent within a
    class. ``votes`` has a row per pattern with entries 0, 1 and 2. The start
    trusts every labeler a little, so that the second class is personal data.
    """
    table = np.repeat(np.array([[[0.4, 0.4, 0.2], [0.1, 0.3, 0.6]]]), votes.shape[1], 0)
    share = 0.5
    every = np.arange(votes.shape[1])
    for _ in range(passes):
        chance = [np.log(table[every, c, votes]).sum(1) + np.log((1 - share, share)[c]) for c in (0, 1)]
        posterior = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        share = float(np.clip((counts @ posterior + 1) / (counts.sum() + 2), 1e-6, 1 - 1e-6))
        for c, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            seen = np.stack([np.stack([weight @ (votes[:, j] == v) for v in range(3)]) for j in every])
            prior = np.array([0.4, 0.4, 0.2] if c == 0 else [0.1, 0.3, 0.6]) * 10
            table[:, c] = (seen + prior) / (seen.sum(1, keepdims=True) + 10)
    return posterior, table


def fit_span_classifier(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of all vote patterns, the numbers of those that the span classifier takes for personal data.

    A logistic model on the kind and the votes is fitted to the chances that the
    labelers' reliabilities give, weighted by how often a pattern was seen. A span
    must also have more votes for it than against it.
    """
    numbers = np.arange(27 * len(KINDS))
    design = np.concatenate([np.eye(len(KINDS))[numbers // 27], *(np.eye(3)[numbers // 3**j % 3] for j in (2, 1, 0))], 1)
    if not len(patterns):
        return numbers[:0]
    votes = np.stack([patterns // 9 % 3, patterns // 3 % 3, patterns % 3], 1)
    target, _ = estimate_reliability(votes, counts)
    a, w = design[patterns], np.zeros(design.shape[1])
    weight = counts / counts.sum() * len(counts)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a.T * (weight * p * (1 - p))) @ a + 0.05 * np.eye(len(w)), a.T @ (weight * (target - p)) - 0.05 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    cast = np.stack([numbers // 9 % 3, numbers // 3 % 3, numbers % 3])
    return numbers[(design @ w > 0) & ((cast == 2).sum(0) > (cast == 0).sum(0))]


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: doc_id and spans (kind, start, end, base), sorted by start and then kind.

    ``base`` marks exact matches, which always stay. Offsets count code points,
    ends are exclusive. Whole texts are searched; a null text is empty. The votes
    reach the driver as counts of at most 108 patterns.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"array<{SPAN}>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(t) for t in texts.fillna("")])

    found = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), search(docs[text].cast("string")).alias("spans")))
    seen = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    kept = fit_span_classifier(np.array([r[0] for r in seen], int), np.array([r[1] for r in seen], float))
    accepted = F.array(*map(F.lit, kept.tolist())).cast("array<int>")
    stays = F.filter("spans", lambda s: s["base"] | F.array_contains(accepted, s["pattern"]))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return found.select("doc_id", F.transform(
        stays, lambda s: F.struct(name(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))
    ).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
