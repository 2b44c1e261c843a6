"""URL filtering by rules and by the reputation of hosts.

Labelled page outcomes are counted per host, and each host's share of good pages
is shrunk towards its registered domain, the domain's towards its suffix, and the
suffix's towards the whole table. A host is allowed when the lower bound of its
posterior share is high enough. Explicit rules go before reputation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public suffixes of two labels; other suffixes are the last label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.tw", "gov.uk", "org.uk")


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and a path prefix, such as ``example.org/en/``."""

    site: str
    allow: bool


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's, as a struct; else null.

    Of rules of equal length the first in the alphabet holds.
    """
    found = F.lit(None).cast("struct<site:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (-len(r.site), r.site), reverse=True):
        name, slash, rest = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; a port and a user name are left out."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.")
    tail = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), F.least(F.size(labels), n)), ".")
    long = tail(F.lit(2)).isin(*TWO_LABEL_SUFFIXES)
    return tail(F.when(long, 3).otherwise(2)), tail(F.when(long, 2).otherwise(1))


def _strength(counts: DataFrame, parent: str) -> DataFrame:
    """How many pages a parent's share is worth for its children, by the method of moments; one row.

    ``counts`` has n, good and the parent's share. Children that scatter no more
    than chance allows get the largest weight, 1,000 pages.
    """
    share, n = F.col(parent), F.col("n")
    chance = F.sum(share * (1 - share) * n)
    extra = F.sum((F.col("good") - n * share) * (F.col("good") - n * share)) - chance
    room = F.sum(share * (1 - share) * n * (n - 1))
    spread = extra / F.nullif(room, F.lit(0.0))
    return counts.agg(F.when(spread > 0.001, F.greatest(1 / spread - 1, F.lit(1.0))).otherwise(1000.0))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages of each level, from rows (host, good).

    Returns one row for each host, domain and suffix that has a labelled page,
    and one for the whole table: level, site, n, mean, bound. ``bound`` is the
    mean less ``z`` posterior standard deviations. Rows with a null host or
    outcome take no part. Without any outcome the table is empty.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = (
        outcomes.where(F.col("host").isNotNull() & F.col("good").isNotNull())
        .groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("good").cast("double")).alias("good"))
        .withColumns({"domain": domain, "suffix": suffix})
    )
    total = hosts.groupBy().agg(F.sum("n").alias("n"), F.sum("good").alias("good")).where("n > 0")
    prior = total.select((F.col("good") + 0.5) / (F.col("n") + 1))
    found = total.select(F.lit("all").alias("level"), F.lit("").alias("site"), "n", (F.col("good") + 0.5).alias("a"), (F.col("n") - F.col("good") + 0.5).alias("b"))
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [c for c in ("suffix", "domain", "host")[: ("suffix", "domain", "host").index(level) + 1]]
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parent is None:
            counts = counts.withColumn("prior", prior.scalar())
        else:
            counts = counts.join(above, keys[:-1])
        weight = _strength(counts, "prior").scalar()
        counts = counts.withColumn("w", weight).select(
            *keys, "n", (F.col("w") * F.col("prior") + F.col("good")).alias("a"),
            (F.col("w") * (1 - F.col("prior")) + F.col("n") - F.col("good")).alias("b"),
        )
        above = counts.select(*keys, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))
        found = found.unionByName(counts.select(F.lit(level).alias("level"), F.col(level).alias("site"), "n", "a", "b"))
    mean, size = F.col("a") / (F.col("a") + F.col("b")), F.col("a") + F.col("b")
    bound = F.greatest(mean - z * F.sqrt(mean * (1 - mean) / (size + 1)), F.lit(0.0))
    return found.select("level", "site", "n", mean.alias("mean"), bound.alias("bound"))


def filter_urls(pages: DataFrame, reputation: DataFrame, rules: list[Rule], least: float = 0.5, url: str = "url") -> DataFrame:
    """``pages`` with the added columns host, path, rule, bound and verdict (``allow`` or ``block``).

    A rule decides where one fits. Otherwise the page is allowed if the bound of
    its host, or of the nearest level above that has labelled pages, is at least
    ``least``; with no labelled page at all, every such page is allowed. Columns
    of these names in the input are replaced. Null urls have an empty host and
    are judged by the whole table's bound.
    """
    added = ("host", "path", "rule", "bound", "verdict")
    pages = pages.withColumn("_url", F.col(url)).drop(*added)
    judged = pages.withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
    domain, suffix = _levels(F.col("host"))
    known = judged.select("host").distinct().withColumns({"_domain": domain, "_suffix": suffix})
    for level, key in (("host", "host"), ("domain", "_domain"), ("suffix", "_suffix")):
        bounds = reputation.where(F.col("level") == level).select(F.col("site").alias(key), F.col("bound").alias(f"_{level}_bound"))
        known = known.join(bounds, key, "left")
    whole = reputation.where(F.col("level") == "all").select("bound").scalar()
    bound = F.coalesce("_host_bound", "_domain_bound", "_suffix_bound", whole, F.lit(1.0))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        judged.join(known.select("host", bound.alias("bound")), "host", "left")
        .withColumn("_rule", rule)
        .withColumns({
            "rule": F.col("_rule.site"),
            "verdict": F.when(F.coalesce(F.col("_rule.allow"), F.col("bound") >= least), "allow").otherwise("block"),
        })
        .drop("_url", "_rule")
    )
