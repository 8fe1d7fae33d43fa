"""Judges URLs by host and path rules, found by joining on short hash prefixes.

Each URL is expanded into expressions: its host and every parent domain, each with the path
prefixes whose lengths occur among the rules. An expression meets a rule when the first four
bytes of their SHA-256 digests agree; the full digests then confirm the match. Of the rules
that fit a URL the longest decides, then ``allow`` before ``block``.

The rules are broadcast while they are few; beyond ``BROADCAST_RULES`` rows Spark joins by
shuffle. URLs are judged once each, so a URL that fills a third of the table is one row.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path, fits no rule
and gets the default verdict. Repeated rows are judged alike; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_RULES = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, with its leading slash, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix joined with every path prefix of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array_distinct(F.array(*(F.substring(path, 1, n) for n in path_lengths))), lambda p: p.isNotNull())
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (host and path of the deciding rule in one, or NULL) and verdict.

    ``rules`` has host, path (such as ``/en/``; an empty one fits every path) and verdict. Path lengths are read to
    the driver: at most one number for each length a path can have.
    """
    listed = rules.select(F.concat(F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))).alias("rule"), "verdict",
                          F.length(F.coalesce("path", F.lit(""))).alias("n")).filter("rule is not null").distinct()
    lengths = sorted(r.n for r in listed.select("n").distinct().collect()) or [0]
    digest = F.sha2("rule", 256)
    listed = listed.select(F.substring(digest, 1, 8).alias("short"), digest.alias("digest"), "rule", "verdict")
    if listed.count() <= BROADCAST_RULES:
        listed = F.broadcast(listed)

    seen = pages.select(F.col(url).alias("_url")).distinct()
    asked = (seen.select("_url", F.explode(expressions(host_of(F.col("_url")), path_of(F.col("_url")), lengths)).alias("expression"))
             .withColumn("full", F.sha2("expression", 256)).withColumn("short", F.substring("full", 1, 8)))
    best = F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), "verdict", "rule"))
    judged = (asked.join(listed, "short").filter("full = digest").groupBy("_url").agg(best.alias("_best")))
    added = {"host": host_of(F.col(url)), "path": path_of(F.col(url)), "rule": F.col("_best.rule"),
             "verdict": F.coalesce("_best.verdict", F.lit(default))}
    kept = [F.col(c) for c in pages.columns if c not in added]
    return (pages.join(judged, pages[url] == judged["_url"], "left")
            .select(*kept, *(c.alias(name) for name, c in added.items())))
