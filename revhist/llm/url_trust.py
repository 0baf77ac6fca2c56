"""Judge page urls by rules and, where no rule fits, by trust spread along links.

Rules name a host and the start of a path. Where none fits a url, its host decides: trust
flows from hosts whose pages the rules allow along the links they set, and distrust from
hosts whose pages they block against the links that lead to them, as two personalised
PageRanks over one table of links between hosts. A host is blocked when its distrust
exceeds its trust by at least ``threshold``, on a scale where a host with nothing but
blocked pages has 1 from itself.

All of it is DataFrame operations. Links are counted per pair of hosts before anything
else, so a host with a third of all pages is a few rows; iteration goes on until the scores
stand still, each round stored in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # the host and all its subdomains
    path: str  # what the path starts with


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark or hash, A-Z in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """From the end of the host to the next question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, else null."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target, n``: links between different hosts."""
    ends = pages.select(url_host(F.col(url)).alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), 1)).alias("target"))
    ends = ends.select("source", F.translate("target", CAPITALS, SMALL).alias("target"))
    return ends.where("source <> '' and source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` of the same columns, by two PageRanks.

    Every round adds to a host's own seed what its neighbours pass on: each its trust,
    shared among the links it sets, and its distrust, shared among the links it gets. The
    rounds end when no host's score moves by more than ``tolerance``.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("set"))
    into = links.groupBy("target").agg(F.sum("n").alias("got"))
    weighed = links.join(out, "source").join(into, "target")
    # One table of directed shares: trust follows a link, distrust goes against it.
    ways = weighed.select(F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("set")).alias("t"), F.lit(0.0).alias("d"))
    back = weighed.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("t"), (F.col("n") / F.col("got")).alias("d"))
    ways = stage(ways.unionByName(back), "host-links")
    seeds = stage(seeds.select("host", "trust", "distrust"), "host-seeds")
    scores = seeds
    while not ways.isEmpty():
        passed = ways.join(scores, "host").select(
            F.col("to").alias("host"), (damping * F.col("t") * F.col("trust")).alias("trust"), (damping * F.col("d") * F.col("distrust")).alias("distrust")
        )
        old = scores.select("host", (-F.col("trust")).alias("moved_t"), (-F.col("distrust")).alias("moved_d"))
        both = seeds.unionByName(passed).unionByName(old, allowMissingColumns=True)
        sums = both.groupBy("host").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("trust", "distrust", "moved_t", "moved_d")])
        later = stage(sums.select("host", "trust", "distrust", F.greatest(F.abs(F.col("trust") + F.col("moved_t")), F.abs(F.col("distrust") + F.col("moved_d"))).alias("moved")), "host-scores")
        scores = later.drop("moved")
        if later.where(F.col("moved") > tolerance).isEmpty():
            break
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html", threshold: float = 0.5) -> DataFrame:
    """``pages`` without ``html`` and with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest rule that fits, null if none does; ``verdict`` is allow or
    block. A url without ``://`` has an empty host and path, no rule, and is allowed. Null
    pages set no links. Columns with the names of the new ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c != html and c not in added]
    host, path = url_host(pages[url]), url_path(pages[url])
    found = pages.select(*[pages[c] for c in kept], host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("_rule"))
    share = [F.avg(F.when(F.col("_rule.verdict") == v, 1.0).otherwise(0.0)).alias(name) for v, name in (("allow", "trust"), ("block", "distrust"))]
    seeds = found.where("host <> ''").groupBy("host").agg(*share)
    scores = spread_trust(host_links(pages.select(url, html), url, html), seeds)
    blocked = scores.where(F.col("distrust") - F.col("trust") >= threshold).select(F.col("host").alias("_host"), F.lit("block").alias("_spread"))
    joined = found.join(blocked, F.col("host") == F.col("_host"), "left")
    return joined.select(*kept, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", "_spread", F.lit("allow")).alias("verdict"))
