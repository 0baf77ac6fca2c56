"""Links between the current texts of articles, and how important they make each article.

A node is a title; articles that share one pool their links. A link reads
``[[Title]]``, ``[[Title|label]]`` or ``[[Title#Section]]``; its title is trimmed and
starts with a capital, as wikis resolve it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.functions.ranking import rank_rows

_LINK = r"\[\[([^\[\]]+)\]\]"

#: Share of rank that follows links; the rest goes to all articles alike.
DAMPING = 0.85

#: Rounds after which their results are mixed into a better start for the next ones.
ROUNDS_KEPT = 10


def link_targets(text: Column) -> Column:
    """Titles that ``text`` links to, in order, repeats and empty ones included."""

    def target(link: Column) -> Column:
        title = F.trim(F.regexp_extract(link, r"\A[^|#]*", 0))
        capital = F.upper(F.substring(title, 1, 1))
        return F.when(F.length(capital) == 1, F.concat(capital, title.substr(F.lit(2), F.length(title)))).otherwise(title)

    return F.transform(F.regexp_extract_all(text, F.lit(_LINK), 1), target)


def article_links(current: DataFrame) -> DataFrame:
    """Distinct links ``title, target`` to other titles, from articles with their current ``text``.

    Targets need not exist.
    """
    links = current.select("title", F.explode(F.array_distinct(link_targets(F.col("text")))).alias("target"))
    return links.where("title <> target").distinct()


def link_repairs(current: DataFrame) -> DataFrame:
    """Titles whose links need repair: ``title, problem, linked_from``.

    ``missing``: articles link to it, but it has none. ``orphan``: no other article links to
    it. ``dead_end``: it links to no other article. ``linked_from`` counts the articles that
    link to it. One aggregation by title answers all three.
    """
    links = stage(article_links(current), "links")
    titles = current.select("title").distinct()
    existing = titles.withColumnRenamed("title", "target").withColumn("exists", F.lit(1))
    known = links.join(existing, "target", "left")
    facts = (
        titles.select("title", F.lit(1).alias("node"), F.lit(0).alias("links_in"), F.lit(0).alias("links_out"))
        .unionByName(known.select(F.col("target").alias("title"), F.lit(0).alias("node"), F.lit(1).alias("links_in"), F.lit(0).alias("links_out")))
        .unionByName(known.where("exists = 1").select("title", F.lit(0).alias("node"), F.lit(0).alias("links_in"), F.lit(1).alias("links_out")))
    )
    totals = facts.groupBy("title").agg(F.max("node").alias("node"), F.sum("links_in").alias("linked_from"), F.sum("links_out").alias("links_out"))
    problems = F.array_compact(F.array(
        F.when((F.col("node") == 0) & (F.col("title") != ""), "missing"),
        F.when((F.col("node") == 1) & (F.col("linked_from") == 0), "orphan"),
        F.when((F.col("node") == 1) & (F.col("links_out") == 0), "dead_end"),
    ))
    return totals.select("title", F.explode(problems).alias("problem"), "linked_from")


def link_rank(current: DataFrame, error: float = 0.001) -> DataFrame:
    """``title, links_in, rank``: rank flows along links, more from articles that have more.

    Ranks sum to 1. Articles without links give theirs to all alike. Changes
    shrink by :data:`DAMPING` a round at least in the long run, so rounds end once the greatest
    change, a share of its rank, adds up to less than ``error`` over all rounds to come.
    Every few rounds their results are mixed so that their changes cancel out, which takes less
    than half the rounds where links lead back and forth. Titles are numbered first, so a
    round only moves numbers.
    """
    links = stage(article_links(current), "links")
    nodes = stage(rank_rows(current.select("title").distinct(), [F.col("title")], "node"), "link-nodes")
    count = nodes.count()
    ends = links.join(nodes, "title").select(F.col("node").alias("source"), F.col("target").alias("title"))
    edges = stage(ends.join(nodes, "title").select("source", "node"), "link-edges")
    out = edges.groupBy(F.col("source").alias("node")).agg(F.count(F.lit(1)).alias("links_out"))
    links_in = edges.groupBy("node").agg(F.count(F.lit(1)).alias("links_in"))
    nodes = nodes.join(out, "node", "left").join(links_in, "node", "left").fillna(0)
    nodes = stage(nodes, "link-nodes")
    ranks = nodes.select("node", "links_out", F.array(F.lit(1 / max(count, 1))).alias("ranks"))
    rank, before = F.element_at("ranks", -1), F.element_at("ranks", -2)
    without_links = F.coalesce(F.sum(F.when(F.col("links_out") == 0, rank)), F.lit(0.0))
    idle, moving = [ranks.agg(without_links).first()[0]], float(count > 0)
    while moving * DAMPING / (1 - DAMPING) > error:
        if len(idle) > ROUNDS_KEPT:
            weights = _best_weights(ranks)
            idle = [sum(w * x for w, x in zip(weights, idle[1:]))]
            mixed = reduce(Column.__add__, (w * F.col("ranks")[k + 1] for k, w in enumerate(weights)))
            ranks = ranks.select("node", "links_out", F.array(mixed).alias("ranks"))
        given = ranks.where("links_out > 0").select(F.col("node").alias("source"), (rank / F.col("links_out")).alias("given"))
        taken = edges.join(given, "source").groupBy("node").agg(F.sum("given").alias("taken"))
        new = F.lit((1 - DAMPING + DAMPING * idle[-1]) / count) + DAMPING * F.coalesce("taken", F.lit(0.0))
        ranks = ranks.join(taken, "node", "left").select("node", "links_out", F.array_append("ranks", new).alias("ranks"))
        ranks = stage(ranks, "link-ranks")
        without, moving = ranks.agg(without_links, F.max(F.abs(rank - before) / rank)).first()
        idle.append(without)
    return nodes.join(ranks.select("node", rank.alias("rank")), "node").select("title", "links_in", "rank")


def _best_weights(ranks: DataFrame) -> list[float]:
    """Weights, 1 in sum, with which the changes of the rounds kept cancel out best."""
    changes = [(F.col("ranks")[k + 1] - F.col("ranks")[k]) / F.element_at("ranks", -1) for k in range(ROUNDS_KEPT)]
    products = ranks.agg(*[F.sum(a * b) for a in changes for b in changes]).first()
    matrix = np.array(products, dtype=float).reshape(ROUNDS_KEPT, ROUNDS_KEPT)
    found = np.linalg.lstsq(matrix, np.ones(ROUNDS_KEPT), rcond=1e-13)[0]
    return [float(w) for w in found / found.sum()]
