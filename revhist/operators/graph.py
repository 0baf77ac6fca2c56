"""Connected communities of contributors who revised the same article.

Two contributors are linked when both revised one article, so an article with ``n``
contributors stands for ``n * (n - 1) / 2`` links. Those pairs are never built: linking
each contributor of an article to the first one by name connects the same people.
:func:`revhist.functions.components.connected_components` does the rest in about a
logarithmic number of rounds, however long the chains of articles are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revhist.functions.components import connected_components


def coediting_links(articles: DataFrame) -> DataFrame:
    """``first, contributor`` for every contributor of an article; ``""`` is nobody.

    ``first`` is the article's smallest name, so someone who works alone is linked to
    themselves. Articles are never compared, so repeated pages add nothing.
    """
    names = articles.select(F.array_remove(F.array_distinct("revisions.contributor"), "").alias("names"))
    return names.select(F.array_min("names").alias("first"), F.explode("names").alias("contributor")).distinct()


def coediting_components(articles: DataFrame) -> DataFrame:
    """``contributor, component, size`` for every contributor other than ``""``.

    ``component`` is the smallest name of the community by code point.
    """
    groups = connected_components(coediting_links(articles))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "component").select(F.col("node").alias("contributor"), "component", "size")
