"""Links between articles: targets, repairs, and ranks against a direct solution. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from revhist.operators import links


def test_link_targets(spark):
    text = "[[one]] [[Two|x]] [[ two words #History]] [[]] [[a[[b]] [[|x]] [[ßtraße]] [x] [[émile\nx]]"
    found = spark.createDataFrame([(text,)], "text string").select(links.link_targets(F.col("text")).alias("t")).first()["t"]
    assert found == ["One", "Two", "Two words", "B", "", "ßtraße", "Émile\nx"]


def test_ranks_equal_a_direct_solution(spark):
    rng = random.Random(1)
    titles = [f"T{k}" for k in range(60)]
    pages = [(t, " ".join(f"[[{rng.choice(titles[: 5 + k])}]]" for _ in range(rng.randrange(6)))) for k, t in enumerate(titles)]
    pages += [("T1", "[[T59]] [[nowhere]] [[T1]]"), ("T58", "[[T57]]"), ("T57", "[[T58]]")]
    current = spark.createDataFrame(pages, "title string, text string")
    found = links.link_rank(current).toPandas().set_index("title").loc[titles]
    matrix = np.zeros((60, 60))
    for title, text in pages:
        for target in text.replace("[[", "").split("]]"):
            if target.strip() in titles and target.strip() != title:
                matrix[titles.index(target.strip()), titles.index(title)] = 1
    assert list(found["links_in"]) == list(matrix.sum(1))
    out = matrix.sum(0)
    flow = np.where(out > 0, matrix / np.maximum(out, 1), 1 / 60)
    direct = np.linalg.solve(np.eye(60) - 0.85 * flow, np.full(60, 0.15 / 60))
    assert np.allclose(found["rank"], direct, rtol=0.001, atol=0) and abs(found["rank"].sum() - 1) < 1e-9


def test_ranks_of_few_articles(spark):
    none = spark.createDataFrame([], "title string, text string")
    assert links.link_rank(none).isEmpty() and links.link_repairs(none).isEmpty()
    alone = spark.createDataFrame([("A", ""), ("B", None)], "title string, text string")
    assert {tuple(r) for r in links.link_rank(alone).collect()} == {("A", 0, 0.5), ("B", 0, 0.5)}


def test_repairs(spark):
    pages = [("A", "[[B]] [[C]] [[A]] [[#top]]"), ("B", "[[C]]"), ("D", "[[A]] [[A|x]]"), ("B", "[[D]]")]
    found = {tuple(r) for r in links.link_repairs(spark.createDataFrame(pages, "title string, text string")).collect()}
    assert found == {("C", "missing", 2)}
    pages = [("A", "[[C]]"), ("B", "[[A]]")]
    found = {tuple(r) for r in links.link_repairs(spark.createDataFrame(pages, "title string, text string")).collect()}
    assert found == {("C", "missing", 1), ("A", "dead_end", 1), ("B", "orphan", 0)}
