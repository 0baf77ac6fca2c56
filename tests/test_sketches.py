"""Sketch estimates against exact answers on made-up revisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revhist.operators import sketches


@pytest.fixture()
def revs(spark):
    # Made-up revisions: 20,000 rows over ~3,000 names, one name holding a fifth of them.
    base = spark.range(20000).select(
        F.when(F.col("id") % 5 == 0, F.lit("Hot Bot"))
        .otherwise(F.concat(F.lit("user"), (F.hash("id") % 3000).cast("string"))).alias("contributor"),
        F.timestamp_seconds(F.lit(1_300_000_000) + F.col("id") * 3600).alias("ts"),
    )
    return base


def test_distinct_estimates_are_close_and_order_free(revs):
    exact = revs.select("contributor").distinct().count()
    est = sketches.approx_unique_contributors(revs).first().estimate
    assert abs(est - exact) <= 0.05 * exact
    shuffled = revs.unionByName(revs).orderBy(F.rand(3))
    assert sketches.approx_unique_contributors(shuffled).first().estimate == est


def test_distinct_per_year(revs):
    exact = {r.y: r.n for r in revs.groupBy(F.year("ts").alias("y")).agg(F.count_distinct("contributor").alias("n")).collect()}
    for r in sketches.approx_contributors_per_year(revs).collect():
        assert abs(r.estimate - exact[r.year]) <= 0.05 * exact[r.year]


def test_heavy_contributors(revs):
    rows = {r.contributor: r.estimate for r in sketches.heavy_contributors(revs, 0.01).collect()}
    assert rows == {"Hot Bot": 4000.0}


def test_shared_estimate(spark, revs):
    other = revs.where(F.col("contributor") < "user2").unionByName(
        spark.range(500).select(F.concat(F.lit("x"), F.col("id").cast("string")).alias("contributor"),
                                F.current_timestamp().alias("ts")))
    exact = revs.select("contributor").intersect(other.select("contributor")).count()
    est = sketches.approx_shared_contributors(revs, other).first().estimate
    assert abs(est - exact) <= max(0.05 * exact, 0.01 * 3000)


def test_quantiles_meet_the_rank_bound(spark):
    arts = spark.range(1000).select(
        F.lit("d").alias("dump"),
        F.array_repeat(F.struct(F.lit(1).alias("x")), ((F.col("id") * 7919) % 300 + 1).cast("int")).alias("revisions"),
    )
    sizes = [r.n for r in arts.select(F.size("revisions").alias("n")).collect()]
    for r in sketches.approx_revision_count_quantiles(arts).collect():
        below = sum(1 for s in sizes if s < r.value)
        above = sum(1 for s in sizes if s > r.value)
        assert below <= (r.q + 0.01) * len(sizes) and above <= (1 - r.q + 0.01) * len(sizes)
