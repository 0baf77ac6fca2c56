"""Approximate answers in bounded memory, from mergeable sketches.

Every sketch is built by Spark's own aggregate functions: each task builds a
partial sketch of its rows, only the partial sketches are shuffled, and they merge
into the final one. Memory per group is fixed by the sketch size, whatever the
number of revisions.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), whose estimate is a
  function of the register set only, so repeating or reordering rows never
  changes it;
* overlap of two dumps: Theta sketches, intersected after the fact;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revhist.functions.times import year_in

# Relative standard error of the HyperLogLog++ estimates (about 16k registers).
DISTINCT_RSD = 0.01
# Nominal entries of the Theta sketches, as a power of two (exact below 65,536).
THETA_LG_ENTRIES = 16
# Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_contributors(revisions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contributor strings of a dump."""
    return revisions.agg(F.approx_count_distinct("contributor", rsd).cast("double").alias("estimate"))


def approx_contributors_per_year(revisions: DataFrame, zone: str = "UTC", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contributors of every year."""
    return revisions.groupBy(year_in(F.col("ts"), zone).alias("year")).agg(
        F.approx_count_distinct("contributor", rsd).cast("double").alias("estimate")
    )


def heavy_contributors(revisions: DataFrame, share: float = 0.01) -> DataFrame:
    """Contributors with at least ``share`` of all revisions, with their counts.

    Counting is one aggregation with partial aggregates in every task, so a hot
    contributor costs one row per task; the total comes from the same aggregated
    rows through a scalar subquery, which reuses the aggregation's shuffle. The
    counts are exact, well inside any error bound asked of an estimate.
    """
    counts = revisions.groupBy("contributor").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "contributor", F.col("n").cast("double").alias("estimate")
    )


def approx_shared_contributors(left: DataFrame, right: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated number of contributors present in both dumps, from one Theta sketch per dump."""
    sides = left.select("contributor", F.lit(0).alias("_side")).unionByName(
        right.select("contributor", F.lit(1).alias("_side"))
    )
    name = F.concat(F.lit("="), F.col("contributor"))  # sketches leave out empty strings
    sketches = sides.agg(
        F.theta_sketch_agg(F.when(F.col("_side") == 0, name), lg_entries).alias("l"),
        F.theta_sketch_agg(F.when(F.col("_side") == 1, name), lg_entries).alias("r"),
    )
    return sketches.select(
        F.theta_sketch_estimate(F.theta_intersection("l", "r")).cast("double").alias("estimate")
    )


def approx_revision_count_quantiles(
    articles: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of revisions per article, for every ``dump``."""
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    summary = articles.groupBy("dump").agg(
        F.percentile_approx(F.size("revisions"), q_array, accuracy).alias("_values")
    )
    pairs = summary.select("dump", F.arrays_zip(q_array.alias("q"), F.col("_values").alias("value")).alias("_p"))
    exploded = pairs.select("dump", F.explode("_p").alias("_e"))
    return exploded.select("dump", F.col("_e.q").alias("q"), F.col("_e.value").cast("bigint").alias("value"))
