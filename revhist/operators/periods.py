"""Periods in which contributors were active, and where those of two dumps overlap.

A gap of more than :data:`GAP_DAYS` days ends a period. Edits of one day are never that far
apart, so periods are put together from one row for each contributor and day. However much
a bot edits, it has no more rows than the wiki has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.functions.times import day_in

GAP_DAYS = 30


def activity_periods(days: DataFrame) -> DataFrame:
    """``side, contributor, start, end`` from ``side, contributor, day, first_ts, last_ts``."""
    order = Window.partitionBy("side", "contributor").orderBy("day")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    new = F.coalesce(gap > GAP_DAYS * 86_400_000_000, F.lit(True))
    numbered = days.withColumn("new", new.cast("int")).withColumn("period", F.sum("new").over(order))
    return numbered.groupBy("side", "contributor", "period").agg(F.min("first_ts").alias("start"), F.max("last_ts").alias("end")).drop("period")


def parallel_periods(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where a contributor's periods in two dumps overlap, and its revisions in each meanwhile.

    Returns ``contributor, overlap_start, overlap_end, left_revisions, right_revisions``;
    both ends count. Names compare exactly, and ``""`` is one like any other.
    """
    sides = [df.select("contributor", "ts", day_in(F.col("ts")).alias("day"), F.lit(name).alias("side")) for name, df in (("left", left), ("right", right))]
    revisions = stage(sides[0].unionByName(sides[1]), "sided-revisions")
    days = revisions.groupBy("side", "contributor", "day").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    periods = stage(activity_periods(days), "activity-periods")
    one = periods.where("side = 'left'").select("contributor", F.col("start").alias("a"), F.col("end").alias("b"))
    other = periods.where("side = 'right'").select("contributor", F.col("start").alias("c"), F.col("end").alias("d"))
    overlaps = one.join(other, "contributor").where("a <= d and c <= b")
    overlaps = stage(overlaps.select("contributor", F.greatest("a", "c").alias("overlap_start"), F.least("b", "d").alias("overlap_end")), "overlaps")
    # Overlaps meet revisions day by day, so a contributor's many edits are spread over its days.
    all_days = F.explode(F.sequence(day_in(F.col("overlap_start")), day_in(F.col("overlap_end")))).alias("day")
    within = revisions.join(overlaps.select("*", all_days), ["contributor", "day"]).where("ts between overlap_start and overlap_end")
    return within.groupBy("contributor", "overlap_start", "overlap_end").agg(
        F.count_if(F.col("side") == "left").alias("left_revisions"), F.count_if(F.col("side") == "right").alias("right_revisions")
    )
