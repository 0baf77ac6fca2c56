"""Stored sets of contributors per dump and year, which answer for any range of years.

Contributors are numbered once, and each year's set is kept as bitmaps over blocks of
those numbers. Sets of several years merge bit by bit, so distinct contributors of any
range are counted exactly without a look at the revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.functions.ranking import rank_rows
from revhist.functions.times import year_in


def store_contributor_sets(revisions: DataFrame, table: str, zone: str = "UTC") -> None:
    """Store ``dump, year, block, members`` from revisions with a ``dump`` column, as the new table ``table``."""
    rows = revisions.select("dump", "contributor", year_in(F.col("ts"), zone).alias("year")).distinct()
    rows = stage(rows, "contributor-years")
    numbers = rank_rows(rows.select("contributor").distinct(), [F.col("contributor")], "number")
    numbered = rows.join(numbers, "contributor")
    block = F.bitmap_bucket_number("number").alias("block")
    sets = numbered.groupBy("dump", "year", block).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
    sets.write.parquet(table)


def contributors_in_ranges(spark: SparkSession, table: str) -> DataFrame:
    """``dump, first_year, last_year, contributors`` for every range within a dump's years."""
    sets = spark.read.parquet(table)
    span = sets.groupBy("dump").agg(F.min("year").alias("low"), F.max("year").alias("high"))
    ranges = span.select("dump", "high", F.explode(F.sequence("low", "high")).alias("first_year"))
    ranges = ranges.select("dump", "first_year", F.explode(F.sequence("first_year", "high")).alias("last_year"))
    # Ranges are as few as pairs of years.
    merged = sets.join(F.broadcast(ranges), "dump").where("year between first_year and last_year")
    merged = merged.groupBy("dump", "first_year", "last_year", "block").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
    counts = merged.groupBy("dump", "first_year", "last_year").agg(F.sum("n").alias("contributors"))
    return ranges.join(counts, ["dump", "first_year", "last_year"], "left").fillna(0, ["contributors"])
