"""Comparing the contributors of two dumps.

Every operator here is one aggregation over the rows of both dumps, each row
tagged with its side: there is no join, so a hot contributor (a bot, ``""``) never
lands in a skewed join partition, and partial aggregation in every task keeps one
row per contributor and task before the single shuffle. Callers who want each
contributor's revision lists use :func:`cogroup_by_contributor` and filter the
pairs with :func:`filter_cogrouped`; the counting questions never build lists.

Contributors compare as exact strings: case, spaces, entities and Unicode forms
are not normalised, and ``""`` is a contributor like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.times import year_in


def _sorted_side(side: int, name: str) -> Column:
    """Revisions of one side, sorted by ``ts`` then ``rid``; ``[]`` when it has none."""
    keyed = F.when(F.col("_side") == side, F.struct("ts", "rid", "contributor"))
    return F.transform(
        F.sort_array(F.collect_list(keyed)),
        lambda s: F.struct(s.getField("rid").alias("rid"), s.getField("contributor").alias("contributor"),
                           s.getField("ts").alias("ts")),
    ).alias(name)


def cogroup_by_contributor(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each contributor of either dump with its revisions on both sides.

    One aggregation over both sides tagged with their side: a side without
    revisions is an empty array, never null, and no join is needed.
    A contributor's whole history is one value of at most 2 GB: for bots of large wikis use
    :func:`revhist.plans.loading.contributor_history_store`.
    """
    cols = ["rid", "contributor", "ts"]
    tagged = left.select(*cols, F.lit(0).alias("_side")).unionByName(right.select(*cols, F.lit(1).alias("_side")))
    return tagged.groupBy("contributor").agg(
        _sorted_side(0, "left_revisions"), _sorted_side(1, "right_revisions")
    )


def filter_cogrouped(left: DataFrame, right: DataFrame, predicate: Column) -> DataFrame:
    """The rows of :func:`cogroup_by_contributor` for which ``predicate`` holds on each side.

    ``predicate`` is a boolean aggregate over one side's revisions of a contributor, such as
    ``F.count("*") >= 10`` or :func:`any_in_year`. It is decided on partial aggregates, so
    revisions of contributors who fail are never gathered.
    A contributor's whole history is one value of at most 2 GB: for bots of large wikis use
    :func:`revhist.plans.loading.contributor_history_store`.
    """
    def passing(side: DataFrame) -> DataFrame:
        return side.groupBy("contributor").agg(predicate.alias("_holds")).where("_holds").select("contributor")

    kept = shared_contributors(passing(left), passing(right))
    return cogroup_by_contributor(left.join(kept, "contributor", "left_semi"), right.join(kept, "contributor", "left_semi"))


def at_least(n: int) -> Column:
    return F.count(F.lit(1)) >= n


def any_in_year(year: int, zone: str = "UTC") -> Column:
    return F.max(year_in(F.col("ts"), zone) == year)


def side_flags(left: DataFrame, right: DataFrame, keys: list[str], mark: Column | None = None) -> DataFrame:
    """Per key: whether it occurs in ``left`` and whether in ``right`` (rows where ``mark`` holds).

    Both sides are tagged and unioned, then aggregated once: every task keeps one
    row per key it saw, so only those rows are shuffled and no join is needed.
    """
    keep = F.lit(True) if mark is None else mark
    tagged = left.select(*keys, keep.alias("_l"), F.lit(False).alias("_r")).unionByName(
        right.select(*keys, F.lit(False).alias("_l"), keep.alias("_r"))
    )
    return tagged.groupBy(*keys).agg(F.max("_l").alias("in_left"), F.max("_r").alias("in_right"))


def shared_contributors(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct contributors with at least one revision in each dump."""
    flags = side_flags(left, right, ["contributor"])
    return flags.where(F.col("in_left") & F.col("in_right")).select("contributor")


def shared_contributors_in_year(
    left: DataFrame, right: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Contributors with a revision in ``year`` in each dump separately."""
    def in_year(df: DataFrame) -> DataFrame:
        return df.where(year_in(F.col("ts"), zone) == year)

    return shared_contributors(in_year(left), in_year(right))


def shared_contributors_by_year(left: DataFrame, right: DataFrame, zone: str = "UTC") -> DataFrame:
    """For every year with a revision in either dump, contributors active that year in both."""
    def years(df: DataFrame) -> DataFrame:
        return df.select(year_in(F.col("ts"), zone).alias("year"), "contributor")

    flags = side_flags(years(left), years(right), ["year", "contributor"])
    return flags.groupBy("year").agg(
        F.count_if(F.col("in_left") & F.col("in_right")).alias("shared")
    )


def contributor_side_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Revision counts of every contributor in each dump, 0 when absent (one aggregation)."""
    tagged = left.select("contributor", F.lit(0).alias("_side")).unionByName(
        right.select("contributor", F.lit(1).alias("_side"))
    )
    return tagged.groupBy("contributor").agg(
        F.count_if(F.col("_side") == 0).alias("left_revisions"),
        F.count_if(F.col("_side") == 1).alias("right_revisions"),
    )
