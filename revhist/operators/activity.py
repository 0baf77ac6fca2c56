"""Questions over the flat ``revisions`` table: per contributor and per calendar year.

All counts are built from flat aggregates (a partial aggregate in every task, then
one shuffle of partial results), so a bot with a tenth of all revisions costs one
pre-aggregated row per task rather than a hot group. Only the operators whose
answer *is* a whole year in one row (:func:`revisions_grouped_by_year`,
:func:`contributor_counts_by_year`) collect a year into one value; they are final
results, never inputs to further work.

Years are calendar years in an explicit zone (UTC unless given), independent of
the session and machine zones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revhist.functions.ranking import rank_rows, top_rows
from revhist.functions.times import day_in, year_in


def with_year(revisions: DataFrame, zone: Column | str = "UTC", name: str = "year") -> DataFrame:
    """Add the calendar year of ``ts`` in ``zone`` (a zone name or a column of names)."""
    return revisions.withColumn(name, year_in(F.col("ts"), zone))


def unique_contributors(revisions: DataFrame) -> DataFrame:
    """Distinct contributor strings over the whole dump; ``""`` is one of them."""
    return revisions.agg(F.count_distinct("contributor").alias("contributors"))


def revisions_per_year(revisions: DataFrame, zone: str = "UTC", year: int | None = None) -> DataFrame:
    """Revision count per year, or for one ``year``."""
    rows = with_year(revisions, zone)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("revisions"))


def contributors_in_year(revisions: DataFrame, year: int, zone: str = "UTC") -> DataFrame:
    """Distinct contributors with a revision in ``year``; one row, 0 when none."""
    rows = with_year(revisions, zone).where(F.col("year") == year)
    return rows.agg(
        F.lit(year).cast("int").alias("year"),
        F.count_distinct("contributor").alias("contributors"),
    )


def contributors_per_year(revisions: DataFrame, zone: Column | str = "UTC", by: list[str] | None = None) -> DataFrame:
    """Distinct contributors for every year (and every value of the ``by`` columns)."""
    keys = list(by or []) + ["year"]
    return with_year(revisions, zone).groupBy(*keys).agg(
        F.count_distinct("contributor").alias("contributors")
    )


def contributor_year_counts(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Long form of the per-year histogram: ``year, contributor, revisions``."""
    return with_year(revisions, zone).groupBy("year", "contributor").agg(
        F.count(F.lit(1)).alias("revisions")
    )


def contributor_counts_by_year(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per year, a map from contributor to revision count.

    Counting happens on the flat rows first; only the final (contributor, count)
    pairs of a year are gathered into its map. A map holds at most 2 GB: for large wikis
    use :func:`contributor_year_counts`, which gives the same as flat rows.
    """
    counts = contributor_year_counts(revisions, zone)
    return counts.groupBy("year").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("contributor", "revisions")))
        ).alias("counts")
    )


def contributor_revisions_in_year(
    revisions: DataFrame, contributor: str, year: int, zone: str = "UTC"
) -> DataFrame:
    """Revisions of one exactly named contributor in one year; no row when none."""
    rows = with_year(revisions, zone).where(
        (F.col("year") == year) & (F.col("contributor") == F.lit(contributor))
    )
    return rows.groupBy("contributor").agg(F.count(F.lit(1)).alias("revisions"))


def _sorted_revisions(order: list[str]) -> Column:
    """Collect ``(rid, contributor, ts)`` structs sorted by the fields in ``order``."""
    fields = ["rid", "contributor", "ts"]
    keyed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_" + c) for c in fields])
    return F.transform(
        F.sort_array(F.collect_list(keyed)),
        lambda s: F.struct(*[s.getField("_" + c).alias(c) for c in fields]),
    )


def revisions_grouped_by_year(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """All revisions of each year in one array, sorted by ts, then rid, then contributor."""
    return with_year(revisions, zone).groupBy("year").agg(
        _sorted_revisions(["ts", "rid", "contributor"]).alias("revisions")
    )


YearFunction = Callable[[DataFrame], DataFrame]


def aggregate_by_year(
    revisions: DataFrame, func: Column | YearFunction, zone: str = "UTC"
) -> DataFrame:
    """Apply a caller's function to all revisions of each year: ``year, result``.

    ``func`` is either an aggregate ``Column`` (``F.count("*")``, a grouped-aggregate
    pandas UDF, ...) evaluated per year, or a function from the year-keyed revisions
    (a ``year`` column added) to a DataFrame of ``year, result``, which lets a
    whole-group computation be written as ordinary distributed aggregation.
    """
    rows = with_year(revisions, zone)
    if isinstance(func, Column):
        out = rows.groupBy("year").agg(func.alias("result"))
    else:
        out = func(rows)
    return out.select("year", F.col("result").cast("bigint").alias("result"))


def most_revisions_by_one_contributor(rows: DataFrame) -> DataFrame:
    """Per year, the largest number of revisions made by a single contributor."""
    per = rows.groupBy("year", "contributor").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("year").agg(F.max("n").alias("result"))


def _contributor_counts(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy("contributor").agg(F.count(F.lit(1)).alias("revisions"))


def _contributor_order() -> list[Column]:
    return [F.col("revisions").desc(), F.col("contributor").asc()]


def rank_contributors(revisions: DataFrame) -> DataFrame:
    """All contributors by revision count, most active first; ties by name."""
    return rank_rows(_contributor_counts(revisions), _contributor_order())


def top_contributors(revisions: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows of :func:`rank_contributors`."""
    return top_rows(_contributor_counts(revisions), _contributor_order(), k)


def top_contributors_per_year(revisions: DataFrame, k: int = 3, zone: str = "UTC") -> DataFrame:
    """The ``k`` most active contributors of every year.

    ``row_number() <= k`` over a per-year window lets Spark keep only each task's
    best ``k`` rows per year before the shuffle (window group limit).
    """
    counts = contributor_year_counts(revisions, zone)
    w = Window.partitionBy("year").orderBy(*_contributor_order())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "contributor", "revisions")


def revisions_per_year_by(revisions: DataFrame, by: str, zone: str = "UTC") -> DataFrame:
    """Revision counts per value of column ``by`` and year."""
    return with_year(revisions, zone).groupBy(by, "year").agg(F.count(F.lit(1)).alias("revisions"))


def with_site_zone(revisions: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach each dump's ``time_zone`` from a site table keyed by ``dump``.

    The site table has one row per dump, so it is broadcast.
    """
    return revisions.join(F.broadcast(sites.select("dump", "time_zone")), "dump")


# Contributor strings that are IP addresses: dotted IPv4, or IPv6 in hex groups.
IP_PATTERN = r"^([0-9]{1,3}\.){3}[0-9]{1,3}$|^[0-9A-Fa-f]{0,4}(:[0-9A-Fa-f]{0,4}){2,7}$"


def contributor_kind() -> Column:
    """``anonymous`` for an IP address, ``deleted`` for ``""``, else ``account``."""
    c = F.col("contributor")
    return F.when(c == "", "deleted").when(c.rlike(IP_PATTERN), "anonymous").otherwise("account")


def anonymous_share_per_year(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per year: revisions, and how many came from IP addresses, accounts and deleted names."""
    kind = contributor_kind()
    return with_year(revisions, zone).groupBy("year").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(kind == "anonymous").alias("anonymous"),
        F.count_if(kind == "account").alias("accounts"),
        F.count_if(kind == "deleted").alias("deleted"),
        (F.count_if(kind == "anonymous") / F.count(F.lit(1))).alias("anonymous_share"),
    )


def contributor_activity_span(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per contributor: revisions, first and last revision time, and distinct active years.

    One aggregation; the distinct years come from a small per-contributor set.
    """
    return with_year(revisions, zone).groupBy("contributor").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.size(F.collect_set("year")).cast("bigint").alias("active_years"),
    )


def identity_reverts(revisions: DataFrame) -> DataFrame:
    """Revisions that restore an earlier content of their page (an identity revert).

    ``revisions`` carries ``page`` (one parsed article), ``pos`` and the content hash
    ``sha1``. A revision is a revert when an earlier revision of the same page has
    the same non-empty hash and the revision just before it has a different one.
    ``reverted_to_rid`` is the first revision with that content and ``undone`` the
    number of revisions between the two. The first occurrence of each (page, hash)
    comes from a grouped ``min``; the previous hash from a per-page window, whose
    partitions are single pages.
    """
    rows = revisions.where(F.col("sha1") != "")
    first = rows.groupBy("page", "sha1").agg(F.min(F.struct("pos", "rid")).alias("_first"))
    previous = F.lag("sha1").over(Window.partitionBy("page").orderBy("pos"))
    with_prev = revisions.withColumn("_prev", previous).where(F.col("sha1") != "")
    joined = with_prev.join(first, ["page", "sha1"])
    reverts = joined.where(
        (F.col("_first.pos") < F.col("pos") - 1) & (F.col("_prev") != F.col("sha1"))
    )
    return reverts.select(
        "aid", "title", "pos", "rid", "contributor", "ts",
        F.col("_first.rid").alias("reverted_to_rid"),
        (F.col("pos") - F.col("_first.pos") - 1).cast("int").alias("undone"),
    )


def reverts_per_year(reverts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Identity reverts per year."""
    return with_year(reverts, zone).groupBy("year").agg(F.count(F.lit(1)).alias("reverts"))


def contributor_retention(revisions: DataFrame) -> DataFrame:
    """How many of each month's newcomers still revise in later months.

    ``cohort`` is the first day of the UTC month of a contributor's earliest revision,
    ``months_later`` counts calendar months from there, and ``contributors`` is the number
    of the cohort's contributors with a revision in that month. Months without any give no
    row. A contributor's months are few, however many revisions it made, so one small set
    for each contributor is all that is gathered.
    """
    day = day_in(F.col("ts"))
    months = revisions.select("contributor", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    active = months.groupBy("contributor").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    later = active.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_later"))
    counts = later.groupBy("first", "months_later").agg(F.count(F.lit(1)).alias("contributors"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.select(cohort.alias("cohort"), "months_later", "contributors")


def with_length_change(revisions: DataFrame) -> DataFrame:
    """Add how much ``text_length`` grew since the revision listed before it on its ``page``."""
    before = F.lag("text_length", 1, 0).over(Window.partitionBy("page").orderBy("pos"))
    return revisions.withColumn("length_change", F.col("text_length") - before)


def with_earlier_revisions(revisions: DataFrame) -> DataFrame:
    """Add the number of revisions that the same contributor made at a strictly earlier ``ts``.

    Revisions are ranked within one contributor's day only, and the counts of its earlier
    days are added, so the history of a very busy account is never sorted in one task.
    ``revisions`` is read twice; store it before if it is costly.
    """
    rows = revisions.withColumn("_day", day_in(F.col("ts")))
    before = Window.partitionBy("contributor").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("contributor", "_day").agg(F.count(F.lit(1)).alias("_n"))
    days = days.select("contributor", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    same_day = F.rank().over(Window.partitionBy("contributor", "_day").orderBy("ts")) - 1
    ranked = rows.withColumn("_same_day", same_day).join(days, ["contributor", "_day"])
    return ranked.select(*[ranked[c] for c in revisions.columns], (F.col("_earlier") + F.col("_same_day")).alias("earlier_revisions"))
