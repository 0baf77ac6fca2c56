"""Per-article questions over the nested ``articles`` table.

Every per-article value is computed from the article's own ``revisions`` array,
never by grouping on ``aid`` or ``title``: a page present twice in a dump is two
articles, and different pages may share a title. These operators are narrow
projections or a single global aggregate, so they need no shuffle of article data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.ranking import rank_rows, top_rows
from revhist.functions.times import iso_instant, year_in


def _revisions(revisions: Column | None) -> Column:
    return F.col("revisions") if revisions is None else revisions


def revision_count(revisions: Column | None = None) -> Column:
    return F.size(_revisions(revisions))


def distinct_contributor_count(revisions: Column | None = None) -> Column:
    """Distinct contributor strings of one article; ``""`` counts, case-sensitive."""
    return F.size(F.array_distinct(_revisions(revisions).getField("contributor")))


def creation_year(revisions: Column | None = None, zone: str = "UTC") -> Column:
    """Year of the first *listed* revision, which need not be the earliest."""
    return year_in(F.get(_revisions(revisions), 0).getField("ts"), zone)


def article_revision_counts(articles: DataFrame) -> DataFrame:
    """``aid, title, revision_count`` for each article."""
    return articles.select("aid", "title", revision_count().alias("revision_count"))


def article_contributors(articles: DataFrame) -> DataFrame:
    """Contributor of each revision in document order, repeats and ``""`` kept."""
    return articles.select("aid", "title", F.col("revisions.contributor").alias("contributors"))


def article_contributor_revisions(articles: DataFrame) -> DataFrame:
    """Each revision paired with its contributor: ``pairs`` of ``(contributor, revision)``."""
    pairs = F.transform(
        "revisions", lambda r: F.struct(r.getField("contributor").alias("contributor"), r.alias("revision"))
    )
    return articles.select("aid", "title", pairs.alias("pairs"))


def article_revision_years(articles: DataFrame, zone: str = "UTC") -> DataFrame:
    """Calendar year of each revision in document order, repeats kept."""
    years = F.transform("revisions", lambda r: year_in(r.getField("ts"), zone))
    return articles.select("aid", "title", years.alias("years"))


def corpus_totals(articles: DataFrame) -> DataFrame:
    """Total revisions and total articles, in that order; zeros for an empty dump."""
    return articles.agg(
        F.coalesce(F.sum(revision_count()), F.lit(0)).cast("bigint").alias("revisions"),
        F.count(F.lit(1)).alias("articles"),
    )


def article_contributor_total(articles: DataFrame) -> DataFrame:
    """Each article's distinct contributor count, summed over articles.

    A person editing five articles counts five times: this is "unique contributors"
    taken per article; :func:`revhist.operators.activity.unique_contributors` gives
    the dump-wide count.
    """
    return articles.agg(
        F.coalesce(F.sum(distinct_contributor_count()), F.lit(0)).cast("bigint").alias("total")
    )


def creation_years(articles: DataFrame, zone: str = "UTC") -> DataFrame:
    """Distinct creation years."""
    return articles.select(creation_year(zone=zone).alias("year")).distinct()


def creation_year_counts(articles: DataFrame, zone: str = "UTC") -> DataFrame:
    """Number of articles per creation year."""
    return (
        articles.groupBy(creation_year(zone=zone).alias("year"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def active(min_revisions: int, min_contributors: int) -> Column:
    """Both bounds inclusive; the cheap size test comes first."""
    return (revision_count() >= min_revisions) & (
        distinct_contributor_count() >= min_contributors
    )


def count_active_articles(
    articles: DataFrame, min_revisions: int = 100, min_contributors: int = 10
) -> DataFrame:
    """Number of articles with enough revisions and enough distinct contributors."""
    return articles.where(active(min_revisions, min_contributors)).agg(
        F.count(F.lit(1)).alias("articles")
    )


def article_activity_summary(
    articles: DataFrame, min_revisions: int = 100, min_contributors: int = 10, zone: str = "UTC"
) -> DataFrame:
    """One row per article: revisions, distinct contributors, creation year, active."""
    revisions = revision_count().cast("bigint")
    contributors = distinct_contributor_count().cast("bigint")
    return articles.select(
        "aid",
        "title",
        revisions.alias("revisions"),
        contributors.alias("contributors"),
        creation_year(zone=zone).alias("creation_year"),
        ((revisions >= min_revisions) & (contributors >= min_contributors)).alias("active"),
    )


def _ranking_order() -> list[Column]:
    return [F.col("revisions").desc(), F.col("title").asc(), F.col("aid").asc()]


def rank_articles(articles: DataFrame) -> DataFrame:
    """All articles by revision count, most edited first; ties by title, then aid."""
    counted = articles.select("aid", "title", revision_count().cast("bigint").alias("revisions"))
    return rank_rows(counted, _ranking_order())


def top_articles(articles: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows of :func:`rank_articles`."""
    counted = articles.select("aid", "title", revision_count().cast("bigint").alias("revisions"))
    return top_rows(counted, _ranking_order(), k)


def article_preview(articles: DataFrame) -> DataFrame:
    """The first article of the dump in file order, then record order.

    ``articles`` must carry ``file`` and a record order column ``record``.
    """
    first = articles.orderBy(F.col("file").asc(), F.col("record").asc()).limit(1)
    return first.select("aid", "title", "revisions")


def duplicate_pages(articles: DataFrame, dump: Column | None = None) -> DataFrame:
    """Page ids occurring in two or more articles, with whether the copies agree.

    Aggregates a hash of ``(title, revisions)`` per id instead of the articles
    themselves, so only small rows are shuffled. ``identical`` compares two
    independent 64-bit hashes of the content, which makes a false "identical"
    practically impossible.
    """
    keyed = articles.select(
        (dump if dump is not None else F.col("dump")).alias("dump"),
        "aid",
        F.xxhash64("title", "revisions").alias("_h1"),
        F.hash("title", "revisions").alias("_h2"),
    )
    grouped = keyed.groupBy("dump", "aid").agg(
        F.count(F.lit(1)).alias("copies"),
        (
            (F.min("_h1") == F.max("_h1")) & (F.min("_h2") == F.max("_h2"))
        ).alias("identical"),
    )
    return grouped.where(F.col("copies") >= 2)


def article_reports(articles: DataFrame) -> DataFrame:
    """A plain-text block per article: ``aid,title`` then ``\\trid,contributor,ts`` lines.

    Values are written as they are, without quoting or escaping; ``ts`` is printed
    as an ISO-8601 UTC instant with a 3- or 6-digit fraction only when nonzero.
    """
    def line(r: Column) -> Column:
        return F.concat(
            F.lit("\t"),
            r.getField("rid").cast("string"),
            F.lit(","),
            r.getField("contributor"),
            F.lit(","),
            iso_instant(r.getField("ts")),
            F.lit("\n"),
        )

    report = F.concat(
        F.col("aid").cast("string"),
        F.lit(","),
        F.col("title"),
        F.lit("\n"),
        F.array_join(F.transform("revisions", line), ""),
    )
    return articles.select(report.alias("report"))


def articles_as_of(articles: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Each article as it stood when each of ``dates`` began, in UTC, if it existed then.

    ``articles`` carry each revision's ``text``. Returns ``as_of, aid, title, revisions,
    contributors`` (distinct names) and ``text_length``, that of the latest revision by
    ``ts``, then ``rid``, then place. Every date is answered from the article's own
    revisions, so nothing is shuffled and no row is made for a date without a change.
    """
    known = articles.select("aid", "title", F.transform("revisions", lambda r, pos: F.struct(
        r["ts"].alias("ts"), r["rid"].alias("rid"), pos.alias("pos"), r["contributor"].alias("contributor"), F.length(r["text"]).alias("text_length"),
    )).alias("known"))

    def state(day: date) -> Column:
        start = F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
        before = F.filter("known", lambda r: r["ts"] < start)
        return F.struct(
            F.lit(day).alias("as_of"), F.size(before).cast("bigint").alias("revisions"),
            F.size(F.array_distinct(before["contributor"])).cast("bigint").alias("contributors"),
            F.array_max(before)["text_length"].cast("bigint").alias("text_length"),
        )

    states = known.select("aid", "title", F.explode(F.array(*[state(day) for day in dates])).alias("s")).where("s.revisions > 0")
    return states.select("s.as_of", "aid", "title", "s.revisions", "s.contributors", "s.text_length")
