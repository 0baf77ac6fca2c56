"""Three fixed question sets over dumps, each returned as one result table.

Each report is a union of small answers, one row per scalar answer and one row per
ranked item, so a whole question set comes back as one DataFrame the caller can
store or print.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.functions.times import year_in
from revhist.operators import activity, articles
from revhist.sources.dumps import flatten_articles


def _scalar(df: DataFrame, question: str, value: str) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("item"),
        F.col(value).cast("bigint").alias("value"),
    )


def dump_questions_report(arts: DataFrame, min_revisions: int = 100, min_contributors: int = 10, k: int = 3) -> DataFrame:
    """Totals, contributor counts, creation years, active articles, top articles and contributors.

    ``arts`` is the articles table; it is read several times, so callers usually
    pass a stored table (or a persisted DataFrame).
    """
    revs = flatten_articles(arts)
    totals = articles.corpus_totals(arts)
    years = articles.creation_years(arts)
    # A handful of rows (one per creation year), so one ordered window is cheap.
    year_rows = years.select(
        F.lit("q3").alias("question"),
        F.row_number().over(Window.orderBy("year")).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("item"),
        F.col("year").cast("bigint").alias("value"),
    )
    top_arts = articles.top_articles(arts, k).select(
        F.lit("q5").alias("question"), F.col("rank").cast("int"), F.col("title").alias("item"),
        F.col("revisions").cast("bigint").alias("value"),
    )
    top_cons = activity.top_contributors(revs, k).select(
        F.lit("q6").alias("question"), F.col("rank").cast("int"), F.col("contributor").alias("item"),
        F.col("revisions").cast("bigint").alias("value"),
    )
    parts = [
        _scalar(totals, "q1_revisions", "revisions"),
        _scalar(totals, "q1_articles", "articles"),
        _scalar(articles.article_contributor_total(arts), "q2", "total"),
        _scalar(activity.unique_contributors(revs), "q2_unique", "contributors"),
        year_rows,
        _scalar(articles.count_active_articles(arts, min_revisions, min_contributors), "q4", "articles"),
        top_arts,
        top_cons,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yearly_statistics_job(
    revs: DataFrame, contributors_year: int = 2014, named: str = "Mirelda", named_year: int = 2013, zone: str = "UTC"
) -> DataFrame:
    """Revisions per year, contributors in one year, one named contributor's revisions in a year.

    All three come from one stored count per year and contributor, so the dump is parsed once.
    """
    counts = stage(activity.contributor_year_counts(revs, zone), "contributor-years")

    def answer(question: str, rows: DataFrame, value: Column, contributor: Column | None = None) -> DataFrame:
        name = F.lit(None).cast("string") if contributor is None else contributor
        return rows.select(F.lit(question).alias("question"), F.col("year").cast("int").alias("year"), name.alias("contributor"), value.cast("bigint").alias("value"))

    per_year = counts.groupBy("year").agg(F.sum("revisions").alias("n"))
    present = counts.where(F.col("year") == contributors_year).agg(F.lit(contributors_year).alias("year"), F.count(F.lit(1)).alias("n"))
    own = counts.where((F.col("year") == named_year) & (F.col("contributor") == named))
    return (
        answer("q7", per_year, F.col("n"))
        .unionByName(answer("q8", present, F.col("n")))
        .unionByName(answer("q9", own, F.col("revisions"), F.col("contributor")))
    )


def compare_dumps_job(first: DataFrame, second: DataFrame, year: int = 2013, zone: str = "UTC") -> DataFrame:
    """Contributors present in both dumps, and those active in both during ``year``.

    Both answers come from one aggregation: every revision of either dump becomes
    a small (contributor, side, in-year) row, partial aggregation keeps one row per
    contributor and task, and the final per-contributor flags are counted.
    """
    in_year = year_in(F.col("ts"), zone) == year

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.select("contributor", F.lit(n).alias("side"), in_year.alias("in_year"))

    rows = side(first, 1).unionByName(side(second, 2))
    flags = rows.groupBy("contributor").agg(
        F.max(F.col("side") == 1).alias("l"),
        F.max(F.col("side") == 2).alias("r"),
        F.max((F.col("side") == 1) & F.col("in_year")).alias("ly"),
        F.max((F.col("side") == 2) & F.col("in_year")).alias("ry"),
    )
    return flags.agg(
        F.count_if(F.col("l") & F.col("r")).alias("shared"),
        F.count_if(F.col("ly") & F.col("ry")).alias(f"shared_{year}"),
    )
