"""The dump questions on the two hand-made dumps, with hand-worked answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revhist.operators import activity, articles, compare
from revhist.plans import reports
from revhist.sources import dumps


@pytest.fixture()
def arts(spark, golden):
    return dumps.load_articles(spark, golden[0])


@pytest.fixture()
def revs(spark, golden):
    return dumps.load_revisions(spark, golden[0])


@pytest.fixture()
def pair(spark, golden):
    return dumps.load_revisions(spark, golden[0]), dumps.load_revisions(spark, golden[1])


def test_corpus_totals(arts):
    assert tuple(articles.corpus_totals(arts).first()) == (7, 3)


def test_corpus_totals_of_an_empty_dump_are_zero(arts):
    assert tuple(articles.corpus_totals(arts.where("false")).first()) == (0, 0)
    assert articles.article_contributor_total(arts.where("false")).first().total == 0


def test_contributor_counts_per_article_and_dump(arts, revs):
    assert articles.article_contributor_total(arts).first().total == 6
    assert activity.unique_contributors(revs).first().contributors == 5


def test_creation_years_use_the_first_listed_revision(arts):
    assert sorted(r.year for r in articles.creation_years(arts).collect()) == [2012, 2013, 2014]
    counts = {r.year: r.articles for r in articles.creation_year_counts(arts).collect()}
    assert counts == {2012: 1, 2013: 1, 2014: 1}


@pytest.mark.parametrize("bounds,expected", [((2, 2), 2), ((2, 3), 1), ((100, 10), 0)])
def test_active_articles_bounds_are_inclusive(arts, bounds, expected):
    assert articles.count_active_articles(arts, *bounds).first().articles == expected


def test_activity_summary_agrees_with_the_counts(arts):
    rows = articles.article_activity_summary(arts, 2, 2).collect()
    assert sum(r.contributors for r in rows) == 6
    assert sum(r.active for r in rows) == 2


def test_revisions_per_year(revs):
    got = {r.year: r.revisions for r in activity.revisions_per_year(revs).collect()}
    assert got == {2011: 1, 2012: 1, 2013: 3, 2014: 2}


def test_contributors_in_year(revs):
    assert tuple(activity.contributors_in_year(revs, 2014).first()) == (2014, 2)
    assert tuple(activity.contributors_in_year(revs, 1999).first()) == (1999, 0)


def test_contributor_counts_by_year(revs):
    got = {r.year: dict(r.counts) for r in activity.contributor_counts_by_year(revs).collect()}
    assert got == {
        2011: {"": 1},
        2012: {"ann": 1},
        2013: {"192.0.2.1": 1, "ann": 1, "cy": 1},
        2014: {"ann": 1, "bo": 1},
    }


def test_named_contributor_in_year(revs):
    assert [tuple(r) for r in activity.contributor_revisions_in_year(revs, "ann", 2013).collect()] == [("ann", 1)]
    assert activity.contributor_revisions_in_year(revs, "bo", 2013).count() == 0
    assert activity.contributor_revisions_in_year(revs, "ANN", 2013).count() == 0


def test_years_in_a_site_zone(revs):
    tokyo = activity.with_year(revs.where("rid = 401"), "Asia/Tokyo").first().year
    utc = activity.with_year(revs.where("rid = 401"), "UTC").first().year
    assert (utc, tokyo) == (2013, 2014)


def test_years_do_not_depend_on_the_session_zone(spark, revs):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {r.year: r.revisions for r in activity.revisions_per_year(revs).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {2011: 1, 2012: 1, 2013: 3, 2014: 2}


def test_grouped_by_year_is_sorted(revs):
    got = {r.year: [x.rid for x in r.revisions] for r in activity.revisions_grouped_by_year(revs).collect()}
    assert got == {2011: [202], 2012: [101], 2013: [102, 103, 401], 2014: [201, 104]}


def test_aggregate_by_year_with_a_column_and_a_whole_group_function(revs):
    counted = {r.year: r.result for r in activity.aggregate_by_year(revs, F.count(F.lit(1))).collect()}
    assert counted == {2011: 1, 2012: 1, 2013: 3, 2014: 2}
    most = {r.year: r.result for r in activity.aggregate_by_year(revs, activity.most_revisions_by_one_contributor).collect()}
    assert most == {2011: 1, 2012: 1, 2013: 1, 2014: 1}


def test_rank_articles(arts):
    rows = articles.rank_articles(arts).orderBy("rank").collect()
    assert [(r.rank, r.title, r.revisions) for r in rows] == [(1, "Alpha", 4), (2, "R&amp;D", 2), (3, "Gamma", 1)]


def test_rank_contributors(revs):
    rows = activity.rank_contributors(revs).orderBy("rank").collect()
    assert [(r.contributor, r.revisions) for r in rows] == [("ann", 3), ("", 1), ("192.0.2.1", 1), ("bo", 1), ("cy", 1)]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    top = activity.top_contributors(revs, 3).orderBy("rank").collect()
    assert [r.contributor for r in top] == ["ann", "", "192.0.2.1"]


def test_top_contributors_per_year(revs):
    rows = activity.top_contributors_per_year(revs, 2).where("year = 2013").orderBy("rank").collect()
    assert [(r.rank, r.contributor) for r in rows] == [(1, "192.0.2.1"), (2, "ann")]


def test_cogroup(pair):
    rows = {r.contributor: ([x.rid for x in r.left_revisions], [x.rid for x in r.right_revisions])
            for r in compare.cogroup_by_contributor(*pair).collect()}
    assert rows == {
        "": ([202], [503]),
        "192.0.2.1": ([103], []),
        "ann": ([101, 102, 201], [501]),
        "bo": ([104], [502]),
        "cy": ([401], []),
        "dee": ([], [504]),
    }


def test_shared_contributors_by_both_routes(pair):
    semi = sorted(r.contributor for r in compare.shared_contributors(*pair).collect())
    cog = compare.filter_cogrouped(*pair, compare.at_least(1))
    assert semi == sorted(r.contributor for r in cog.collect()) == ["", "ann", "bo"]
    swapped = sorted(r.contributor for r in compare.shared_contributors(pair[1], pair[0]).collect())
    assert swapped == semi


def test_shared_contributors_in_year_by_both_routes(pair):
    semi = [r.contributor for r in compare.shared_contributors_in_year(*pair, 2013).collect()]
    cog = compare.filter_cogrouped(*pair, compare.any_in_year(2013))
    assert semi == [r.contributor for r in cog.collect()] == ["ann"]
    by_year = {r.year: r.shared for r in compare.shared_contributors_by_year(*pair).collect()}
    assert by_year[2013] == 1 and by_year[2015] == 0


def test_side_counts(pair):
    rows = {r.contributor: (r.left_revisions, r.right_revisions) for r in compare.contributor_side_counts(*pair).collect()}
    assert rows["ann"] == (3, 1) and rows["dee"] == (0, 1) and rows["cy"] == (1, 0)


def test_compare_job(pair):
    assert tuple(reports.compare_dumps_job(*pair, 2013).first()) == (3, 1)


def test_question_report(arts):
    rows = {(r.question, r.rank): (r.item, r.value) for r in reports.dump_questions_report(arts, 2, 2).collect()}
    assert rows[("q1_revisions", 1)] == (None, 7)
    assert rows[("q2", 1)] == (None, 6) and rows[("q2_unique", 1)] == (None, 5)
    assert [rows[("q3", i)][1] for i in (1, 2, 3)] == [2012, 2013, 2014]
    assert rows[("q4", 1)] == (None, 2)
    assert rows[("q5", 1)] == ("Alpha", 4) and rows[("q6", 1)] == ("ann", 3)


def test_yearly_job(revs):
    rows = {(r.question, r.year): (r.contributor, r.value) for r in reports.yearly_statistics_job(revs, 2014, "ann", 2013).collect()}
    assert rows[("q7", 2013)] == (None, 3)
    assert rows[("q8", 2014)] == (None, 2)
    assert rows[("q9", 2013)] == ("ann", 1)


def test_duplicate_pages(spark, golden, scratch):
    from small_dumps import DUMP_A, write_file

    copy = write_file(scratch, "dup/copy.xml", DUMP_A)
    arts = dumps.load_articles(spark, [golden[0], copy]).withColumn("dump", F.lit("a"))
    rows = articles.duplicate_pages(arts).collect()
    assert sorted((r.aid, r.copies, r.identical) for r in rows) == [(1, 2, True), (2, 2, True), (4, 2, True)]


def test_anonymous_share_per_year(revs):
    rows = {r.year: (r.revisions, r.anonymous, r.accounts, r.deleted) for r in activity.anonymous_share_per_year(revs).collect()}
    assert rows == {2011: (1, 0, 0, 1), 2012: (1, 0, 1, 0), 2013: (3, 1, 2, 0), 2014: (2, 0, 2, 0)}


def test_ipv6_contributors_count_as_anonymous(spark):
    df = spark.createDataFrame([("2001:db8::1",), ("2001:db8:0:4940::abeb",), ("Ann",), ("10.0.0.1",)], "contributor string")
    kinds = [r.k for r in df.select(activity.contributor_kind().alias("k")).collect()]
    assert kinds == ["anonymous", "anonymous", "account", "anonymous"]


def test_contributor_activity_span(revs):
    import datetime as dt

    rows = {r.contributor: r for r in activity.contributor_activity_span(revs).collect()}
    ann = rows["ann"]
    assert (ann.revisions, ann.first_ts, ann.last_ts, ann.active_years) == (
        3, dt.datetime(2012, 6, 1), dt.datetime(2014, 3, 1), 3)
    assert rows[""].revisions == 1


def test_compare_job_is_symmetric(pair):
    assert tuple(reports.compare_dumps_job(*pair, 2013).first()) == tuple(reports.compare_dumps_job(pair[1], pair[0], 2013).first())
