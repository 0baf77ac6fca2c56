"""Text exports read back to the expected text."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from revhist.functions import times
from revhist.operators import articles
from revhist.sinks import text
from revhist.sources import dumps
from small_dumps import write_file


def test_article_report_block(spark, golden):
    reports = articles.article_reports(dumps.load_articles(spark, golden[0])).collect()
    assert "2,R&amp;D\n\t201,ann,2014-03-01T00:00:00Z\n\t202,,2011-03-01T00:00:00Z\n" in [r.report for r in reports]


def test_report_fractions_use_the_shortest_exact_form(spark):
    df = spark.sql(
        "SELECT 1L AS aid, 't' AS title, array("
        "named_struct('rid', 1L, 'contributor', 'a', 'ts', timestamp'2013-01-01 00:00:00.5'),"
        "named_struct('rid', 2L, 'contributor', 'b', 'ts', timestamp'2013-01-01 00:00:00.000123')) AS revisions"
    )
    (row,) = articles.article_reports(df).collect()
    assert row.report == "1,t\n\t1,a,2013-01-01T00:00:00.500Z\n\t2,b,2013-01-01T00:00:00.000123Z\n"


def test_exports_keep_values_with_line_breaks(spark, scratch):
    # A made-up page whose title holds a blank line, revised by names with line breaks.
    page = (
        "<page><title>One\n\n2,Two</title><id>1</id><revision><id>5</id><timestamp>2013-01-01T00:00:00Z</timestamp>"
        "<contributor><username>an\nn</username></contributor></revision></page>"
    )
    dump = write_file(scratch, "breaks/d.xml", page)
    reports = text.write_text(articles.article_reports(dumps.load_articles(spark, dump)), f"{scratch}/reports")
    assert [r.report for r in reports.collect()] == ["1,One\n\n2,Two\n\t5,an\nn,2013-01-01T00:00:00Z\n"]
    lines = text.write_text(text.keyed_revision_lines(dumps.load_revisions(spark, dump)), f"{scratch}/keyed")
    assert [r.line for r in lines.collect()] == ["an\nn\t5,an\nn,2013-01-01T00:00:00Z"]
    with pytest.raises(PySparkException):
        text.write_text(lines, f"{scratch}/keyed")


def test_keyed_lines(spark, golden, scratch):
    path = os.path.join(scratch, "keyed")
    text.write_text(text.keyed_revision_lines(dumps.load_revisions(spark, golden[0])), path)
    back = sorted(r.value for r in spark.read.text(path).collect())
    assert "\t202,,2011-03-01T00:00:00Z" in back
    assert "ann\t101,ann,2012-06-01T00:00:00Z" in back
    assert len(back) == 7


def test_first_article_of_a_file_with_any_name(spark, scratch):
    folder = os.path.join(scratch, "my dump")
    write_file(folder, "b [1] 100%25.xml", "<page><title>B</title><revision><id>1</id><timestamp>2013-01-01T00:00:00Z</timestamp></revision></page>")
    write_file(folder, "a {x}*.xml", "<mediawiki></mediawiki>")
    assert dumps.first_article(spark, folder).first()["title"] == "B"


def test_year_group_lines(spark, golden):
    lines = {r.line.split("\t")[0]: r.line for r in text.year_group_lines(dumps.load_revisions(spark, golden[0])).collect()}
    assert lines["2011"] == '2011\t[{"rid":202,"contributor":"","ts":"2011-03-01T00:00:00.000000Z"}]'
    assert lines["2014"].index('"rid":201') < lines["2014"].index('"rid":104')


def test_times_print_alike_when_clocks_go_back(spark):
    stamps = spark.range(1).select(F.timestamp_micros(F.lit(1382837400000000)).alias("ts"))  # 2013-10-27T01:30Z
    for zone in ("UTC", "Europe/London", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            row = stamps.select(times.iso_instant(F.col("ts")), times.iso_instant_micros(F.col("ts")), times.year_in(F.col("ts"))).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert tuple(row) == ("2013-10-27T01:30:00Z", "2013-10-27T01:30:00.000000Z", 2013)
