"""Splitting dumps into page records and parsing them, on hand-made dumps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from small_dumps import DUMP_A, write_file
from revhist.functions.markup import element_text, elements
from revhist.sources import dumps


def _one_page(spark, scratch, body: str):
    path = write_file(scratch, "edge/page.xml", f"<mediawiki>\n<page>{body}</page>\n</mediawiki>\n")
    return dumps.load_articles(spark, path).collect()


TS = "<timestamp>2013-01-01T00:00:00Z</timestamp>"


def test_records_keep_header_and_trailer(spark, golden):
    recs = dumps.page_records(spark, golden[0], with_position=True).orderBy("record").collect()
    assert len(recs) == 5
    assert [r.record for r in recs] == [0, 1, 2, 3, 4]
    assert recs[0].value.startswith("<mediawiki>")
    assert recs[-1].value == "\n</mediawiki>\n</page>"
    assert all(r.value.endswith("</page>") for r in recs)


def test_records_round_trip_to_the_file_text(spark, golden):
    recs = dumps.page_records(spark, golden[0], with_position=True).orderBy("record").collect()
    text = "".join(r.value for r in recs)
    assert text[: -len("</page>")] == DUMP_A


def test_record_positions_across_small_splits(spark, scratch):
    pages = "".join(f"<page><title>p{i}</title><id>{i}</id><revision>{TS}</revision></page>" for i in range(300))
    path = write_file(scratch, "many/big.xml", "<mediawiki>" + pages + "</mediawiki>")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        recs = dumps.page_records(spark, path, with_position=True)
        parsed = recs.select("record", element_text(F.col("value"), "title").alias("t")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_record = {r.record: r.t for r in parsed}
    assert len(by_record) == 301
    assert all(by_record[i] == f"p{i}" for i in range(300))


def test_load_drops_pages_without_revisions(spark, golden):
    arts = dumps.load_articles(spark, golden[0]).collect()
    assert sorted(a.title for a in arts) == ["Alpha", "Gamma", "R&amp;D"]


def test_parse_pages_keeps_every_record(spark, golden):
    recs = dumps.page_records(spark, golden[0], with_position=True)
    rows = dumps.parse_pages(recs, keep=("record",)).orderBy("record").collect()
    assert len(rows) == 5
    assert rows[2].title == "Empty" and rows[2].revisions == []
    assert rows[4].aid == -1 and rows[4].title == "" and rows[4].revisions == []


def test_revision_fields(spark, golden):
    arts = {a.aid: a for a in dumps.load_articles(spark, golden[0]).collect()}
    rd = arts[2]
    assert rd.title == "R&amp;D"
    assert [(r.rid, r.contributor) for r in rd.revisions] == [(201, "ann"), (202, "")]
    assert arts[1].revisions[2].contributor == "192.0.2.1"
    assert arts[4].revisions[0].ts == dt.datetime(2013, 12, 31, 23, 30)


def test_flat_revisions_keep_document_position(spark, golden):
    rows = dumps.load_revisions(spark, golden[0]).where("aid = 2").orderBy("pos").collect()
    assert [(r.pos, r.rid) for r in rows] == [(0, 201), (1, 202)]
    nested = dumps.flatten_articles(dumps.load_articles(spark, golden[0]))
    assert sorted(map(tuple, nested.collect())) == sorted(map(tuple, dumps.load_revisions(spark, golden[0]).collect()))


def test_page_without_id_takes_first_revision_id(spark, scratch):
    (art,) = _one_page(spark, scratch, f"<title>T</title><revision><id>9</id>{TS}</revision>")
    assert art.aid == 9


def test_revision_without_id_takes_contributor_id(spark, scratch):
    body = f"<id>1</id><revision>{TS}<contributor><username>u</username><id>7</id></contributor></revision>"
    (art,) = _one_page(spark, scratch, body)
    assert art.revisions[0].rid == 7


def test_absent_values_default(spark, scratch):
    (art,) = _one_page(spark, scratch, f"<revision>{TS}</revision>")
    assert (art.aid, art.title) == (-1, "")
    assert (art.revisions[0].rid, art.revisions[0].contributor) == (-1, "")


def test_empty_username_falls_back_to_ip(spark, scratch):
    body = f"<id>1</id><revision>{TS}<contributor><username></username><ip>192.0.2.9</ip></contributor></revision>"
    (art,) = _one_page(spark, scratch, body)
    assert art.revisions[0].contributor == "192.0.2.9"


def test_tag_prefix_matches(spark, scratch):
    (art,) = _one_page(spark, scratch, f"<titles>a<title>b</title><id>1</id><revision>{TS}</revision>")
    assert art.title == "a<title>b"


@pytest.mark.parametrize(
    "body",
    [
        f"<id>x</id><revision>{TS}</revision>",
        f"<id> 5 </id><revision>{TS}</revision>",
        f"<id>5\n</id><revision>{TS}</revision>",
        f"<id>12345678901234567890</id><revision>{TS}</revision>",
        "<id>1</id><revision><timestamp>2013-01-01T00:00:00Z\n</timestamp></revision>",
        f"<id></id><revision><id>3</id>{TS}</revision>",
        "<id>1</id><revision><id>3</id></revision>",
        "<id>1</id><revision><id>3</id><timestamp>2013-01-01</timestamp></revision>",
    ],
)
def test_unparsable_values_fail_the_job(spark, scratch, body):
    with pytest.raises(PySparkException):
        _one_page(spark, scratch, body)


def test_nanosecond_timestamps_truncate_to_micros(spark, scratch):
    body = "<id>1</id><revision><id>3</id><timestamp>2013-01-01T00:00:00.123456789Z</timestamp></revision>"
    (art,) = _one_page(spark, scratch, body)
    assert art.revisions[0].ts == dt.datetime(2013, 1, 1, 0, 0, 0, 123456)


def test_truncated_file_keeps_complete_revisions(spark, scratch):
    text = f"<mediawiki><page><id>1</id><revision><id>2</id>{TS}</revision><revision><id>3</id><timest"
    path = write_file(scratch, "cut/cut.xml", text)
    (art,) = dumps.load_articles(spark, path).collect()
    assert [r.rid for r in art.revisions] == [2]


def test_extract_elements_in_document_order(spark, golden):
    recs = dumps.page_records(spark, golden[0], with_position=True).where("record = 0")
    (row,) = recs.select(elements(F.col("value"), "revision").alias("e")).collect()
    assert len(row.e) == 4 and all(e.startswith("<revision>") and e.endswith("</revision>") for e in row.e)


def test_compressed_dump_loads_the_same(spark, golden, scratch):
    import bz2

    path = scratch + "/a.xml.bz2"
    with open(path, "wb") as fh:
        fh.write(bz2.compress(DUMP_A.encode()))
    plain = sorted(map(tuple, dumps.load_revisions(spark, golden[0]).collect()))
    packed = sorted(map(tuple, dumps.load_revisions(spark, path).collect()))
    assert plain == packed


def test_plan_parses_each_record_once(spark, golden):
    plan = dumps.load_revisions(spark, golden[0])._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_first_article_is_the_first_record_with_a_revision(spark, scratch):
    ts = "<timestamp>2013-01-01T00:00:00Z</timestamp>"
    write_file(scratch, "pv/b.xml", f"<mediawiki><page><title>B</title><id>2</id><revision>{ts}</revision></page></mediawiki>")
    write_file(scratch, "pv/a.xml", "<mediawiki><page><title>none</title></page>"
               f"<page><title>A1</title><id>1</id><revision>{ts}</revision></page>"
               f"<page><title>A2</title><id>3</id><revision>{ts}</revision></page></mediawiki>")
    (art,) = dumps.first_article(spark, scratch + "/pv").collect()
    assert (art.aid, art.title) == (1, "A1")


def test_first_article_across_small_splits(spark, scratch):
    pages = "".join(f"<page><title>p{i}</title><id>{i}</id>{'<revision>' + TS + '</revision>' if i > 40 else ''}</page>"
                    for i in range(200))
    write_file(scratch, "split/x.xml", "<mediawiki>" + pages + "</mediawiki>")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        (art,) = dumps.first_article(spark, scratch + "/split").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (art.aid, art.title) == (41, "p41")
