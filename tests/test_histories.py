"""Retention, facts about revisions and current-version dumps on a small made-up dump."""

from __future__ import annotations

import datetime as dt

import pytest

from small_dumps import write_file
from revhist.operators import activity
from revhist.sources import dumps


def _revision(rid: int, ts: str, name: str, text: str) -> str:
    who = f"<username>{name}</username>" if name else ""
    body = f"<text>{text}</text>" if text else "<text />"
    return f"<revision><id>{rid}</id><timestamp>{ts}</timestamp><contributor>{who}</contributor>{body}</revision>"


@pytest.fixture()
def dump(scratch):
    # Made up for the test: a page listed twice, a tie in time, texts with markup and line breaks.
    alpha = "<page><title>Alpha &amp; co</title><id>1</id>{}</page>".format(
        _revision(11, "2013-01-05T00:00:00Z", "ann", " one\ntwo ")
        + _revision(13, "2013-03-05T00:00:00Z", "bo", "d&lt;é")
        + _revision(12, "2013-03-05T00:00:00Z", "ann", "longer text")
    )
    beta = "<page><id>2</id>{}</page>".format(_revision(21, "2013-01-05T00:00:00Z", "", ""))
    return write_file(scratch, "made/d.xml", f"<mediawiki>{alpha}{alpha}{beta}<page><title>None</title></page></mediawiki>")


def test_retention_counts_each_contributor_once_a_month(spark, dump):
    got = {tuple(r) for r in activity.contributor_retention(dumps.load_revisions(spark, dump)).collect()}
    jan, march = dt.date(2013, 1, 1), dt.date(2013, 3, 1)
    assert got == {(jan, 0, 2), (jan, 2, 1), (march, 0, 1)}
