"""Change-feed ranking and the upsert of the feed into dump revisions."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from small_dumps import table_dir
from revhist.plans import feed_jobs


def _t(h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2015, 1, 1, h, m)


def test_feed_rank_matches_reference_sql(spark):
    folder = table_dir()
    got = sorted(tuple(r) for r in feed_jobs.feed_rank_contributors(spark, folder).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW revision_feed AS SELECT * FROM read_parquet('{os.path.join(folder, 'revision_feed.parquet')}')")
    want = sorted(tuple(r) for r in con.execute(feed_jobs.FEED_RANK_CONTRIBUTORS_SQL).fetchall())
    assert got == want
