"""Streaming jobs give the batch answer whatever the batching, stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest

from small_dumps import write_file
from revhist.sources import dumps
from revhist.streaming import ingest


def _made_up_feed(n: int = 400, seed: int = 7):
    """Made-up change events: late arrivals, redeliveries, anonymous and suppressed edits."""
    rnd = random.Random(seed)
    start = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(n):
        received = start + dt.timedelta(minutes=17 * i)
        late = dt.timedelta(hours=rnd.choice([0, 0, 0, 5, 30, 70]))
        ts = received - late - dt.timedelta(seconds=rnd.randint(1, 50))
        kind = rnd.random()
        name = rnd.choice(["Ann", "ann", "Bo Bot", "Cy"]) if kind < 0.8 else None
        ip = "192.0.2.%d" % rnd.randint(1, 4) if 0.8 <= kind < 0.95 else None
        rows.append((i, rnd.choice(["north", "south"]), rnd.randint(1, 9), f"P{i % 5}", 1000 + i, None,
                     name, ip, None, ts, received, rnd.random() < 0.3, 10, None))
    redelivered = [rows[i] for i in rnd.sample(range(n), 20)]
    out = rows + redelivered
    out.sort(key=lambda r: r[10])
    return out


def test_files_of_any_age_are_read(spark, scratch):
    article = "<page><title>{0}</title><id>{0}</id><revision><timestamp>2013-01-01T00:00:00Z</timestamp></revision></page>"
    watch, table, ck = (os.path.join(scratch, name) for name in ("landing", "articles", "ck"))
    for name, mtime in (("1", 1_600_000_000), ("2", 1_600_000_000 - 30 * 86_400)):
        os.utime(write_file(watch, f"{name}.xml", article.format(name)), (mtime, mtime))
        ingest.ingest_dump_files(spark, watch, table, ck)
    assert sorted(r.aid for r in spark.read.parquet(table).collect()) == [1, 2]


def test_dump_files_are_ingested_once(spark, scratch, golden):
    from small_dumps import DUMP_A, DUMP_B

    watch = os.path.join(scratch, "landing")
    table, ck = os.path.join(scratch, "articles"), os.path.join(scratch, "ck")
    write_file(watch, "x/dump_a.xml", DUMP_A)
    ingest.ingest_dump_files(spark, watch, table, ck, files_per_batch=1)
    ingest.ingest_dump_files(spark, watch, table, ck, files_per_batch=1)
    write_file(watch, "y/dump_b.xml", DUMP_B)
    ingest.load_new_dump_files(spark, watch, table, ck)
    got = sorted((r.aid, r.title, len(r.revisions)) for r in spark.read.parquet(table).collect())
    want = sorted((r.aid, r.title, len(r.revisions)) for r in dumps.load_articles(spark, list(golden)).collect())
    assert got == want
