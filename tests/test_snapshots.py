"""Stored snapshots: after any number of refreshes the table equals a full load. Pages are made up."""

from __future__ import annotations

import os
import random

from revhist.plans import snapshots
from revhist.sources import dumps
from small_dumps import page, write_file


def revision(rid: int) -> dict:
    return {"rid": rid, "ts": f"2013-01-01T00:00:{rid % 60:02d}Z", "by": f"u{rid % 4}"}


def rows(df) -> list[str]:
    return sorted(str(r) for r in df.select("aid", "title", "revisions").collect())


def pages_of(df) -> dict[int, list[str]]:
    found: dict[int, list[str]] = {}
    for r in df.collect():
        found[r.aid] = sorted([*found.get(r.aid, []), str((r.title, r.revisions))])
    return found


def test_refreshed_table_equals_a_full_load(spark, scratch):
    rng = random.Random(2)
    state = {k: (f"P{k}", [revision(k * 50 + n) for n in range(3)]) for k in range(40)}
    table = f"{scratch}/table"
    for step in range(snapshots.MOST_LAYERS + 3):
        pages = [page(title, aid, revs) for aid, (title, revs) in state.items()]
        # Repeated pages count as one page with several articles, and a page without an id has its first revision's.
        pages += [page("P1", 1, [revision(9)])] * (1 + step % 2) + [page(f"X{k}", None, [revision(k + 1)]) for k in range(2 + step % 3)]
        rng.shuffle(pages)
        path = write_file(scratch, f"s{step}/d.xml", "<mediawiki>" + "".join(pages) + "</mediawiki>")
        full = dumps.load_articles(spark, path)
        if step:
            new = pages_of(full)
            changed = {aid for aid in old.keys() | new.keys() if old.get(aid) != new.get(aid)}
            assert {r.aid for r in snapshots.refresh_articles(spark, path, table).collect()} == changed and changed
        else:
            snapshots.store_articles(full, table)
        assert rows(snapshots.read_articles(spark, table)) == rows(full)
        old = pages_of(full)
        gone, renamed, longer = rng.sample(sorted(state), 3)
        del state[gone]
        state[renamed] = (state[renamed][0] + "'", state[renamed][1])
        state[longer][1].append(revision(3000 + step))


def test_refresh_reports_and_writes_changed_pages_only(spark, scratch):
    same = [page(f"S{k}", 100 + k, [revision(k)]) for k in range(300)]
    old = write_file(scratch, "old/d.xml", "".join([*same, page("A", 1, [revision(1), revision(2)]), page("B", 2, [revision(3)]), page("C", 3, [revision(4)])]))
    new = write_file(scratch, "new/d.xml", "".join([page("A", 1, [revision(2), revision(5), revision(6)]), page("B2", 2, [revision(3)]), *same, page("D", 4, [revision(7)])]))
    for first, then, expected in (
        (old, new, {(1, "A", "A", 2, 1), (2, "B", "B2", 0, 0), (3, "C", None, 0, 1), (4, None, "D", 1, 0)}),
        (new, old, {(1, "A", "A", 1, 2), (2, "B2", "B", 0, 0), (3, None, "C", 1, 0), (4, "D", None, 0, 1)}),
    ):
        table = f"{scratch}/{os.path.basename(os.path.dirname(first))}-table"
        snapshots.store_articles(dumps.load_articles(spark, first), table)
        assert {tuple(r) for r in snapshots.refresh_articles(spark, then, table).collect()} == expected
        layer = snapshots._layers(spark, table)[-1]
        assert spark.read.parquet(f"{table}/{layer['folder']}/articles").count() == 3
        assert snapshots.refresh_articles(spark, then, table).isEmpty() and len(snapshots._layers(spark, table)) == 2
