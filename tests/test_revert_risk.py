"""Revert risk on made-up articles: labels against brute force, no look ahead, held-out order."""

from __future__ import annotations

import random

from revhist.operators import revert_risk

ARTICLES = "aid bigint, title string, revisions array<struct<rid bigint, contributor string, ts timestamp, sha1 string, text string>>"


def _history(rnd: random.Random, n: int) -> tuple[list, list, list, list]:
    people = [rnd.choice(["ann", "bo", "192.0.2.1", ""]) for _ in range(n)]
    return people, [rnd.choice(["a", "b", "c", "d", ""]) for _ in range(n)], [rnd.randrange(500) for _ in range(n)], [60.0 * k for k in range(n)]


def test_labels_match_brute_force_and_features_never_look_ahead():
    rnd = random.Random(3)
    for _ in range(200):
        n = rnd.randint(1, 14)
        history = _history(rnd, n)
        hashes, want = history[1], [0] * n
        for k in range(n):
            earlier = [j for j in range(k) if hashes[k] and hashes[j] == hashes[k]]
            for gone in range(earlier[-1] + 1, k) if earlier else ():
                want[gone] = 1
        undone, rows = revert_risk.describe(*history)
        assert undone == want
        first = rnd.randint(1, n)
        assert revert_risk.describe(*(column[:first] for column in history))[1] == rows[:first]


def test_risky_contributors_are_learnt(spark):
    import datetime as dt

    rnd, rows = random.Random(5), []
    for aid in range(150):
        revisions, content = [], "start"
        for k in range(12):
            at = dt.datetime(2013, 1, 1, k)
            revisions.append((aid * 100 + 2 * k, "ann", at, content, "text " * (k + 3)))
            if rnd.random() < 0.4:  # an anonymous edit that is undone at once
                revisions.append((aid * 100 + 2 * k + 1, "192.0.2.1", at + dt.timedelta(minutes=5), f"{aid}-{k}-bad", ""))
                revisions.append((aid * 100 + 50 + k, "bo", at + dt.timedelta(minutes=9), content, "text"))
            content = f"{aid}-{k}"
        rows.append((aid, f"P{aid}", revisions))
    rows += [(5, None, []), rows[0]]
    found = revert_risk.revert_risk(spark.createDataFrame(rows, ARTICLES)).collect()
    assert len(found) == sum(len(r[2]) for r in rows) and all(0 <= r.risk <= 1 for r in found)
    risks = {label: [r.risk for r in found if r.aid % 5 == 0 and r.undone == label] for label in (0, 1)}
    assert min(risks[1]) > max(risks[0])


def test_articles_without_undone_revisions_have_no_risk(spark):
    one = [(1, "A", [(1, "ann", None, "x", "text")])]
    for rows in ([], one):
        assert [r.risk for r in revert_risk.revert_risk(spark.createDataFrame(rows, ARTICLES)).collect()] == [0.0] * len(rows)
