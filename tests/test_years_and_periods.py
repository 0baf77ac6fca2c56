"""Functions, sets and periods over contributors and years, against plain versions. All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from revhist.operators import folding, periods
from revhist.plans import contributor_sets

REVISION = "rid bigint, contributor string, ts timestamp"


def made_up(rng: random.Random, n: int, days: int = 900) -> list[tuple]:
    start = datetime(2011, 11, 1)
    return [(k, rng.choice(["ann", "bo", "", "Bo"]), start + timedelta(days=rng.choice([rng.randrange(days), rng.randrange(days) // 40 * 40]), hours=rng.choice([0, 5, 23]))) for k in range(n)]


def test_any_function_that_merges(spark):
    rows = made_up(random.Random(1), 500)
    longest = folding.Fold(start=set, update=lambda s, r: s | {(r.ts.month, r.contributor)}, merge=lambda a, b: a | b, finish=len)
    years = {ts.year for _, _, ts in rows}
    for parts in (1, 7):
        df = spark.createDataFrame(rows, REVISION).repartition(parts)
        assert {tuple(r) for r in folding.fold_by_year(df, longest).collect()} == {(y, len({(t.month, c) for _, c, t in rows if t.year == y})) for y in years}
        hours = {y: [sum(t.hour == h for _, _, t in rows if t.year == y) for h in range(24)] for y in years}
        assert dict(folding.fold_by_year(df, folding.BUSIEST_HOUR).collect()) == {y: n.index(max(n)) for y, n in hours.items()}
    assert folding.fold_by_year(spark.createDataFrame([], REVISION), longest).isEmpty()


def test_contributors_of_any_range_of_years(spark, scratch):
    rows = [(1, "ann", datetime(2010, 1, 1)), (2, "bo", datetime(2010, 5, 1)), (3, "ann", datetime(2013, 5, 1)), (4, "", datetime(2013, 5, 1))]
    revisions = spark.createDataFrame(rows, REVISION).withColumn("dump", F.lit("d"))
    contributor_sets.store_contributor_sets(revisions, f"{scratch}/sets")
    found = {(r.first_year, r.last_year): r.contributors for r in contributor_sets.contributors_in_ranges(spark, f"{scratch}/sets").collect()}
    names = lambda a, b: {c for _, c, t in rows if a <= t.year <= b}
    assert found == {(a, b): len(names(a, b)) for a in range(2010, 2014) for b in range(a, 2014)}


def plain_periods(times: list[datetime]) -> list[tuple[datetime, datetime]]:
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= timedelta(days=30):
            found[-1] = (found[-1][0], t)
        else:
            found.append((t, t))
    return found


def test_parallel_periods_equal_a_plain_search(spark):
    sides = [made_up(random.Random(seed), 60) for seed in (3, 4)]
    expected = set()
    for name in {c for side in sides for _, c, _ in side}:
        left, right = ([t for _, c, t in side if c == name] for side in sides)
        for a, b in plain_periods(left):
            for c, d in plain_periods(right):
                if a <= d and c <= b:
                    low, high = max(a, c), min(b, d)
                    expected.add((name, low, high, sum(low <= t <= high for t in left), sum(low <= t <= high for t in right)))
    found = periods.parallel_periods(*[spark.createDataFrame(side, REVISION) for side in sides])
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 5
