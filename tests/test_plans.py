"""Shape of the physical plans: what a large run would shuffle, scan and evaluate."""

from __future__ import annotations

import os

import pytest
from revhist.operators import activity, compare
from revhist.sources import dumps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def revs(spark, golden):
    return dumps.load_revisions(spark, golden[0])


def test_counting_paths_stay_in_the_jvm_and_collect_nothing(revs):
    plans = [
        activity.revisions_per_year(revs),
        activity.contributors_in_year(revs, 2014),
        activity.contributor_revisions_in_year(revs, "ann", 2013),
        compare.shared_contributors(revs, revs),
        compare.shared_contributors_in_year(revs, revs, 2013),
        compare.contributor_side_counts(revs, revs),
    ]
    for df in plans:
        text = _plan(df)
        assert "collect_list" not in text
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_shared_contributors_shuffle_once_without_a_join(revs):
    text = _plan(compare.shared_contributors(revs, revs))
    assert "Join" not in text
    assert text.count("Exchange") == 1


def test_top_k_is_a_distributed_take(revs):
    assert "TakeOrderedAndProject" in _plan(activity.top_contributors(revs, 3))


def test_exploded_rows_do_not_carry_the_page_record(spark, golden):
    plan = dumps.load_revisions(spark, golden[0])._jdf.queryExecution().executedPlan()
    generate = [line for line in plan.toString().splitlines() if "Generate" in line]
    assert generate and all("value#" not in line.split("posexplode")[1] for line in generate)


def test_contributor_only_query_skips_timestamp_parsing(revs):
    assert "timestamp" not in _plan(activity.unique_contributors(revs)).split("Generate")[0]
