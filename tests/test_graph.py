"""Co-editing components against a brute-force union-find."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from revhist.functions import components
from revhist.operators.graph import coediting_components


def _brute(articles):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, _, revs in articles:
        names = [r[1] for r in revs if r[1] != ""]
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_no_edges_give_no_components(spark):
    edges = spark.createDataFrame([(None, 1), (2, None)], "a bigint, b bigint")
    assert components.connected_components(edges).collect() == []
