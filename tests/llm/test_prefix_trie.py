"""The conversation trie against one built row by row. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from revhist.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        key = (0,)
        members[key].append(conv)
        known = [key]
        for role, text in turns:
            key = (len(known), hash((key, role, text)), len(text.encode()))
            known.append(key)
            members[key].append(conv)
        ends[key].append(conv)
        for parent, child in zip(known, known[1:]):
            parents[child] = parent
    children = defaultdict(int)
    for child in parents:
        children[parents[child]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=lambda k: -k[0]):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (node[2] if node[0] else 0)
        if node in parents:
            leaves[parents[node]] += leaves[node]
            saved[parents[node]] += saved[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    rows = [(min(m), k[0], min(members[parents[k]]) if k in parents else None, len(m), children[k], leaves[k], saved[k], digest(ends[k])) for k, m in members.items()]
    parents.clear()
    return sorted(rows, key=lambda r: r[:2])


parents: dict[tuple, tuple] = {}


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_trie_equals_one_built_row_by_row(spark):
    rng = random.Random(3)
    conversations = {c: [("user", rng.choice("ab")) for _ in range(rng.randrange(1, 12))] for c in range(-20, 400)}
    chain = [("user", str(k % 7)) for k in range(1500)]
    conversations |= {1000: chain, 1001: chain, 1002: chain[:900] + [("assistant", "é")], 1003: chain[:1]}
    turns = [(c, k, role, text, "x") for c, own in conversations.items() for k, (role, text) in enumerate(own)]
    rng.shuffle(turns)
    silent = spark.createDataFrame([(7000,), (-30,), (3,), (None,)], "conv_id bigint")
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), silent)) == plain_trie(conversations | {7000: [], -30: []})


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "first", None), (1, 0, "user", None, None), (1, 0, "user", None, None), (None, 1, "user", "lost", None), (2, 5, "", "first", None)]
    expected = plain_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected


def test_no_conversations(spark):
    assert found(prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))) == []
