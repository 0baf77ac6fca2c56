"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from revhist.llm import decontaminate, jaccard_join, line_dedup, url_trust

DOCS = "doc_id bigint, text string"


def _sets(rows, width):
    found = {}
    for key, text in rows:
        seen = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        found[key] = set(zip(*[seen[k:] for k in range(width)])) if len(seen) >= width else ({tuple(seen)} if seen else set())
    return found


@pytest.mark.parametrize("width,percent,frequent", [(4, 85, 50_000), (5, 80, 3), (2, 50, 50_000)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rnd = random.Random(width)
    vocabulary = [f"w{i}" for i in range(40)]
    rows, base = [(0, None), (1, ""), (2, "One Two"), (3, "one two")], []
    for i in range(4, 150):
        if base and rnd.random() < 0.7:
            text = list(rnd.choice(base))
            for _ in range(rnd.randint(0, 3)):
                text[rnd.randrange(len(text))] = rnd.choice(vocabulary)
        else:
            text = [rnd.choice(vocabulary) for _ in range(rnd.randint(1, 80))]
            base.append(text)
        rows.append((i, " ".join(text)))
    sets, parent = _sets(rows, width), {key: key for key, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS), width=width, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k, len(sets[k]), root(k)) for k in sets}


def test_groups_of_odd_tables(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(str(r.component_id) for r in found) == ["1", "1", "None"]
    half, other = "a b c d e f g h i j k l", "a b c d e f g h q r s t"
    rows = [(1, half), (1, half), (2, other), (2, other), (3, half), (3, "x y z u v w"), (4, "x y z u v w")]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 2), (3, 1), (4, 1)}


def test_repeated_passages_are_deleted_once(spark):
    rnd = random.Random(3)
    line = lambda n: " ".join(rnd.choice("abcdefgh") * 3 + str(rnd.randrange(999)) for _ in range(n))
    long, few, own = line(60), [line(20) for _ in range(3)], [line(9) for _ in range(9)]
    rows = [
        (1, "\n".join([own[0], long, own[1]])),
        (2, "\n".join([own[2], *few, own[3]])),
        (3, "\n".join([own[4], f" {long} ", *few, own[5]])),
        (4, "\n".join([few[0], few[1], own[6]])),  # 40 words only
        (5, f"{long}\n{own[7]}\n{long}"),
        (6, None), (7, ""), (8, f"{own[8]}\n\n"),
    ]
    found = {r.doc_id: r for r in line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    want = {k: t for k, t in rows} | {3: f"{own[4]}\n{own[5]}", 5: own[7]}
    assert {k: r.text for k, r in found.items()} == want
    assert found[3].n_deleted == 4 and found[5].n_deleted == 2 and found[1].n_deleted == 0
    assert line_dedup.delete_repeated_lines(spark.createDataFrame([], DOCS)).collect() == []
    clashing = spark.createDataFrame([(k, t, k, "x", k) for k, t in rows], "doc_id bigint, text string, content bigint, row string, id bigint")
    found = line_dedup.delete_repeated_lines(clashing).collect()
    assert {r.doc_id: r.text for r in found} == want and all(r.content == r.id == r.doc_id and r.row == "x" for r in found)


def test_passages_inside_lines_match_brute_force(spark):
    rnd, size = random.Random(5), 12
    rows, passages = [], [[f"p{rnd.randrange(9999)}" for _ in range(n)] for n in (12, 13, 20, 40, 11)]
    for key in range(120):
        text = []
        for _ in range(rnd.randint(1, 4)):
            passage = rnd.choice(passages)
            cut = rnd.choice([0, 0, rnd.randrange(len(passage))])
            text += [f"w{rnd.randrange(9999)}" for _ in range(rnd.randint(0, 9))] + passage[cut:]
        rows.append((key, "".join(w + rnd.choice([" ", " ", " ", "\n"]) for w in text)))
    rows += [(120, "so " * 40), (121, "so " * 5 + "on " * 30)]
    seen, want = {}, {}
    for key, text in rows:
        found, gone = text.split(), set()
        for k in range(len(found) - size + 1):
            first = seen.setdefault(tuple(found[k : k + size]), (key, k))
            if first[0] != key or k >= first[1] + size:
                gone.update(range(k, k + size))
        want[key] = [w for k, w in enumerate(found) if k not in gone]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS).repartition(5), min_words=size).collect()
    assert {r.doc_id: r.text.split() for r in found} == want
    assert {r.doc_id for r in found if r.n_deleted} == {key for key, text in rows if text.split() != want[key]}


def test_lines_keep_the_words_around_a_passage(spark):
    passage = " ".join(f"p{k}" for k in range(50))
    rows = [(1, passage), (2, f"before {passage} after\nnext"), (3, f"one\ntwo {passage}\nthree"), (4, f"one\n{passage} two")]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.text, r.n_deleted) for r in found} == {1: (passage, 0), 2: ("before after\nnext", 1), 3: ("one\ntwo\nthree", 1), 4: ("one\ntwo", 1)}


def test_leaks_survive_replaced_words(spark):
    rnd = random.Random(9)
    words = lambda n: [f"t{rnd.randrange(10_000)}" for _ in range(n)]
    item, short = words(40), words(14)
    changed = [w if k % 11 else "other" for k, w in enumerate(item)]
    rows = [
        (1, " ".join(words(50) + item + words(5))), (2, "; ".join(words(9) + changed).upper()), (3, " ".join(words(90))),
        (4, " ".join(item[::2])), (5, " ".join(short)), (6, None), (7, ""), (8, " ".join(item[:12] + words(40))),
    ]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short)), (12, None), (13, "too short")], "item_id int, text string")
    docs = spark.createDataFrame(rows, DOCS)
    for size in (250_000, 20):
        decontaminate.SLICE_HASHES, before = size, decontaminate.SLICE_HASHES
        try:
            found = {(r.doc_id, r.item_id, r.at) for r in decontaminate.find_leaks(docs, benchmark).collect()}
        finally:
            decontaminate.SLICE_HASHES = before
        assert {x[:2] for x in found} == {(1, 10), (2, 10), (5, 11)} and (1, 10, 50) in found
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()) == [3, 4, 6, 7, 8]


def test_masks_fit_between_any_replaced_words():
    for n in range(decontaminate.EXACT_BELOW, decontaminate.WINDOW + 1):
        placed = [{at + place for place in mask} for mask in decontaminate.MASKS for at in range(n - mask[-1])]
        for gone in combinations(range(n), n - -(-n * 4 // 5)):
            assert any(seed.isdisjoint(gone) for seed in placed), (n, gone)


def test_no_leak_with_enough_equal_words_is_missed(spark):
    rnd = random.Random(12)
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (*range(12, 21), 30)}
    rows, want = [], {}
    for n, item in items.items():
        first, size = rnd.randrange(n - 19) if n > 20 else 0, min(n, 20)
        allowed = size - -(-size * 4 // 5)
        places = list(combinations(range(size), allowed))
        chosen = rnd.sample(places, min(60, len(places))) + ([(3, 7, 11)] if n == 15 else [])
        for gone in [*chosen, *(rnd.sample(range(size), allowed + 1) for _ in range(20))]:
            text = [f"new{k}" if k in gone else w for k, w in enumerate(item[first : first + size])]
            if len(gone) == allowed:
                want[len(rows)] = n
            rows.append((len(rows), " ".join(["before", *text, "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == want


def test_short_and_unspaced_items_are_found_whole(spark):
    items = [(1, "Who wrote Faust?"), (2, "Name the longest river of South America."), (3, "水的化学式是什么"), (4, "Why?"), (5, "日本で一番高い山は何という名前の山でしょうか")]
    rows = [
        (1, "Q: who wrote Faust? A: Goethe"), (2, "name the longest river of south america"), (3, "name the longest river of North America"),
        (4, "问题：水的化学式是什么？答案是H2O。"), (5, "but why"), (6, "who wrote"), (7, "水的化学"), (8, "さて、日本で一番高い山は何という名称の山でしょうか。"),
    ]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (4, 3), (5, 4), (8, 5)}


def test_rules_come_first_and_trust_spreads_along_links(spark):
    link = '<a class="x" href="https://{}/p">x</a>'
    rules = [url_trust.Rule("allow", "good.example", "/"), url_trust.Rule("block", "bad.example", "/"), url_trust.Rule("allow", "ok.bad.example", "/en/")]
    rows = [
        (1, "http://good.example/a?b", link.format("friend.example")), (2, "http://www.BAD.example/x", "no links"),
        (3, "http://ok.bad.example/en/1", None), (4, "http://feeder.example/", link.format("www.bad.example") + link.format("WWW.bad.example")),
        (5, "http://friend.example", ""), (6, None, None), (7, "no scheme", "x"), (8, "http://notbad.example/#x", ""),
    ]
    found = {r.page_id: r for r in url_trust.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules).collect()}
    assert [found[k].verdict for k in range(1, 9)] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (found[2].host, found[2].path, found[2].rule) == ("www.bad.example", "/x", "bad.example/")
    assert found[3].rule == "ok.bad.example/en/" and found[4].rule is None and (found[6].host, found[6].path) == ("", "")
