"""What happened within articles, against plain versions. All pages and names are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

from revhist.operators import articles, authorship, reverts
from revhist.plans import indexed
from revhist.sources import dumps
from small_dumps import page, write_file


def random_dump(rng: random.Random, pages: int) -> tuple[str, list[list[dict]]]:
    histories = []
    for aid in range(pages):
        texts = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(9))) for _ in range(4)]
        revs = [{"rid": aid * 100 + n, "ts": f"20{rng.randrange(10, 14)}-0{rng.randrange(1, 4)}-01T00:00:00Z", "by": rng.choice("uvw"), "text": rng.choice(texts)} for n in range(rng.randrange(1, 14))]
        histories.append([r | {"sha1": f"h{texts.index(r['text'])}" if r["text"] else ""} for r in revs])
    return "".join(page(f"P{aid}", aid, revs) for aid, revs in enumerate(histories)), histories


def test_edit_wars_equal_a_plain_search(spark, scratch):
    text, histories = random_dump(random.Random(5), 60)
    counts = Counter()
    for aid, revs in enumerate(histories):
        revs = sorted(revs, key=lambda r: r["ts"])
        for i, r in enumerate(revs):
            same = [j for j in range(i) if r["sha1"] and revs[j]["sha1"] == r["sha1"]]
            for other in {x["by"] for x in revs[same[-1] + 1 : i]} - {r["by"]} if same else ():
                counts[aid, r["by"], other] += 1
    expected = {(aid, a, b, n, counts[aid, b, a]) for (aid, a, b), n in counts.items() if a < b and (aid, b, a) in counts}
    found = reverts.edit_wars(dumps.load_articles(spark, write_file(scratch, "d.xml", text), extra=("sha1",)))
    assert {(r.aid, r.contributor, r.rival, r.reverts, r.rival_reverts) for r in found.collect()} == expected and expected


def plain_kept(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    size = [[0] * (len(old) + 1) for _ in range(len(new) + 1)]
    for i in reversed(range(len(new))):
        for j in reversed(range(len(old))):
            size[i][j] = 1 + size[i + 1][j + 1] if new[i] == old[j] else max(size[i + 1][j], size[i][j + 1])
    kept, i, j = [], 0, 0
    while size[i][j]:
        i, j = next((a, b) for a in range(i, len(new)) for b in range(j, len(old)) if new[a] == old[b] and 1 + size[a + 1][b + 1] == size[i][j])
        kept.append((i, j))
        i, j = i + 1, j + 1
    return kept


def test_kept_words_are_the_first_of_the_longest():
    rng = random.Random(1)
    for _ in range(3000):
        old, new = ([rng.choice("abcde"[: rng.randrange(1, 6)]) for _ in range(rng.randrange(14))] for _ in range(2))
        assert list(authorship.kept_words(old, new)) == plain_kept(old, new)


def test_surviving_words_have_their_author(spark, scratch):
    steps = [("ann", "one two three"), ("bo", "one three\tfour"), ("cy", ""), ("ann", "one two three"), ("dee", "zero one two\nthree")]
    revs = [{"rid": k, "ts": f"2013-01-0{k + 1}T00:00:00Z", "by": by, "text": text} for k, (by, text) in enumerate(steps)]
    dump = write_file(scratch, "d.xml", page("A", 1, revs[::-1]) + page("B", 2, revs[:3]) + page("C", 3, revs[:2]))
    found = authorship.surviving_words(dumps.load_articles(spark, dump, extra=("text",))).collect()
    assert {tuple(r) for r in found} == {(1, "A", "ann", 3), (1, "A", "dee", 1), (3, "C", "ann", 2), (3, "C", "bo", 1)}


def test_articles_as_of_dates_equal_a_plain_count(spark, scratch):
    text, histories = random_dump(random.Random(7), 30)
    days, expected = [date(2010, 1, 1), date(2011, 2, 1), date(2013, 2, 1), date(2020, 1, 1)], set()
    for aid, revs in enumerate(histories):
        for day in days:
            before = [(r["ts"], r["rid"], len(r["text"]), r["by"]) for r in revs if r["ts"] < f"{day}T00:00:00Z"]
            if before:
                expected.add((day, aid, f"P{aid}", len(before), len({b[3] for b in before}), max(before)[2]))
    found = articles.articles_as_of(dumps.load_articles(spark, write_file(scratch, "d.xml", text), extra=("text",)), days)
    assert {tuple(r) for r in found.collect()} == expected


def test_indexed_fetch_opens_few_files(spark, scratch):
    for k in range(30):
        write_file(scratch, f"dump/f {k}.xml", "".join(page(f"P{a}", a, [{"rid": a, "ts": "2013-01-01T00:00:00Z", "by": "u"}]) for a in range(k * 200, k * 200 + 201)))
    dump = f"{scratch}/dump"
    indexed.store_indexed(spark, dump, f"{scratch}/indexed")
    found = indexed.fetch_articles(spark, f"{scratch}/indexed", [200, 4001, 99999])
    full = dumps.load_articles(spark, dump, keep_file=True).where("aid in (200, 4001)")
    assert sorted(map(str, found.collect())) == sorted(map(str, full.collect())) and found.count() == 3
    assert len(found.inputFiles()) <= 3
    assert indexed.fetch_articles(spark, f"{scratch}/indexed", [99999]).isEmpty()
