"""Who wrote what stands today: words of current texts by the contributor who added them.

The texts of an article are followed from revision to revision. A revision keeps a longest
common subsequence of its words and those before it; kept words keep their contributor and
the rest are the revision's own. A text that returns takes all its contributors back.
Each article is worked off where its record lies, so nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^ \t\r\n]+")


def kept_words(old: Sequence[str], new: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Places, in ``new`` and ``old``, of a longest common subsequence.

    Of several, the one whose places in ``new`` are smallest, compared one by one, then those in ``old``.
    """
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        yield start, start
        start += 1
    old, new = old[start:], new[start:]
    places: dict[str, list[int]] = defaultdict(list)
    bits: dict[str, int] = defaultdict(int)
    for place, word in enumerate(old):
        places[word].append(place)
        bits[word] |= 1 << (len(old) - 1 - place)
    full = (1 << len(old)) - 1

    # One bit for each old word, from the last: a zero where the subsequence of the new words
    # from some place on grows by one. All words are compared in a few operations on long numbers.
    def before(row: int, word: str) -> int:
        hits = row & bits[word]
        return ((row + hits) | (row - hits)) & full

    # Only some rows are stored; those between are worked out again when they are needed.
    step = isqrt(len(new)) + 1
    stored, row = {len(new): full}, full
    for i in reversed(range(len(new))):
        row = before(row, new[i])
        if i % step == 0:
            stored[i] = row

    def common(row: int, j: int) -> int:
        """Length of the subsequence with the old words from ``j`` on."""
        length = len(old) - j
        return length - (row & ((1 << length) - 1)).bit_count()

    j, left = 0, common(row, 0)
    for block in range(0, len(new), step):
        end = min(block + step, len(new))
        rows = [stored[end]]
        for i in reversed(range(block + 1, end)):
            rows.append(before(rows[-1], new[i]))
        for i in range(block, end):
            if not left:
                return
            after, own = rows.pop(), places.get(new[i], [])
            at = bisect_left(own, j)
            if at < len(own) and 1 + common(after, own[at] + 1) == left:
                yield start + i, start + own[at]
                j, left = own[at] + 1, left - 1


def word_owners(contributors: Sequence[str], texts: Sequence[str]) -> list[str]:
    """Contributor of each word of the last of ``texts``, which follow one another."""
    again, known = Counter(texts), {}
    words: list[str] = []
    owners: list[str] = []
    for contributor, text in zip(contributors, texts):
        found = _WORD.findall(text)
        if not found:
            continue
        if text in known:
            owners = known[text]
        else:
            own = [contributor] * len(found)
            for i, j in kept_words(words, found):
                own[i] = owners[j]
            owners = own
            if again[text] > 1:
                known[text] = owners
        words = found
    return owners if texts and _WORD.search(texts[-1]) else []


def surviving_words(articles: DataFrame) -> DataFrame:
    """Words of each article's current text by contributor: ``aid, title, contributor, words``.

    ``articles`` carry each revision's ``text``. Revisions go by ``ts``, then ``rid``, then
    place. Words are separated by spaces, tabs and line breaks and compare exactly. Texts
    without words are passed over; an article whose current text has none gives no rows.
    """
    placed = F.transform("revisions", lambda r, pos: F.struct(r["ts"].alias("ts"), r["rid"].alias("rid"), pos.alias("pos"), r["contributor"].alias("contributor"), r["text"].alias("text")))
    ordered = articles.select("aid", "title", F.array_sort(placed).alias("r")).select("aid", "title", "r.contributor", "r.text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):  # one article's texts at a time
                aid, title, contributors, texts = (column[k].as_py() for column in batch.columns)
                counts = Counter(word_owners(contributors, texts))
                n = len(counts)
                columns = [pa.array([aid] * n, pa.int64()), pa.array([title] * n, pa.string()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["aid", "title", "contributor", "words"])

    return ordered.mapInArrow(find, "aid bigint, title string, contributor string, words bigint")
