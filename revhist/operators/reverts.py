"""Revisions that restore an earlier text of their article, and who undoes whom.

Revisions go by time, ties by place in the dump. One whose content hash (``sha1``) equals
that of an earlier revision undoes every revision between the latest such one and itself.
Articles come with their revisions nested (``load_articles(..., extra=("sha1",))``), so
nothing is shuffled, and each article's revisions are read once, in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_time_order(revisions: Column) -> Column:
    """Nested revisions by ``ts``, ties by place; each is now ``struct<ts, pos, revision>``."""
    placed = F.transform(revisions, lambda r, pos: F.struct(r["ts"].alias("ts"), pos.alias("pos"), r.alias("revision")))
    # The place decides before the revision itself is ever compared.
    return F.array_sort(placed)


def undone_before(hashes: Sequence[str]) -> Iterator[int]:
    """For each revision, the place of the one that it restores, or its own place if none.

    It undoes all revisions after that place and before itself.
    """
    latest: dict[str, int] = {}
    for place, content in enumerate(hashes):
        yield latest.get(content, place)
        if content:
            latest[content] = place


def count_undoing(contributors: Sequence[str], hashes: Sequence[str]) -> Counter[tuple[str, str]]:
    """How many revisions of one contributor undo at least one of another, for each pair.

    Contributors are kept by their latest revision, so each revision only meets those it undoes.
    """
    counts: Counter[tuple[str, str]] = Counter()
    latest: dict[str, int] = {}
    for place, (contributor, restored) in enumerate(zip(contributors, undone_before(hashes))):
        for other in reversed(latest):
            if latest[other] <= restored:
                break
            if other != contributor:
                counts[contributor, other] += 1
        latest.pop(contributor, None)
        latest[contributor] = place
    return counts


def edit_wars(articles: DataFrame) -> DataFrame:
    """Pairs of contributors who each undid a revision of the other in an article.

    ``contributor`` is the smaller name of the two by code point; ``reverts`` counts its
    revisions that undo at least one by ``rival``, ``rival_reverts`` the reverse. Repeated
    pages are articles of their own.
    """
    ordered = articles.select("aid", "title", in_time_order(F.col("revisions")).alias("r"))
    ordered = ordered.select("aid", "title", F.col("r.revision.contributor").alias("contributors"), F.col("r.revision.sha1").alias("hashes"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for aid, title, contributors, hashes in zip(*(column.to_pylist() for column in batch.columns)):
                counts = count_undoing(contributors, hashes)
                rows += [(aid, title, a, b, n, counts[b, a]) for (a, b), n in list(counts.items()) if a < b and counts[b, a]]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["aid", "title", "contributor", "rival", "reverts", "rival_reverts"])

    return ordered.mapInArrow(find, "aid bigint, title string, contributor string, rival string, reverts bigint, rival_reverts bigint")
