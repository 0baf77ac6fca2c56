"""Groups of documents that share nearly all their word shingles, found exactly.

Each document is the set of its shingles, as 62-bit numbers in one global order: rare
shingles first, the frequent ones last. Two sets that are similar enough must share one of
their first few shingles, so only those (the prefix) meet in a join by shingle. Equal sets
are reduced to one of their documents before.

The order is cut into fragments. For a pair of documents that met, the equal shingles are
counted in every fragment on its own and summed, which gives their similarity exactly.
To keep large groups of near copies from meeting pair by pair, every document is first
compared only with the most typical one it meets; pairs that these links already connect
are left out of the full join. No pair that could add a link to the result is skipped:
bounds on what two sets can still share drop only those that can't be similar.

Frequencies come from counts over all documents. They decide about the order alone, so the
counts may miss shingles that are rare everywhere; the result is the same for any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.components import connected_components
from revhist.functions.lineage import stage
from revhist.llm import words

#: Most shingles that are ordered by frequency (8 bytes each in every task).
FREQUENT = 50_000

#: Shingles counted at a time by a task, and how often one must occur among them.
COUNTED, OFTEN = 2_000_000, 4

#: Most document ids sent to every task to pick the documents to compare (8 bytes each).
SENT_IDS = 2_000_000

_ORDER_BITS, _FRAGMENT_BITS = 62, 60


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 62-bit numbers."""
    for members, data, starts in words.runs(texts, lower=True):
        at, hashes = words.words(data)
        of_row = np.searchsorted(at, starts)
        for k in range(len(members)):
            yield np.unique(words.shingles(hashes[of_row[k] : of_row[k + 1]], width) >> np.uint64(2))


def _count_often(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counts(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times >= OFTEN
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], names=["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for found in shingle_sets(words.strings(batch.column(0)), width):
                sets.append(found)
                size += len(found)
                if size >= COUNTED:
                    yield counts(sets)
                    sets, size = [], 0
        if sets:
            yield counts(sets)

    return count


def frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """At most :data:`FREQUENT` shingles of the one column of ``texts``, the most frequent last."""
    counted = texts.mapInArrow(_count_often(width), "shingle bigint, n bigint")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    return np.array([row.shingle for row in top.collect()][::-1], dtype=np.uint64)


class Order:
    """The global order of shingles: by number, then the frequent ones by frequency."""

    def __init__(self, frequent: np.ndarray) -> None:
        self.place = np.argsort(frequent).astype(np.uint64)
        self.frequent = np.sort(frequent)

    def sort(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.frequent) or not len(shingles):
            return shingles
        at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
        known = self.frequent[at] == shingles
        last = np.sort(self.place[at[known]]) + np.uint64(1 << _ORDER_BITS)
        return np.concatenate([shingles[~known], last])


def prefix_size(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` must be tried to meet every similar set."""
    return n + (-percent * n) // 100 + 1


def _describe(width: int, percent: int, order: Order) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, prefixes = [], [], [], []
            for found in shingle_sets(words.strings(batch.column(1)), width):
                sizes.append(len(found))
                first.append(int(found.sum().view(np.int64)))
                second.append(int(words.mix(found).sum().view(np.int64)))
                prefixes.append(order.sort(found)[: prefix_size(len(found), percent) if len(found) else 0].view(np.int64))
            stops = np.concatenate(([0], np.cumsum([len(x) for x in prefixes]))).astype(np.int32)
            values = pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.ListArray.from_arrays(pa.array(stops), values)],
                names=["id", "n", "first", "second", "prefix"],
            )

    return describe


def _cut(width: int, order: Order) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets, sizes, fragments, values = [], [], [], [], []
            for row, found in enumerate(shingle_sets(words.strings(batch.column(1)), width)):
                sorted_ = order.sort(found)
                number = (sorted_ >> np.uint64(_FRAGMENT_BITS)).astype(np.int64)
                for fragment in np.unique(number).tolist():
                    rows.append(row)
                    sets.append(int(found.sum().view(np.int64)))
                    sizes.append(len(found))
                    fragments.append(fragment)
                    values.append(sorted_[number == fragment].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(values, pa.list_(pa.int64()))],
                names=["id", "set", "n", "fragment", "shingles"],
            )

    return cut


def _needed(a: str | Column, b: str | Column, percent: int) -> Column:
    """Fewest equal shingles of two similar sets of sizes ``a`` and ``b``."""
    both = (F.col(a) if isinstance(a, str) else a) + (F.col(b) if isinstance(b, str) else b)
    return F.ceil(both * percent / (100 + percent) - 1e-9)


def _is_rare(shingle: Column) -> Column:
    return shingle < (1 << _ORDER_BITS)


def _could_link(a: str, b: str, percent: int) -> Column:
    """False if bounds on the equal shingles of two sets rule a link out.

    A shingle that only one prefix holds is in no set whose prefix goes beyond it. So the
    set whose prefix ends first shares none of its lone shingles, and a set shares none of
    its lone rare ones with a set whose prefix reaches into the frequent ones.
    """
    need = _needed(f"{a}.n", f"{b}.n", percent)
    fits = F.least(f"{a}.n", f"{b}.n") >= need
    for x, y in ((a, b), (b, a)):
        lone = F.when(F.col(f"{x}.end") <= F.col(f"{y}.end"), F.col(f"{x}.alone")).when(_is_rare(F.col(f"{y}.end")), 0).otherwise(F.col(f"{x}.alone_rare"))
        fits = fits & (F.col(f"{x}.n") - lone >= need)
    return fits


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int, order: Order) -> DataFrame:
    """``a, b`` of the ``pairs`` that are similar, by counts per fragment.

    Rows that repeat an id and its text count once; each text of an id is compared on its own.
    """
    pairs = stage(pairs.select("a", "b"), "candidate-pairs")
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    ids = stage(ids, "candidate-ids")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    kind = docs.schema["id"].dataType.simpleString()
    parts = docs.join(ids, "id", "left_semi").mapInArrow(_cut(width, order), f"id {kind}, set bigint, n bigint, fragment int, shingles array<bigint>")
    parts = stage(parts, "fragments")
    if pairs.count() <= SENT_IDS // 4:
        pairs = F.broadcast(pairs)  # two ids each; then only one side's fragments move
    left = parts.select(F.col("id").alias("a"), F.col("set").alias("sa"), F.col("n").alias("na"), "fragment", F.col("shingles").alias("x"))
    right = parts.select(F.col("id").alias("b"), F.col("set").alias("sb"), F.col("n").alias("nb"), "fragment", F.col("shingles").alias("y"))
    two = ["a", "sa", "na", "b", "sb", "nb"]
    counts = pairs.join(left, "a").join(right, ["b", "fragment"]).select(*two, "fragment", F.size(F.array_intersect("x", "y")).alias("equal"))
    total = counts.groupBy(*two, "fragment").agg(F.max("equal").alias("equal")).groupBy(*two).agg(F.sum("equal").alias("equal"))
    return total.where(F.col("equal") * 100 >= (F.col("na") + F.col("nb") - F.col("equal")) * percent).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row per row of ``docs``.

    A document's set holds its distinct shingles of ``width`` words, A-Z in small letters;
    a text with fewer words is one shingle. Two documents are linked when their equal
    shingles are at least ``percent`` of all shingles of the two. ``component_id`` is the
    smallest id that links reach, the document's own included. Null and empty texts have no
    shingles and no links. Rows without an id have no component; rows that repeat an id
    are one document with the links of all of them.
    """
    source = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    order = Order(frequent_shingles(source.select("text"), width))
    sets = stage(source.mapInArrow(_describe(width, percent, order), f"id {kind}, n bigint, first bigint, second bigint, prefix array<bigint>"), "shingle-sets")
    known = sets.where("n > 0 and id is not null")

    classes = known.groupBy("n", "first", "second").agg(F.min(F.struct("id", "prefix")).alias("one"))
    classes = stage(classes.select("n", "first", "second", "one.*"), "distinct-sets")
    copies = known.join(classes.select("n", "first", "second", F.col("id").alias("one")), ["n", "first", "second"]).where("id <> one").select(F.col("id").alias("a"), F.col("one").alias("b"))

    # Shingles that occur in one prefix only lead nowhere.
    followed = F.transform("prefix", lambda shingle, at: F.struct(shingle.alias("shingle"), F.get("prefix", at - 1).alias("before")))
    meeting = classes.select("id", F.posexplode(followed).alias("at", "s")).select("id", "at", "s.*")
    counted = meeting.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("any")).where("times > 1")
    shared = stage(meeting.join(counted.select("shingle"), "shingle"), "shared-shingles")
    # alone: prefix shingles that no other prefix holds; rest: shingles behind the prefix.
    facts = classes.join(shared.groupBy("id").agg(F.count(F.lit(1)).alias("met"), F.count_if(_is_rare(F.col("shingle"))).alias("met_rare")), "id")
    size, rare = F.size("prefix"), F.size(F.filter("prefix", _is_rare))
    facts = facts.select(
        "id", "n", F.element_at("prefix", -1).alias("end"), (size - F.col("met")).alias("alone"), (rare - F.col("met_rare")).alias("alone_rare"), (F.col("n") - size).alias("rest")
    )
    facts = stage(facts, "set-facts")

    rows = shared.join(facts, "id")
    typical = rows.groupBy("shingle").agg(F.min(F.struct("alone", "id", "n", "end", "alone_rare")).alias("t"))
    near = rows.alias("a").join(typical.select("shingle", "t.*").alias("b"), "shingle").where((F.col("a.id") != F.col("b.id")) & _could_link("a", "b", percent))
    near = near.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    best = near.groupBy("a").agg(F.max(F.struct("met", "b")).alias("t")).select("a", "t.b")
    links = stage(_similar(best, source, width, percent, order), "links")

    groups = stage(connected_components(links), "linked-groups")
    rows = rows.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    rows = stage(rows.join(open_, "shingle"), "open-shingles")
    apart = (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    # Two similar sets differ so little that their first equal shingle comes early in both.
    need = _needed("a.n", "b.n", percent)
    early = (F.col("a.at") + need <= F.col("a.n")) & (F.col("b.at") + need <= F.col("b.n"))
    # Where the shingles before are equal too, the two have met there already.
    begins = ~F.coalesce(F.col("a.before") == F.col("b.before"), F.lit(False))
    met = rows.alias("a").join(rows.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & apart & begins & early & _could_link("a", "b", percent))
    rest = F.when(F.col("a.end") <= F.col("b.end"), F.col("a.rest")).otherwise(F.col("b.rest"))
    met = stage(met.select(F.col("a.id").alias("a"), F.col("a.n").alias("na"), F.col("b.id").alias("b"), F.col("b.n").alias("nb"), rest.alias("rest")).distinct(), "met-pairs")
    prefixes = classes.select(F.col("id").alias("a"), F.col("prefix").alias("x")), classes.select(F.col("id").alias("b"), F.col("prefix").alias("y"))
    met = met.join(prefixes[0], "a").join(prefixes[1], "b").where(F.size(F.array_intersect("x", "y")) + F.col("rest") >= _needed("na", "nb", percent))
    more = _similar(met, source, width, percent, order)

    joined = connected_components(copies.unionByName(links).unionByName(more))
    found = sets.select("id", "n").join(joined.withColumnRenamed("node", "id"), "id", "left")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each similar group.

    Documents without text or without an id all stay.
    """
    groups = similar_groups(docs, key, text, width, percent)
    others = groups.where(F.col("component_id") != F.col(key)).select(key).distinct()
    return docs.join(others, key, "left_anti")
