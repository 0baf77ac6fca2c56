"""Find benchmark passages in training documents, also with some words replaced.

Texts are compared as words without punctuation and case; scripts that put no spaces
between words count each character as one. A seed is a hash of six words that a mask picks
out of some more in a row; the words between them are ignored, so they may be replaced.
However the replaced words lie, one of the masks in :data:`MASKS` fits between them
somewhere: no leak is missed. Six words are rarely shared by chance, unlike the three or
four that are sure to stand together.

Seeds of the benchmark are joined with those of the documents; every hit gives one way to
lay an item along a document, and the words around the hit are compared place by place.
Enough equal words make a leak.

All of it is DataFrame operations. Documents are never shuffled: their hashes pass by the
benchmark's, which are sent to every task in slices of at most :data:`SLICE_HASHES`, one
pass over the documents for each slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage

#: Words that are compared at a time, and the share of them that must be equal.
WINDOW, SHARE = 20, 0.8

#: Places of the words in a seed. In 12 to 20 words of which 80% are left, one mask always finds all of its own.
MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 3, 5, 7, 8), (0, 2, 3, 8, 9, 10))

#: Most words in the seed of an item that must be there whole.
LONGEST_START = 4

#: Items with fewer words count only if all of them are there: with one replaced they often say something else.
EXACT_BELOW = 12

#: Most benchmark hashes sent to the tasks at a time: some tens of MB.
SLICE_HASHES = 250_000

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[\p{{L}}\p{{M}}\p{{N}}]"


def word_hashes(text: Column) -> Column:
    """Hash of every run of letters and digits, in small letters, and of every character of unspaced scripts."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), lambda word: F.xxhash64(word))


def _seed(words: str, mask: tuple[int, ...]) -> Column:
    return F.xxhash64(F.lit(str(mask)), *[F.get(words, F.col("at") + place) for place in mask])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, overlap, at``: one row for each document and benchmark item it holds.

    Of some 20 words in a row of the item (all words of a shorter item), at least 80%
    must stand in the document at the same distances; of items under 12 words, all.
    ``overlap`` is the largest share found, ``at`` the number of the word in the document
    where the first such stretch starts. Both tables' ids keep their names and types. An
    item of a word or two is found wherever these words are; null and empty texts hold nothing.
    """
    items = benchmark.select(F.col(item).alias("_item"), word_hashes(F.col(text)).alias("_words")).where(F.size("_words") > 0)
    items = items.withColumn("_size", F.least(F.lit(WINDOW), F.size("_words")))
    exact = F.size("_words") < EXACT_BELOW
    items = items.withColumn("_least", F.when(exact, 1.0).otherwise(SHARE))
    lengths = {row[0] for row in items.select("_size").distinct().collect()}
    # An item that must be there whole needs one seed only: its first words.
    whole = {tuple(range(min(n, LONGEST_START))) for n in lengths if n < EXACT_BELOW}
    used = sorted(whole) + (list(MASKS) if not lengths or max(lengths) >= EXACT_BELOW else [])
    placed = []
    for mask in used:
        span = mask[-1] + 1
        if mask in MASKS:
            there = items.where(~exact).select("*", F.explode(F.sequence(F.lit(0), F.size("_words") - span)).alias("at"))
        else:
            there = items.where(exact & (F.least("_size", F.lit(LONGEST_START)) == span)).withColumn("at", F.lit(0))
        start = F.greatest(F.lit(0), F.col("at") + span - WINDOW)
        part = F.slice("_words", start + 1, F.col("at") + WINDOW - start)
        placed.append(there.select("_item", _seed("_words", mask).alias("seed"), (F.col("at") - start).alias("_lead"), "_size", "_least", part.alias("_part")))
    tests = reduce(DataFrame.unionByName, placed)
    shortest = min(mask[-1] + 1 for mask in used)
    reach = 2 * WINDOW - shortest
    tests = stage(tests.distinct(), "benchmark-seeds")
    slices = max(1, -(-tests.count() // SLICE_HASHES))

    sources = docs.select(F.col(key).alias("_doc"), word_hashes(F.col(text)).alias("_text")).where(F.size("_text") >= shortest)
    sources = sources.select("*", F.explode(F.sequence(F.lit(0), F.size("_text") - shortest)).alias("at"))
    sources = sources.select("*", F.explode(F.array(*[_seed("_text", mask) for mask in used])).alias("seed"))
    hits = None
    for k in range(slices):
        found = sources.join(F.broadcast(tests.where(F.pmod(F.col("seed"), F.lit(slices)) == k)), "seed")
        start = F.col("at") - F.col("_lead")
        # Equal words as bits, so that every stretch around the hit is counted in one step.
        equal = [(start + j >= 0) & (F.get("_text", F.greatest(start + j, F.lit(0))) == F.get("_part", F.lit(j))) for j in range(reach)]
        cells = [reduce(Column.__add__, [F.when(e, F.lit(1 << j).cast("bigint")).otherwise(0) for j, e in enumerate(equal[c : c + 60])]) for c in range(0, reach, 60)]
        found = found.select("_doc", "_item", "_size", "_least", start.alias("_start"), F.explode(F.array(F.struct(*[cell.alias(f"_{c}") for c, cell in enumerate(cells)]))).alias("_equal"))
        # Exploded, so that the optimizer does not copy the comparison into every use of its result.
        shares = []
        for first in range(WINDOW - shortest + 1):
            bits = ((1 << WINDOW) - 1) << first
            counts = [F.bit_count(F.col(f"_equal._{c}").bitwiseAND(F.lit(bits >> 60 * c & (1 << 60) - 1).cast("bigint"))) for c in range(len(cells))]
            shares.append(reduce(Column.__add__, counts) / F.col("_size"))
        found = found.select("_doc", "_item", "_least", "_start", F.array(*shares).alias("_shares"))
        found = found.select("_doc", "_item", "_least", F.array_max("_shares").alias("overlap"), "_start", "_shares").where("overlap >= _least")
        begins = F.coalesce(*[F.when(F.get("_shares", F.lit(n)) >= F.col("_least"), F.col("_start") + n) for n in range(len(shares))])
        found = found.select("_doc", "_item", "overlap", begins.alias("at"))
        hits = found if hits is None else hits.unionByName(found)
    return hits.groupBy(F.col("_doc").alias(key), F.col("_item").alias(item)).agg(F.max("overlap").alias("overlap"), F.greatest(F.min("at"), F.lit(0)).alias("at"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Rows without an id stay."""
    leaks = find_leaks(docs, benchmark, key, item, text).select(key).distinct()
    return docs.join(leaks, key, "left_anti")
