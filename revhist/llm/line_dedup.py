"""Delete passages that repeat word for word across documents, wherever in a line they stand.

A passage is a run of at least ``min_words`` words, however it is broken into lines. It
repeats if each window of ``min_words`` words in it also stands at an earlier place.

Texts are winnowed: the shorter run of words with the smallest hash in a window is its
fingerprint. Equal windows have equal fingerprints, and neighbours mostly share theirs, so
a text has one fingerprint for some ten words. Those that occur again are marked in a bit
table; a bit that was set for another one costs time, never a passage.

Places that share a fingerprint are then joined. Most of them agree in all the words around
it, as far as windows with that fingerprint reach, and one row for each place settles those
windows at once. Only where the words around a fingerprint differ from place to place, as
at both ends of a passage, is the match extended word by word: the windows there are
compared one by one, for one place of each kind of surroundings.

Of equal windows the first one, by document id and word, stays; the words of the later ones
are deleted. Together these windows cover a repeated passage to its last word on both
sides, whichever documents share which part of it.

Only hashes are exchanged between tasks; the texts are moved once, to meet the words to
delete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revhist.functions.lineage import stage
from revhist.llm import words

#: Most bits of the table of repeated fingerprints (64 MB). It has 16 for each up to there.
MOST_BITS = 1 << 29

_BLANK = b" \t\n\x0b\x0c\r"


def fingerprints(hashes: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first window and number of windows of each stretch that shares one.

    ``ends`` has for every word where its text ends; no window reaches beyond.
    """
    width = (min_words + 1) // 2
    if len(hashes) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, covered, span = words.long_shingles(hashes, width), 1, min_words - width + 1
    while covered < span:
        step = min(covered, span - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    at = np.flatnonzero(np.arange(len(least)) + min_words <= ends[: len(least)])
    prints = least[at].view(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (prints[1:] != prints[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    return prints[first], at[first], np.diff(np.append(first, len(at)))


def _texts(column: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, word hashes, and for each row and word where its text starts and ends."""
    for members, data, starts in words.runs(words.strings(column)):
        at, hashes = words.words(data)
        bounds = np.searchsorted(at, starts)
        yield members, hashes, bounds, np.repeat(bounds[1:], np.diff(bounds))


def _select(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _, ends in _texts(batch.column(0)):
                prints, _, sizes = fingerprints(hashes, ends, min_words)
                # A stretch longer than a window can reach holds its fingerprint more than once.
                yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(np.where(sizes > min_words // 2 + 1, 2, 1))], names=["print", "n"])

    return select


def _is_marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values & (64 * len(table) - 1)
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1


_PLACES = "content bigint, place bigint, print bigint, around bigint, start int, size int"


def _places(min_words: int, shared: np.ndarray, differing: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every place with a shared fingerprint, or each window at the places marked in ``differing``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column(1).to_numpy()
            for members, hashes, bounds, ends in _texts(batch.column(2)):
                prints, first, sizes = fingerprints(hashes, ends, min_words)
                marked = _is_marked(shared, prints)
                prints, first, sizes = prints[marked], first[marked], sizes[marked]
                row = np.searchsorted(bounds, first, side="right") - 1
                content, start = contents[row + members.start], first - bounds[row]
                place = words.mix(content.view(np.uint64) + words.mix(start.astype(np.uint64))).view(np.int64)
                if differing is None:
                    around = words.spans(hashes, first, first + sizes + min_words - 1).view(np.int64)
                    columns = [content, place, prints, around, start.astype(np.int32), sizes.astype(np.int32)]
                    names = ["content", "place", "print", "around", "start", "size"]
                else:
                    marked = _is_marked(differing, place)
                    first, sizes, row = first[marked], sizes[marked], np.repeat(row[marked], sizes[marked])
                    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    window = words.spans(hashes, at, at + min_words).view(np.int64)
                    columns, names = [contents[row + members.start], window, (at - bounds[row]).astype(np.int32)], ["content", "window", "start"]
                ids = batch.column(0).take(pa.array(row + members.start))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["id", *names])

    return places


def _marked(values: DataFrame) -> np.ndarray:
    """A table of bits, set at the last digits of each value of the only column."""
    size, value = 1 << 10, values.columns[0]
    while size < min(MOST_BITS, 16 * values.count()):
        size *= 2
    bit = F.col(value).bitwiseAND(F.lit(size - 1))
    cells = values.select(F.shiftright(bit, 6).alias("cell"), F.expr(f"shiftleft(1L, cast({value} & 63 as int))").alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(size // 64, dtype=np.int64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``id, content, start, size``: stretches of windows of ``min_words`` words that repeat earlier ones.

    ``content`` is a hash of the document's text, so rows with one id and several texts
    don't mix; ``start`` is the number of the first window's first word, and ``size`` the
    number of windows, one from each word on. A window doesn't repeat one that it overlaps.
    Null and empty texts have no windows.
    """
    source = docs.where(docs[text] != "").select(docs[key].alias("id"), F.xxhash64(docs[text]).alias("content"), docs[text].alias("text"))
    found = source.select("text").mapInArrow(_select(min_words), "print bigint, n bigint")
    shared = _marked(stage(found.groupBy("print").agg(F.sum("n").alias("n")).where("n > 1").select("print"), "shared-prints"))
    id_field = source.schema["id"]
    # Stored, so that Spark can split the rows of a very frequent passage in the join.
    places = stage(source.mapInArrow(_places(min_words, shared), StructType([id_field, *StructType.fromDDL(_PLACES)])), "passage-places")
    first = F.min(F.struct("id", "content", "start", "place")).alias("first")
    kinds = stage(places.groupBy("around").agg(first, F.min("print").alias("print"), F.max("size").alias("size"), F.count("*").alias("n")), "passage-kinds")

    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content"))
    repeated = places.join(kinds.where("n > 1").select("around", "first"), "around").where(~same | (F.col("start") > F.col("first.start")))
    repeated = stage(repeated.select("id", "content", "start", "size", "print", "place", (same & (F.col("start") < F.col("first.start") + min_words)).alias("overlaps")), "passage-repeats")

    # A long stretch holds its fingerprint more than once and may repeat itself.
    overlapping = repeated.where("overlaps").select("print", "place")
    differing = kinds.groupBy("print").agg(F.count("*").alias("n"), F.max("size").alias("size")).where((F.col("n") > 1) | (F.col("size") > min_words // 2 + 1))
    differing = differing.select("print").unionByName(overlapping.select("print")).distinct()
    compared = kinds.select("print", "first.place").join(differing, "print", "left_semi").select("place").unionByName(overlapping.select("place"))
    schema = StructType([id_field, *StructType.fromDDL("content bigint, window bigint, start int")])
    near = stage(source.mapInArrow(_places(min_words, shared, _marked(stage(compared, "differing-places"))), schema), "near-windows")
    first = near.groupBy("window").agg(F.min(F.struct("id", "content", "start")).alias("first"), F.count("*").alias("n"))
    first = stage(first.where("n > 1").select("window", "first"), "first-windows")
    windows = near.join(first, "window").where(~same | (F.col("start") >= F.col("first.start") + min_words))
    return repeated.where("not overlaps").select("id", "content", "start", "size").unionByName(windows.select("id", "content", "start", F.lit(1).alias("size")))


def without_words(text: str, starts: np.ndarray, min_words: int) -> tuple[str, int]:
    """``text`` without the windows at ``starts``, and how many lines that shortened or removed.

    Lines that lose all their words go with their line break, others keep it.
    """
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8)
    at, breaks = np.append(words.words(data)[0], len(raw)).tolist(), np.flatnonzero(words.NEWLINE[data])
    starts = np.unique(starts)
    new = np.flatnonzero(np.diff(starts) > min_words)

    def end(word: int) -> int:
        return at[word] + len(raw[at[word] : at[word + 1]].rstrip(_BLANK))

    kept, done, count, counted = [], 0, 0, -1
    for a, b in zip(starts[np.append(0, new + 1)].tolist(), (starts[np.append(new, len(starts) - 1)] + min_words).tolist()):
        start, stop = at[a], at[b]
        low, high = np.searchsorted(breaks, [start, at[b - 1]]).tolist()
        count += high - max(low, counted + 1) + 1
        counted = high
        line = int(breaks[low - 1]) + 1 if low else 0
        whole = a == 0 or at[a - 1] < line
        after = raw.find(b"\n", end(b - 1), stop)
        if after >= 0:
            start, stop = (line, after + 1) if whole else (end(a - 1), after)
        elif stop == len(raw):
            start = max(line - 1, 0) if whole else end(a - 1)
        kept.append(raw[done:start])
        done = stop
    kept.append(raw[done:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), count


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, count: str = "n_deleted") -> DataFrame:
    """``docs`` with later repeats of passages deleted and the number of lines they stood in in ``count``.

    Passages are deleted to the word: lines that held more keep the rest. Every row stays,
    with all columns; a text may end up empty, a null text stays null. Documents count as
    earlier by ``key`` (null first). Rows that repeat both id and text are treated alike. A
    column that is already called ``count`` is replaced.
    """
    gone = repeated_windows(docs, key, text, min_words).groupBy("id", "content").agg(F.collect_list(F.struct("start", "size")).alias("_starts"))
    kept = [c for c in docs.columns if c not in (text, count)]
    # The row is one column of its own, so its names can't clash with those used here.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(docs[text]).alias("hash"))
    joined = rows.join(gone.hint("shuffle_hash"), F.col("row")[key].eqNullSafe(F.col("id")) & (F.col("hash") == F.col("content")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts, stretches = batch.columns
            changed = pc.is_valid(stretches)
            counts, new = np.zeros(len(batch), dtype=np.int64), []
            for row, text, found in zip(np.flatnonzero(changed), words.strings(texts.filter(changed)), stretches.filter(changed).to_pylist()):
                windows = np.concatenate([np.arange(x["start"], x["start"] + x["size"]) for x in found])
                left, counts[row] = without_words(text, windows, min_words)
                new.append(left)
            yield pa.RecordBatch.from_arrays([*others, pc.replace_with_mask(texts, changed, pa.array(new, texts.type)), pa.array(counts)], names=names)

    schema = docs.select(*[docs[c] for c in kept], docs[text]).schema.add(count, "long")
    names = schema.names
    values = [F.col("row")[c].alias(f"value{k}") for k, c in enumerate([*kept, text])]
    return joined.select(*values, "_starts").mapInArrow(cut, schema)
