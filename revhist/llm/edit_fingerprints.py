"""Fingerprints whose likeness follows the edit distance of texts.

A walk goes through a text and at each step either stays at its character or moves to the
next. Which of the two is drawn at random from the step and the character, with the same
draws for all texts. Where texts are equal, walks that once meet stay together; after an
edit they soon meet again, as different characters move them at different steps. So texts
a few edits apart look alike step by step: their edit distance has become a Hamming
distance.

A fingerprint samples that walk at fixed steps, one hexadecimal digit for the characters
just ahead. Each doubling of the number of steps is sampled equally often, which lets texts of
any length be compared; likeness weighs the samples by the steps that they stand for. To
find similar texts, some of the digits are drawn for each of several bands, texts that agree
in a band are candidates, and their whole fingerprints are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revhist.llm.words import mix

#: Samples from each doubling of the walk's steps.
SAMPLES = 64
_ABSENT, _END = 16, 255

#: Draws repeat after this many steps. A walk moves on at three of four steps.
_PERIOD = 8192
_draws = (mix(np.arange(_PERIOD * 256, dtype=np.uint64) + np.uint64(7)) & np.uint64(3) != 0).astype(np.int64).reshape(_PERIOD, 256)
_draws[:, _END] = 0


def sampled_steps(limit: int) -> np.ndarray:
    """The sampled steps below ``limit``: all of the first ones, then some of each doubling."""
    steps = [np.arange(SAMPLES)]
    start = SAMPLES
    while start < limit:
        order = np.argsort(mix(np.arange(start, 2 * start, dtype=np.uint64)))
        steps.append(start + np.sort(order[:SAMPLES]))
        start *= 2
    return np.concatenate(steps)


def walk(texts: list[str]) -> np.ndarray:
    """One row per text with the digit (0 to 15) of every sample; 16 after the text's end."""
    codes = [np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for text in texts]
    order = np.argsort([-len(x) for x in codes], kind="stable")
    starts, flat, size = np.zeros(len(texts), dtype=np.int64), [], 0
    for k in order:
        starts[k] = size
        flat.append(((codes[k] ^ (codes[k] >> 8) * 31) % _END).astype(np.uint8))
        flat.append(np.full(4, _END, np.uint8))
        size += len(codes[k]) + 4
    symbols = np.concatenate(flat) if flat else np.zeros(0, np.uint8)
    longest = max(map(len, codes), default=0)
    steps = sampled_steps(2 * longest + 1)
    out = np.full((len(texts), len(steps)), _ABSENT, dtype=np.uint8)
    active = order[: int(sum(len(x) > 0 for x in codes))]
    at, step, sample = starts[active], 0, 0
    while len(active):
        if sample < len(steps) and step == steps[sample]:
            here = symbols[at]
            alive = here != _END
            if not alive.all():
                active, at, here = active[alive], at[alive], here[alive]
            ahead = here * np.uint32(0x9E3779B1) ^ symbols[at + 1] * np.uint32(0x85EBCA77) ^ symbols[at + 2] * np.uint32(0xC2B2AE3D)
            out[active, sample] = (ahead * np.uint32(0x27D4EB2F)) >> np.uint32(28)
            sample += 1
        elif sample == len(steps):
            break
        at += _draws[step % _PERIOD][symbols[at]]
        step += 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of steps at which two walks agree, row by row, less what chance would give."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1])), constant_values=_ABSENT) for x in (a, b))
    weight = np.ones(width)
    for k in range(SAMPLES, width, SAMPLES):
        weight[k : k + SAMPLES] = 2.0 ** (k // SAMPLES - 1)
    present = ((a != _ABSENT) | (b != _ABSENT)) @ weight
    equal = ((a == b) & (a != _ABSENT)) @ weight
    share = np.divide(equal, present, out=np.ones(len(a)), where=present > 0)
    return np.clip((share - 1 / 16) / (15 / 16), 0.0, 1.0)


def to_text(walks: np.ndarray) -> list[str]:
    digits = np.frombuffer(b"0123456789abcdef ", dtype=np.uint8)[walks]
    return [row.tobytes().decode("ascii").rstrip() for row in digits]


def from_text(prints: list[str]) -> np.ndarray:
    width = max(map(len, prints), default=0)
    raw = "".join(x.ljust(width, "g") for x in prints).encode("ascii")
    codes = np.frombuffer(raw, dtype=np.uint8).reshape(len(prints), width)
    return np.where(codes < 58, codes - 48, codes - 87).astype(np.uint8)


def add_fingerprints(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with a ``fingerprint`` for each text; empty for null and empty texts."""

    @F.pandas_udf("string")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(to_text(walk(texts.tolist())))

    return docs.withColumn(fingerprint, of_texts(F.coalesce(docs[text], F.lit(""))))


def similar_texts(queries: DataFrame, docs: DataFrame, key: str = "doc_id", least: float = 0.8, bands: int = 24, digits: int = 5) -> DataFrame:
    """``query_id, doc_id, near``: documents whose likeness to a query is at least ``least``.

    Both tables hold ``key`` and ``fingerprint``. A band takes ``digits`` digits from the
    last full doubling of the shorter of two walks, so each fingerprint enters with its last
    three doublings. Shorter ones enter with the bands that they fill and with their whole value,
    so equal ones always meet. Empty fingerprints are like nothing. Recall is high, not complete.
    """
    places = [[int(x) for x in np.argsort(mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(1000 * band)))[:digits]] for band in range(bands)]

    def banded(table: DataFrame, name: str) -> DataFrame:
        last = F.floor(F.length("fingerprint") / SAMPLES)
        level = F.explode(F.sequence(F.greatest(last - 3, F.lit(0)), F.greatest(last - 1, F.lit(0))))
        cut = table.where(F.length("fingerprint") > 0).select(F.col(key).alias(name), "fingerprint", level.alias("level"))
        keys = [F.when(F.length("fingerprint") > F.col("level") * SAMPLES + max(chosen), F.xxhash64("level", F.lit(band), *[F.substring("fingerprint", F.col("level") * SAMPLES + place + 1, F.lit(1)) for place in chosen])) for band, chosen in enumerate(places)]
        whole = F.when(F.length("fingerprint") < SAMPLES, F.xxhash64("fingerprint"))
        return cut.select(name, F.explode(F.array(*keys, whole)).alias("band")).where("band is not null")

    met = banded(queries, "query_id").join(banded(docs, "found_id"), "band").where("query_id <> found_id").select("query_id", "found_id").distinct()
    left = queries.select(F.col(key).alias("query_id"), F.col("fingerprint").alias("a"))
    right = docs.select(F.col(key).alias("found_id"), F.col("fingerprint").alias("b"))

    @F.pandas_udf("double")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(from_text(a.tolist()), from_text(b.tolist())))

    scored = met.join(left, "query_id").join(right, "found_id").select("query_id", F.col("found_id").alias(key), near("a", "b").alias("near"))
    return scored.where(F.col("near") >= least)


class _Neighbours:
    """Stretches of the id order: each is one sorted group, ended by the next one's first row."""

    def __init__(self, ids: DataFrame, parts: int) -> None:
        cuts = ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
        self.cuts = np.unique(np.array(cuts, dtype=float))
        firsts = ids.groupBy(self.part(F.col("id")).alias("part")).agg(F.min("id").alias("id")).collect()
        self.firsts = sorted((row.part, row.id) for row in firsts)

    def part(self, column):
        cuts = self.cuts

        @F.pandas_udf("int")
        def place(ids: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts, ids.to_numpy().astype(float), side="right").astype(np.int32))

        return place(column)

    def before(self, column):
        """The part that a row must also be sent to, as its end, if it is the first of its own."""
        previous = {first: self.firsts[k - 1][0] for k, (_, first) in enumerate(self.firsts)}

        @F.pandas_udf("int")
        def place(ids: pd.Series) -> pd.Series:
            return pd.Series([previous.get(x) for x in ids.tolist()], dtype="Int32")

        return place(column)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part, end and id: every row meets the one after it."""
    held: tuple | None = None
    for batch in batches:
        rows = [*([held] if held else []), *zip(*(column.to_pylist() for column in batch.columns))]
        held = rows[-1]
        pairs = [(k, k + 1) for k in range(len(rows) - 1) if not rows[k][1] and rows[k][0] == rows[k + 1][0]]
        if not pairs:
            continue
        texts = [row[4] for row in rows]
        edited = [texts[a][: len(texts[a]) - len(texts[a]) // 4] + texts[b][: len(texts[a]) // 4] for a, b in pairs]
        walks = walk([*texts, *edited])
        own, next_, changed = walks[[a for a, _ in pairs]], walks[[b for _, b in pairs]], walks[len(texts) :]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([rows[a][3] for a, _ in pairs], batch.column(3).type),
                pa.array([len(texts[a]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array(to_text(own)),
                pa.array(to_text(changed)),
                pa.array(likeness(own, changed)),
                pa.array(likeness(own, next_)),
            ],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last quarter replaced by the next one's start.

    Texts follow each other by ascending integer ``key`` (null first, equal keys by text), and
    the first follows the last. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, the last two being the likeness to the
    edited text and to the next one. Null texts count as empty; two empty texts are alike.
    """
    order = F.coalesce(docs[key].cast("bigint"), F.lit(-(1 << 63)))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    neighbours = _Neighbours(docs.select(order.alias("id")), parts)
    rows = docs.select(order.alias("order"), docs[key].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.select("*", neighbours.part(F.col("order")).alias("own"), neighbours.before(F.col("order")).alias("before"))
    places = F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("ends")), F.struct(F.col("before").alias("part"), F.lit(True).alias("ends")))
    sent = rows.select(F.explode(places).alias("p"), "order", "id", "text").where("p.part is not null").select("p.*", "order", "id", "text")
    sorted_ = sent.repartition(parts, "part").sortWithinPartitions("part", "ends", "order", "text")
    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return sorted_.mapInArrow(_compare, schema).withColumnRenamed("doc_id", key)
