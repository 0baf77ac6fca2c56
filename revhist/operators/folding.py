"""Apply a caller's own function to all revisions of each year, in parts that merge.

A function over a whole group needs the group in one place. One that comes in four parts
does not: tasks fold the revisions they hold into one small state for each year, and only
states are shuffled and merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revhist.functions.times import year_in

_STATES = "year int, state binary"


class Revision(NamedTuple):
    """What a function sees of a revision; ``ts`` is in UTC."""

    rid: int
    contributor: str
    ts: datetime


@dataclass(frozen=True)
class Fold:
    """A function over any number of revisions, which may come in any order and split.

    ``start`` makes an empty state, ``update`` returns it with one more revision, ``merge``
    returns two as one, and ``finish`` gives a state's whole number.
    """

    start: Callable[[], Any]
    update: Callable[[Any, Revision], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], int]


def _states(states: dict[int, Any]) -> pa.RecordBatch:
    packed = [cloudpickle.dumps(state) for state in states.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(states), pa.int32()), pa.array(packed, pa.binary())], names=["year", "state"])


def fold_by_year(revisions: DataFrame, fold: Fold, zone: str = "UTC") -> DataFrame:
    """``year, result`` of ``fold`` over the revisions of each year in ``zone``.

    States of a year are merged in groups first, so that no task gets one from every other.
    """
    rows = revisions.select(year_in(F.col("ts"), zone).alias("year"), "rid", "contributor", F.unix_micros("ts").alias("micros"))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[int, Any] = {}
        for batch in batches:
            for year, rid, contributor, micros in zip(*(column.to_pylist() for column in batch.columns)):
                ts = datetime.fromtimestamp(micros // 1_000_000, timezone.utc).replace(microsecond=micros % 1_000_000)
                states[year] = fold.update(states[year] if year in states else fold.start(), Revision(rid, contributor, ts))
        yield _states(states)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[int, Any] = {}
        for batch in batches:
            for year, packed in zip(*(column.to_pylist() for column in batch.columns)):
                state = pickle.loads(packed)
                states[year] = fold.merge(states[year], state) if year in states else state
        yield _states(states)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merge(batches):
            results = [fold.finish(pickle.loads(packed)) for packed in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(results, pa.int64())], names=["year", "result"])

    parts = rows.mapInArrow(update, _STATES).withColumn("part", F.spark_partition_id() % 64)
    merged = parts.repartition("year", "part").select("year", "state").mapInArrow(merge, _STATES)
    return merged.repartition("year").mapInArrow(finish, "year int, result bigint")


def _add(counts: list[int], revision: Revision) -> list[int]:
    counts[revision.ts.hour] += 1
    return counts


#: The UTC hour in which most revisions were made, the smallest of several.
BUSIEST_HOUR = Fold(
    start=lambda: [0] * 24,
    update=_add,
    merge=lambda a, b: [x + y for x, y in zip(a, b)],
    finish=lambda counts: counts.index(max(counts)),
)
