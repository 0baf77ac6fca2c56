"""Whiten embeddings: turn them onto their main directions and give each direction variance 1.

Vectors of whole numbers (:func:`to_steps` makes them) are summed exactly, so the result
doesn't depend on how Spark splits the rows and nothing is lost when the mean is large.
Tasks send one matrix of sums each, whose size follows the vectors' length, not their
number. Eigenvalues and directions come from the exact characteristic polynomial of the
scatter matrix (:mod:`revhist.llm.charpoly`), whose residues Spark tasks work out side
by side. A second pass projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from revhist.functions.lineage import stage
from revhist.llm import charpoly

_EXACT = 1 << 53  # whole numbers below this are exact in a double
_HALF = 26  # bits of the lower part of an entry


def to_steps(vector: Column, steps: int) -> Column:
    """Entries in units of ``1 / steps``, rounded down; null if an entry is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("bigint")))


def _rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and entries of the vectors of each length."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    entries, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        yield at, entries[starts[at][:, None] + np.arange(size)]


def _products(x: np.ndarray) -> np.ndarray:
    """Exact ``x.T @ x`` for entries below 2**52, as Python integers."""
    low = x & ((1 << _HALF) - 1) if np.abs(x).max(initial=0) >> _HALF else x
    high = (x - low) >> _HALF
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    rows = max(1, _EXACT // (1 + int(max(np.abs(low).max(initial=0), np.abs(high).max(initial=0))) ** 2))
    for start in range(0, len(x), rows):
        a, b = low[start : start + rows].astype(float), high[start : start + rows].astype(float)
        total += (a.T @ a).astype(np.int64).astype(object)
        if high.any():
            cross = (a.T @ b).astype(np.int64).astype(object)
            total += ((cross + cross.T) << _HALF) + ((b.T @ b).astype(np.int64).astype(object) << 2 * _HALF)
    return total


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors, their sum and the sum of their products, for each length, entry by entry."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _rows(batch.column(0)):
            x = np.column_stack([np.ones(len(x), dtype=np.int64), x])
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + _products(x)
    for size, total in totals.items():
        values = pa.array([Decimal(v) for v in total.flat], pa.decimal128(38, 0))
        places = pa.array(np.arange(size * size), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, size - 1), pa.int32()), places, values], names=["size", "place", "total"])


def _scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number of rows, their sum, and ``n**2`` times their covariance, for the most frequent length."""
    parts = vectors.select("_vector").mapInArrow(_sums, "size int, place int, total decimal(38,0)")
    found = parts.groupBy("size", "place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
    counts = {r["size"]: int(r["total"]) for r in found if r["place"] == 0}
    if not counts:
        return 0, [], []
    size = max(counts, key=lambda s: (counts[s], s))
    flat = {r["place"]: int(r["total"]) for r in found if r["size"] == size}
    total = [[flat[i * (size + 1) + j] for j in range(size + 1)] for i in range(size + 1)]
    n, sums = total[0][0], total[0][1:]
    return n, sums, [[n * total[i + 1][j + 1] - a * b for j, b in enumerate(sums)] for i, a in enumerate(sums)]


def _polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Characteristic polynomial of the scatter matrix; each task takes some of the primes."""
    primes = charpoly.primes_for(sum(row[i] for i, row in enumerate(matrix)), len(matrix))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            found = charpoly.polynomial_modulo(matrix, [primes[k] for k in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.int64()))], names=["id", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInArrow(residues, "id bigint, residues array<bigint>").collect()
    rows = {r["id"]: r["residues"] for r in found}
    return charpoly.join_residues(np.array([rows[k] for k in range(len(primes))], dtype=object), primes)


def whiten(df: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """One row for each vector and main direction, of which there are ``components`` at most.

    ``vector`` holds whole numbers below 2**52. Rows whose vector is null, empty, has a null
    entry or hasn't the most frequent length are left out; repeated rows count and return
    as often as they occur. Directions without variance give no rows, so a table of equal
    vectors, or an empty one, gives none. Other columns are ignored.

    Returns ``key`` and ``component`` (1 has the greatest variance), ``n`` (vectors),
    ``deviation`` (squared distance from the mean times ``n**2``, exact), ``whitened``
    (distance from the mean along the direction, in standard deviations), ``explained``
    (the direction's share of all variance) and ``identity_error`` (greatest difference
    between the covariance of all ``whitened`` and the unit matrix, measured on the rows).
    """
    spark, whole = df.sparkSession, F.col("_vector")
    vectors = df.select(df[key].alias("_key"), df[vector].alias("_vector"))
    vectors = vectors.where((F.size(whole) > 0) & ~F.exists(whole, lambda x: x.isNull()))
    n, sums, matrix = _scatter(vectors)
    trace = sum(row[i] for i, row in enumerate(matrix))
    roots, directions = charpoly.leading_pairs(matrix, _polynomial(spark, matrix), components) if trace else ([], np.zeros((0, len(sums))))
    deviations = np.array([float(root) ** 0.5 / n for root in roots])
    base = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]  # the mean is base + rest / n
    small_rest, rest_squares = np.array([r / n for r in rest]), sum(r * r for r in rest)
    rest_parts = [np.array([r >> shift & 0xFFFFF for r in rest], dtype=np.int64) for shift in (0, 20, 40)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _rows(batch.column(1)):
                if x.shape[1] != len(base):
                    continue
                x = x - base
                wide = x.astype(object) if np.abs(x).max(initial=0) >> 28 else x
                squares = (wide * wide).sum(1).astype(object)
                across = sum((wide @ part).astype(object) << 20 * k for k, part in enumerate(rest_parts))
                exact = n * n * squares - 2 * n * across + rest_squares
                scores = (x - small_rest) @ directions.T / deviations
                columns = [batch.column(0).take(pa.array(at)), pa.array([Decimal(v) for v in exact], pa.decimal128(38, 0)), pa.array(list(scores), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["_key", "deviation", "scores"])

    schema = vectors.select("_key").schema.add("deviation", DecimalType(38, 0)).add("scores", ArrayType(DoubleType()))
    projected = stage((vectors if roots else vectors.limit(0)).mapInArrow(project, schema), "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("scores")[i], F.col("scores")[j]) - float(i == j)) for i, j in pairs]
    error = projected.agg(reduce(F.greatest, errors)).first()[0] if roots else None
    shares = F.array(*[F.lit(float(root / trace)) for root in roots]).cast("array<double>")
    rows = projected.select("_key", "deviation", F.posexplode("scores").alias("_at", "whitened"))
    return rows.select(
        F.col("_key").alias(key), (F.col("_at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("_at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
