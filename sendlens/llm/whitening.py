"""Whitening of embeddings with a covariance that no rounding has touched.

Vectors are whole numbers, so every sum below is exact. The covariance comes from variances
alone: Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b) holds for each pair of dimensions, so tasks
only add up squares, one number per dimension and per pair, and the differences are taken once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_table

WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
#: Components with a smaller share of the largest variance are lost in the rounding of doubles.
LEAST_SHARE = 1e-11


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists of longs as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _roomy(values: np.ndarray, largest: int) -> np.ndarray:
    """The same values, as Python's unbounded integers if results may grow to ``largest``."""
    return values if largest < 1 << 63 else values.astype(object)


def _top(values: np.ndarray) -> int:
    return max(abs(int(values.max())), abs(int(values.min())))


def squares_of_sums(centred: np.ndarray) -> np.ndarray:
    """For each dimension, its sum of squares, then that of its sum with each later dimension."""
    centred = _roomy(centred, 4 * _top(centred) ** 2 * len(centred))
    out = []
    for i in range(centred.shape[1]):
        one, rest = centred[:, i : i + 1], centred[:, i + 1 :]
        out += [(one**2).sum(axis=0), ((one + rest) ** 2).sum(axis=0)]
    return np.concatenate(out).astype(object)


@dataclass
class Whitener:
    """Projects whole-number vectors on the components of the vectors it was fitted to."""

    n: int  # vectors fitted to
    sums: np.ndarray  # per dimension, exact
    directions: np.ndarray  # a column per component, already divided by its standard deviation
    explained: np.ndarray  # share of all variance per component

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, exact."""
        return _roomy(points, 2 * self.n * _top(points) + _top(self.sums)) * self.n - self.sums

    def project(self, offsets: np.ndarray) -> np.ndarray:
        return (offsets / self.n).astype(float) @ self.directions


def covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix (divisor n) of the ``x`` vectors in ``fit``, each entry rounded once.

    Squares are taken around a whole number next to the mean; the rest of the way is made up
    exactly. The driver receives one number per pair of dimensions.
    """
    width = len(sums)
    centre = np.array([s // n for s in sums])
    left = [s - n * (s // n) for s in sums]  # sums around the centre

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = squares_of_sums(_matrix(batch.column("x")) - centre)
                total = found if total is None else total + found
        if total is not None:
            squares = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), squares], ["place", "squares"])

    parts = fit.select("x").mapInArrow(add_up, "place long, squares decimal(38,0)")
    squares = {r.place: int(r.squares) for r in parts.groupBy("place").agg(F.sum("squares").alias("squares")).collect()}
    # n * n times the variance of each dimension, and of the sum of each two.
    places = iter(range(width * (width + 1) // 2))
    spread = {(i, j): n * squares[next(places)] - (left[i] + (left[j] if j > i else 0)) ** 2 for i in range(width) for j in range(i, width)}
    out = np.empty((width, width))
    for (i, j), value in spread.items():
        product = 2 * value if i == j else value - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = product / (2 * n * n)
    return out


def fit_whitener(fit: DataFrame, width: int, components: int) -> Whitener:
    """Components of the vectors in ``fit`` (column ``x``), by falling variance."""
    totals = fit.agg(F.count("*"), *[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(width)]).first()
    n, sums = totals[0], [int(s) for s in totals[1:]]
    values, vectors = np.linalg.eigh(covariance(fit, n, sums))
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > LEAST_SHARE * values[-1]][:components]
    exact = np.array(sums, dtype=np.int64 if max(map(abs, sums)) < 1 << 62 else object)
    return Whitener(n, exact, vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum())


def _identity_error(fit: DataFrame, whitener: Whitener) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    held = len(whitener.explained)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((held, held))
        for batch in batches:
            if batch.num_rows:
                white = whitener.project(whitener.offsets(_matrix(batch.column("x"))))
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(held * held)), pa.array(total.ravel())], ["place", "total"])

    parts = fit.select("x").mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros(held * held)
    for row in parts.collect():
        found[row.place] = row.total / whitener.n
    return float(np.abs(found.reshape(held, held) - np.eye(held)).max())


def whiten(points: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of whole-number vectors: a row per vector and component.

    ``points`` has ``vec_id`` and ``x`` (array of longs without nulls); other columns are ignored.
    The fit takes each distinct vector once, so copies carry no weight. Returned are, beside the
    coordinate, the number ``n`` of distinct vectors, ``deviation`` (the squared distance from the
    mean, times n squared, exact), the component's share of all variance, and how far the whitened
    distinct vectors are from having the identity as covariance.

    Rows keep null and repeated ids. Vectors of another length than most are left out. Directions
    in which nothing varies cannot be whitened and give no rows; so equal vectors alone, empty
    vectors and an empty table give an empty result.
    """
    spark = points.sparkSession
    points = points.select(F.col("vec_id").cast("long"), "x")
    lengths = points.where("x is not null").groupBy(F.size("x").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None or not most.length:
        return spark.createDataFrame([], WHITENED)
    points = points.where(F.size("x") == most.length)
    scratch = Scratch(spark, "whitening")
    fit = scratch.write(points.select("x").distinct())
    whitener = fit_whitener(fit, most.length, components)
    held = len(whitener.explained)
    if not held:
        return spark.createDataFrame([], WHITENED)
    error = _identity_error(fit, whitener)
    scratch.drop(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            offsets = whitener.offsets(_matrix(batch.column("x")))
            wide = _roomy(offsets, _top(offsets) ** 2 * offsets.shape[1])
            deviation = pa.array([Decimal(int(d)) for d in (wide**2).sum(axis=1)], pa.decimal128(38, 0))
            rows = pa.array(np.repeat(np.arange(len(offsets)), held))
            columns = {
                "vec_id": batch.column("vec_id").take(rows),
                "component": pa.array(np.tile(np.arange(1, held + 1, dtype=np.int32), len(offsets))),
                "n": pa.array(np.full(len(rows), whitener.n)),
                "deviation": deviation.take(rows),
                "whitened": pa.array(whitener.project(offsets).ravel()),
                "explained": pa.array(np.tile(whitener.explained, len(offsets))),
                "identity_error": pa.array(np.full(len(rows), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return points.mapInArrow(project, WHITENED)


def whole_steps(vectors: DataFrame, steps: int = 64, zero: int = 1_000_000) -> DataFrame:
    """Vectors in whole steps of 1/``steps``, rounded down, counted from ``zero``.

    Null vectors and those with null, NaN or infinite entries are dropped.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = wide.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return usable.select("vec_id", F.transform("embedding", lambda c: F.floor(c * steps) + F.lit(zero).cast("long")).alias("x"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every usable embedding.

    ``deviation`` is null where it does not fit into a long.
    """
    whitened = whiten(whole_steps(read_table(spark, source_dir, "embeddings")))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as long)"))
