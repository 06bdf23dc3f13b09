"""Whitening of vectors: uncorrelated components of variance 1, along the directions of largest variance.

The covariance matrix is never formed, since squaring loses half of the digits.
Tasks reduce their centred rows to triangles by QR, triangles are stacked and
reduced again until one is left, and its singular values and right vectors
(see ``singular``) are the deviations and the directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.singular import right_singular
from marketlens.llm.tables import stored
from marketlens.llm.vectors import components, usable_vectors

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
TRIANGLES_PER_TASK = 64
ROWS_AT_ONCE = 8192


@dataclass
class Whitening:
    """Number of vectors learned from, their sums by position, the directions (columns), their variances and the total one."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors."""
        return centred(x, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number vectors less their mean, rounded once."""
    return (n * x - sums) / n


def _whole(column: pa.Array, length: int, scale: int, shift: int) -> np.ndarray:
    return np.floor(components(column, length) * scale).astype(np.int64) + shift


def _triangle(blocks: Iterator[np.ndarray], length: int) -> np.ndarray:
    """The triangular factor of all blocks stacked."""
    r = np.zeros((0, length))
    for block in blocks:
        for i in range(0, len(block), ROWS_AT_ONCE):
            r = np.linalg.qr(np.vstack([r, block[i:i + ROWS_AT_ONCE]]), mode="r")
    return r


def _position_sums(points: DataFrame, length: int) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(length, np.int64)
        for batch in batches:
            n += batch.num_rows
            sums += batch.column(0).flatten().to_numpy().reshape(-1, length).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(sums), pa.array(np.full(length, n))], ["at", "total", "n"])

    found = points.mapInArrow(add, "at long, total long, n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    rows = found.orderBy("at").collect()  # one row a position
    return (rows[0].n if rows else 0), np.asarray([r.total for r in rows], np.int64)


def fit_whitening(points: DataFrame, length: int, most: int = COMPONENTS) -> Whitening:
    """Learn from all rows of ``points``: one column of whole-number vectors (``array<long>``) of one length.

    Directions are numbered by falling variance; those without variance are
    left out, so a single vector or none gives no direction.
    """
    n, sums = _position_sums(points, length)
    if not n:
        return Whitening(0, sums, np.zeros((length, 0)), np.zeros(0), 0.0)

    def packed(r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["triangle"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(_triangle((centred(b.column(0).flatten().to_numpy().reshape(-1, length), n, sums) for b in batches), length))

    def reduce_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(_triangle((np.frombuffer(r.as_py()).reshape(-1, length) for b in batches for r in b.column(0)), length))

    triangles = stored(points.sparkSession, points.mapInArrow(reduce_rows, "triangle binary"), "triangles")
    left = triangles.count()
    while left > TRIANGLES_PER_TASK:
        left = -(-left // TRIANGLES_PER_TASK)
        triangles = triangles.repartition(left).mapInArrow(reduce_triangles, "triangle binary")
    last = _triangle((np.frombuffer(r.triangle).reshape(-1, length) for r in triangles.collect()), length)
    square = np.zeros((length, length))
    square[:len(last)] = last
    values, directions = right_singular(square, most)
    return Whitening(n, sums, directions, values ** 2 / n, float((square ** 2).sum() / n))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``points`` and the identity matrix."""
    k, length = model.directions.shape[1], len(model.sums)
    if not k:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = model.apply(batch.column(0).flatten().to_numpy().reshape(-1, length))
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "total"])

    sums = np.zeros((k + 1, k))
    for r in points.mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r.i, r.j] = r.total
    mean = sums[k] / model.n
    return float(np.abs(sums[:k] / model.n - np.outer(mean, mean) - np.eye(k)).max())


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances from ``sums``; null where one does not fit into 64 bits."""
    d = n * x - sums
    fits = (d.astype(float) ** 2).sum(axis=1) < 2.0**62
    return pa.array((np.where(fits[:, None], d, 0) ** 2).sum(axis=1), mask=~fits)


def whiten_vectors(table: DataFrame, id_column: str = "vec_id", column: str = "embedding", most: int = COMPONENTS,
                   scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """One row for each usable vector and component: the id column and the result's own ones.

    Components ``c`` become whole numbers ``floor(scale * c) + shift``. Each
    different vector counts once in learning, whatever its number of copies,
    and every row gets its own result. ``component`` counts from 1; ``n`` is
    the number of different vectors; ``deviation`` the sum of squares of ``n``
    times the vector less the sum of all (null if it does not fit into 64
    bits); ``whitened`` the value along the component, in deviations;
    ``explained`` the component's share of the variance; ``identity_error`` the
    largest error of the whitened covariance. Without variance there are no
    components and no rows. See ``usable_vectors`` for the rows left out.
    """
    rows, length = usable_vectors(table, column, lambda _: 2.0**20)
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    points = stored(table.sparkSession, rows.select(whole.alias("x")).distinct(), "distinct-vectors")
    model = fit_whitening(points, length, most)
    error = identity_error(points, model)
    k, explained = len(model.variances), model.variances / (model.total or 1)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k:
                continue
            x = _whole(batch.column(1), length, scale, shift)
            row, total = np.repeat(np.arange(len(x)), k), len(x) * k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(total, model.n)),
                 _deviation(x, model.n, model.sums).take(pa.array(row)), pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(total, error))], [id_column, *names])

    kind = dict(rows.dtypes)[id_column]
    return rows.select(id_column, column).mapInArrow(
        project, f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
