"""Whitening of vectors: the directions in which they vary most, each scaled to unit variance.

The directions are the leading eigenvectors of the covariance matrix.  That matrix is never built: it is
only applied to a few columns at a time, as a centred product over all vectors that Spark computes.  A
Jacobi-Davidson iteration needs nothing else.  It keeps a small subspace, takes the best approximations
in it (Rayleigh-Ritz), and widens it by corrections, which MINRES finds from a few more products for all
approximations at once.  Approximations whose residual has reached double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rillet.session import scratch_path

#: Components are turned into whole numbers, so that their sums are exact.
STEPS_PER_UNIT, OFFSET = 1024, 100_000
#: Vectors that are stored as one block, and products of one correction.
BLOCK_ROWS, INNER_PRODUCTS = 4096, 4
#: Residual, as a share of the largest eigenvalue, that counts as double precision.
PRECISION = 32 * np.finfo(float).eps
#: Directions that vary less than this share of the largest one can't be told from rounding.
FLAT = 1e-12

#: Larger components can't be turned into exact whole numbers.
LARGEST = 2.0 ** 40

_BLOCKS = "vec_ids array<long>, numbers binary"
_WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")


class Whitening(NamedTuple):
    """What whitening needs to know: the ``blocks`` of all vectors, how many they are, the ``total`` of
    each dimension, and per component its direction (a column), variance and share of all variance.
    ``identity_error`` is the largest difference between the covariance of the whitened vectors and the
    identity matrix."""

    blocks: DataFrame
    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Find the leading ``components`` of all vectors.

    Reads ``vec_id`` and ``embedding`` (array of numbers) and ignores other columns.  Each number becomes
    ``floor(1024 * number) + 100000``.  Vectors that are null, hold a null, a non-finite number or one
    beyond ``LARGEST``, or differ in length from most others, are left out.  Equal rows count each time.
    There are fewer components where the vectors are shorter or vary in fewer directions, and none for
    less than two different vectors."""
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usual = (given.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    width = usual["width"] if usual else 0
    path = scratch_path(vectors.sparkSession, "vector-blocks")
    given.where(F.size("vector") == width).mapInArrow(lambda batches: _pack(batches, width), _BLOCKS).write.parquet(path)
    blocks = vectors.sparkSession.read.parquet(path)

    sums = _sum_blocks(blocks, width, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    n, total = (int(sums[0]), sums[1:]) if len(sums) else (0, np.zeros(width, np.int64))
    if n < 2:
        return Whitening(blocks, n, total, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)

    def covariance(columns: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            centred = x - total / n
            return centred.T @ (centred @ columns)
        return _sum_blocks(blocks, width, add, "double").reshape(columns.shape) / n

    values, directions = leading_eigenpairs(covariance, width, components)
    varied = values > FLAT * max(values[0], 1.0)
    values, directions = values[varied], directions[:, varied]

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - total / n
        white = centred @ directions / np.sqrt(values)
        return np.append(white.T @ white, (centred * centred).sum())

    *after, trace = _sum_blocks(blocks, width, spread, "double") / n
    error = np.abs(np.reshape(after, (len(values),) * 2) - np.eye(len(values))).max(initial=0.0)
    return Whitening(blocks, n, total, directions, values, values / max(trace, np.finfo(float).tiny), float(error))


def whiten(fitted: Whitening) -> DataFrame:
    """A row for each vector of the fit and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors in the fit), ``deviation`` (the exact sum over the dimensions of
    ``(n * number - total) ** 2``, null if it needs more than 64 bits), ``whitened`` (the vector's
    distance from the mean along the component, in standard deviations), ``explained`` (the component's
    share of all variance) and ``identity_error``."""
    rest = fitted._replace(blocks=None)
    return fitted.blocks.mapInArrow(lambda batches: _whitened(batches, rest), _WHITENED)


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        good = np.flatnonzero((np.abs(x) < LARGEST).all(axis=1))
        for rows in (good[k:k + BLOCK_ROWS] for k in range(0, len(good), BLOCK_ROWS)):
            numbers = np.floor(STEPS_PER_UNIT * x[rows]).astype(np.int64) + OFFSET
            ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), batch.column(0).take(pa.array(rows)))
            yield pa.record_batch([ids, pa.array([numbers.tobytes()], pa.binary())], ["vec_ids", "numbers"])


def _numbers(block: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


def _sum_blocks(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all blocks: summed in each task, then by Spark place by place, so that
    the driver gets one small array however many tasks there are."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = measure(_numbers(block, width))
                total = part if total is None else total + part
        values = pa.array([] if total is None else total.ravel(), pa.int64() if kind == "long" else pa.float64())
        yield pa.record_batch([pa.array(range(len(values)), pa.int32()), values], ["place", "value"])

    places = (blocks.select("numbers").mapInArrow(add, f"place int, value {kind}")
              .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([row["value"] for row in sorted(places, key=lambda row: row["place"])])


def _whitened(batches: Iterator[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    width, count = fitted.directions.shape
    for batch in batches:
        for ids, block in zip(batch.column(0), batch.column(1)):
            x = _numbers(block, width)
            white = (x - fitted.total / fitted.n) @ fitted.directions / np.sqrt(fitted.variances)
            # Whole numbers wrap around, so the sum is exact wherever it fits in 64 bits.
            apart = fitted.n * x - fitted.total
            deviation = (apart * apart).sum(axis=1)
            large = ((x * float(fitted.n) - fitted.total) ** 2).sum(axis=1) >= 2.0 ** 63
            rows = len(x) * count
            yield pa.record_batch([
                ids.values.take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(rows, fitted.n)),
                pa.array(np.repeat(deviation, count), mask=np.repeat(large, count)), pa.array(white.ravel()),
                pa.array(np.tile(fitted.explained, len(x))), pa.array(np.full(rows, fitted.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """New columns made orthogonal to the known ones and to each other; dependent ones go."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for old in known:
            new = new - old @ (old.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def _corrections(product: Callable, shift: np.ndarray, rhs: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift) t = rhs`` roughly for every column by MINRES, among the columns that are
    orthogonal to ``outside``; each step takes one product for all."""
    def project(x: np.ndarray) -> np.ndarray:
        return x - outside @ (outside.T @ x)

    tiny = np.finfo(float).tiny
    rhs = project(rhs)
    beta = np.linalg.norm(rhs, axis=0) + tiny
    solution, before, step_before, step = (np.zeros_like(rhs) for _ in range(4))
    now, rest = rhs / beta, beta
    cos_before = cos = np.ones_like(beta)
    sin_before = sin = np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(INNER_PRODUCTS):
        image = project(product(now) - shift * now)
        alpha = (now * image).sum(axis=0)
        after = image - alpha * now - beta * before
        beta_after = np.linalg.norm(after, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        size = np.hypot(diagonal, beta_after) + tiny
        step_before, step = step, (now - sin_before * beta * step_before - (sin * alpha + cos_before * cos * beta) * step) / size
        cos_before, sin_before, cos, sin = cos, sin, diagonal / size, beta_after / size
        solution = solution + cos * rest * step
        rest = -sin * rest
        before, now, beta = now, after / (beta_after + tiny), beta_after
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit
    eigenvectors as columns.  ``product`` applies the matrix to the columns of an array."""
    count = min(count, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(1).normal(size=(width, min(width, count + 4))))
    image = product(basis)
    while True:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        wanted = count - len(values)
        basis, image = basis @ turn, image @ turn
        residual = image[:, :wanted] - ritz[:wanted] * basis[:, :wanted]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        whole = basis.shape[1] + locked.shape[1] == width
        done = wanted if whole else int(np.argmin(np.append(size <= PRECISION * max(ritz[0], *values, 0.0), False)))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image = basis[:, done:], image[:, done:]
        if basis.shape[1] > 6 * count:
            basis, image = basis[:, :3 * count], image[:, :3 * count]
        near = basis[:, :wanted - done]
        new = _corrections(product, ritz[done:wanted], -residual[:, done:], np.hstack([locked, near]))
        new = _orthonormal(new, locked, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
