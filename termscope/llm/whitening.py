"""Whiten embeddings along their principal components.

The components are found by subspace iteration with a Chebyshev filter. A block
of directions Q is multiplied by the covariance in distributed passes over the
centred rows (X'XQ), never forming the covariance itself. The Chebyshev
recurrence over these passes keeps the unwanted part of the spectrum small and
lets the wanted part grow. QR and a Rayleigh-Ritz step follow, until the
residuals certify every component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tasks import map_batches

SCALE, SHIFT = 64, 1_000_000
# Entries beyond this size (before scaling) don't fit the exact sums.
LARGEST = float(1 << 24)
BLOCK_ROWS = 4096
# Bytes of vectors that a task reads in each pass. There are many passes, so tasks with few rows would take most of the time.
PASS_BYTES = 4 << 20


class Whitening(NamedTuple):
    """Statistics of the fitted rows and their components, by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # a column each
    variances: np.ndarray
    total: float
    identity_error: float


def fixed_point(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """id and x: the vectors as whole numbers, floor(64 * entry) + 1000000.

    Left out are vectors that are null or empty, hold null, non-finite or huge
    entries (2 ** 24 or more), or have another length than most.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = (embeddings.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("v"))
            .where("size(v) > 0").where(~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("v") == (lengths["n"] if lengths else 0))
    return rows.select("id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _packed(rows: DataFrame) -> DataFrame:
    """Blocks of vectors as binary columns, which each pass reads quickly."""
    def pack(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(part, "x").astype("<i8").tobytes()], pa.binary())], ["block"])

    return map_batches(rows.select("x"), pack, "block binary")


def _summed(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks. Tasks add up their own blocks; Spark adds up the tasks' sums by cell."""
    def add(batches: Iterator[pa.RecordBatch]):
        total = None
        for batch in batches:
            for block in batch.column("block"):
                found = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel(), pa.float64())],
                                             ["cell", "value"])

    cells = map_batches(blocks, add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)])


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean. The difference is taken between whole numbers, so no digits are lost."""
    return (x * count - sums) / count


def _lower_end(times: Callable[[np.ndarray], np.ndarray], dims: int, steps: int, rng: np.random.Generator) -> float:
    """A number just below the smallest variance, from a few Lanczos steps."""
    q = np.linalg.qr(rng.normal(size=(dims, 1)))[0]
    basis, diagonal, beside = [q], [], []
    for _ in range(min(steps, dims)):
        z = times(basis[-1])
        diagonal.append((basis[-1].T @ z).item())
        for _ in range(2):
            for b in basis:
                z = z - b * (b.T @ z)
        beside.append(float(np.linalg.norm(z)))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            beside[-1] = 0.0
            break
        basis.append(z / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_components(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, spare: int = 16,
                       degree: int = 8, tolerance: float = 1e-13, turns: int = 60, seed: int = 11):
    """The ``wanted`` leading eigenvalues and eigenvectors of a covariance given by its products ``times``.

    Each turn filters the block with a Chebyshev polynomial that is small between
    the smallest eigenvalue and the block's own smallest, then takes the Ritz
    pairs. It ends when all wanted residuals are within the tolerance, relative to
    the largest eigenvalue. Raises ArithmeticError if that takes too many turns.
    """
    rng = np.random.default_rng(seed)
    width = min(dims, wanted + spare)
    low = _lower_end(times, dims, 12, rng) if width < dims else 0.0
    block = np.linalg.qr(rng.normal(size=(dims, width)))[0]
    for _ in range(turns):
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if residuals.max() <= tolerance * max(values[0], 0.0):
            return values[:wanted], block[:, :wanted]
        centre, half = (values[-1] + low) / 2, (values[-1] - low) / 2
        if half <= 1e-14 * values[0]:  # nothing is left below the block
            block = np.linalg.qr(product + block * (1e-3 * values[0]))[0]
            continue
        # T(k+1) = 2 y T(k) - T(k-1), scaled at the largest value so that nothing overflows.
        scale = first = half / (values[0] - centre)
        before, now = block, (product - block * centre) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (times(now) - now * centre) * (2 * following / half) - before * (scale * following)
            scale = following
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components have not settled after {turns} turns; residuals up to {residuals.max()}")


def fit(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on each distinct vector x of ``rows`` once; None if there is none.

    Directions without variance are no components, so there may be fewer.
    """
    distinct = rows.select("x").distinct()
    blocks = _packed(distinct).checkpoint()
    size = blocks.agg(F.sum(F.octet_length("block"))).first()[0] or 0
    blocks = blocks.coalesce(size // PASS_BYTES + 1)
    sizes = distinct.agg(F.max(F.size("x"))).first()[0]
    if not sizes:
        return None
    moments = _summed(blocks, sizes, lambda x: np.append((x - SHIFT).sum(0), len(x)))
    count = int(moments[-1])
    sums = moments[:-1].astype(np.int64) + count * SHIFT

    def times(directions: np.ndarray) -> np.ndarray:
        def part(x):
            centred = _centred(x, count, sums)
            return centred.T @ (centred @ directions)
        return _summed(blocks, sizes, part).reshape(directions.shape) / count

    total = float(_summed(blocks, sizes, lambda x: np.array([(_centred(x, count, sums) ** 2).sum()]))[0]) / count
    if total == 0:
        return Whitening(count, sums, np.zeros((sizes, 0)), np.zeros(0), 0.0, 0.0)
    values, vectors = leading_components(times, sizes, min(components, sizes))
    real = values > 1e-12 * total
    values, vectors = values[real], vectors[:, real]
    whiten = vectors / np.sqrt(values)

    def spread(x):
        y = _centred(x, count, sums) @ whiten
        return np.vstack((y.T @ y, y.sum(0)))

    *square, mean = _summed(blocks, sizes, spread).reshape(-1, len(values)) / count
    error = np.abs(np.array(square) - np.outer(mean, mean) - np.eye(len(values))).max()
    return Whitening(count, sums, vectors, values, total, float(error))


def whiten(rows: DataFrame, fitted: Whitening | None) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error of each row (id, x).

    deviation is the exact sum of (n * x - sums) ** 2; null if it doesn't fit in 64 bits.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    kept = len(fitted.variances)
    projection = fitted.components / np.sqrt(fitted.variances)
    shares = fitted.variances / fitted.total if kept else fitted.variances

    def project(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if not batch.num_rows or not kept:
                continue
            apart = _matrix(batch, "x") * fitted.count - fitted.sums
            exact = np.einsum("ij,ij->i", apart, apart)
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(n), kept))),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), n)), pa.array(np.full(n * kept, fitted.count)),
                 pa.array(np.repeat(exact, kept), mask=np.repeat(~fits, kept)),
                 pa.array((apart / fitted.count @ projection).ravel()), pa.array(np.tile(shares, n)),
                 pa.array(np.full(n * kept, fitted.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(rows, project, schema)


def whitened_components(embeddings: DataFrame, components: int = 16, id_column: str = "vec_id",
                        vector_column: str = "embedding") -> DataFrame:
    """Every usable vector along its leading whitened components, a row for each of them.

    Repeated rows are returned as often as they occur, but vectors are fitted once
    however often they occur. See ``fixed_point`` for the rows left out and
    ``whiten`` for the columns. Without any variance there are no components and no rows.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = fixed_point(embeddings, id_column, vector_column)
    return whiten(rows, fit(rows, components))
