"""Whitening of embeddings: uncorrelated components of equal variance.

Embeddings are first held as whole numbers (:func:`fixed_point`), so that sums over
all rows are exact and do not depend on how rows are dealt over tasks.

Each task reduces its centred rows, block by block, to the triangular factor of their
QR decomposition; factors are merged in the same way.  The last one, as small as the
covariance matrix, is decomposed on the driver (:mod:`eventscope.llm.bidiagonal`).  The
covariance matrix itself, which would halve the digits of small variances, serves only
to measure how well the result is whitened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.llm.bidiagonal import right_singular_vectors

#: Tasks that merge the factors of all others; the driver reads one factor of each.
MERGE_TASKS = 16
#: Numbers in a block of rows.
BLOCK = 1 << 20
#: Entries at least this large do not fit a fixed-point number and make a vector unusable.
LARGEST = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all rows, for components of positive variance."""

    n: int
    sums: np.ndarray
    #: Unit vectors, one column for each component, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest difference between the covariance of the whitened rows and the identity.
    identity_error: float


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` for each entry c, as a long; null for a vector that
    is null or holds entries that are null, not finite or at least ``LARGEST``."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return F.when(usable, whole)


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as rows of a matrix."""
    step = max(BLOCK // length, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, length)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean of all rows; whole parts are subtracted exactly."""
    return (x - sums // n) - (sums % n) / n


def _sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length, np.int64)
        for _, x in _blocks(batches, length):
            n += len(x)
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": range(length + 1), "total": [n, *total.tolist()]})

    totals = vectors.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total"))
    n, *sums = (total for _, total in sorted(totals.collect())) if length else (0,)
    return n, np.array(sums, np.int64)


def _factor(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The triangular R of the centred rows, and their products summed over all rows."""
    length = len(sums)
    kind = "factor binary, products binary"

    def merged(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        r, products = np.zeros((length, length)), np.zeros((length, length))
        for rows, more in parts:
            r = np.linalg.qr(np.vstack([r, rows]), mode="r")
            products += more
        return r, products

    def told(r: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"factor": [r.tobytes()], "products": [products.tobytes()]})

    def read(row) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.frombuffer(row[c]).reshape(length, length) for c in ("factor", "products"))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = (_centred(x, n, sums) for _, x in _blocks(batches, length))
        yield told(*merged((rows, rows.T @ rows) for rows in centred))

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield told(*merged(read(row) for batch in batches for row in batch.to_pylist()))

    factors = vectors.select("vector").mapInArrow(reduce_rows, kind)
    few = factors.repartition(MERGE_TASKS).mapInArrow(reduce_factors, kind)
    return merged(read(row) for row in few.toLocalIterator())


def fit_whitening(vectors: DataFrame, length: int) -> Whitening:
    """Fit to the column ``vector`` (arrays of ``length`` longs) of all rows."""
    n, sums = _sums(vectors, length)
    if not n:
        return Whitening(0, sums, np.empty((length, 0)), np.empty(0), 0.0, 0.0)
    r, products = _factor(vectors, n, sums)
    squares, directions = right_singular_vectors(r)
    total = squares.sum()
    real = squares > total * (length * np.finfo(float).eps) ** 2 * n
    components, variances = directions[:, real], squares[real] / n
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ (products / n) @ scaled - np.eye(len(variances))).max(initial=0.0)
    return Whitening(n, sums, components, variances, total / n, float(error))


def common_length(vectors: DataFrame) -> int:
    """The most frequent length of ``vector`` (the larger of two equally frequent); 0 without rows."""
    sizes = vectors.where("vector is not null").groupBy(F.size("vector").alias("length")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Whitened components of ``vectors`` (``vec_id``, ``vector`` from :func:`fixed_point`).

    Returns for each row and each of the first ``most`` components: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` rows fitted, ``deviation`` (sum over
    the vector of ``(n*x - sum)**2``; null where that exceeds a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Left out are rows whose vector is null or of another length than most, and
    components without variance: equal rows have none.  Repeated rows each count."""
    length = common_length(vectors)
    usable = vectors.select("vec_id", "vector").where(F.size("vector") == length)
    model = fit_whitening(usable, length)
    count = min(most, len(model.variances))
    scaled = (model.components / np.sqrt(model.variances))[:, :count]
    explained = model.variances[:count] / (model.total_variance or 1.0)
    n, sums, error = model.n, model.sums, model.identity_error

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not count:
            return
        for part, x in _blocks(batches, length):
            centred = _centred(x, n, sums)
            rows = len(x)
            fits = np.square(n * centred).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(n * x - sums).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(rows), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id").take(pa.array(each)),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                "n": np.full(rows * count, n),
                "deviation": deviation.take(pa.array(each)),
                "whitened": (centred @ scaled).ravel(),
                "explained": np.tile(explained, rows),
                "identity_error": np.full(rows * count, error),
            })

    return usable.mapInArrow(
        transform,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
