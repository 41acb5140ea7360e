"""Whitening by block Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that no machine holds.  Every
step multiplies X by a few right vectors v, and the left vectors u that come
of it by the transpose of X.  Both products happen in one pass over the rows;
what comes back has the size of the vectors, not of the table.

A left vector is as long as the table, but always X p for a short p, so p
stands for it, and its inner products with others follow from the transposed
products.  Left and right vectors are thus made orthogonal to all earlier ones
without being stored, and no step depends on what an executor kept.

In these bases X is a small block bidiagonal matrix, whose singular vectors
and values give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.blocks import matrix, scaled_vectors
from tranchelab.session import materialize


def _products(fit: DataFrame, centre: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """With X the centred rows and u = X p: u'u, X'u and the sum of all squares in X."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0)) - centre
                u = x @ p
                part = np.concatenate([(u.T @ u).ravel(), (x.T @ u).ravel(), [np.square(x).sum()]])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = (fit.select("x").mapInArrow(multiply, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    value = np.zeros(len(cells))
    value[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    width = p.shape[1]
    return value[:width ** 2].reshape(width, width), value[width ** 2:-1].reshape(len(centre), width), value[-1]


def _orthogonal(new: np.ndarray, old: np.ndarray, least: float) -> np.ndarray:
    """Orthonormal directions of ``new`` that are not in ``old``, but for those shorter than ``least``."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
    u, size, _ = np.linalg.svd(new, full_matrices=False)
    u = u[:, size > least][:, :old.shape[0] - old.shape[1]]
    return np.linalg.qr(u - old @ (old.T @ u))[0]


def principal_components(fit: DataFrame, centre: np.ndarray, count: int, tolerance: float = 1e-12,
                         seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` leading unit components of the rows ``x``, one per column, and their singular values.

    Steps go on until the components solve the whole problem to
    ``tolerance``, relative to the largest singular value.  The starting
    block is wider than ``count``, so equal singular values are all found.
    """
    dimension = len(centre)
    start = np.random.default_rng(seed).standard_normal((dimension, min(2 * count, dimension)))
    new = np.linalg.qr(start)[0]
    right, left, image = np.zeros((dimension, 0)), np.zeros((dimension, 0)), np.zeros((dimension, 0))
    largest = 0.0
    while True:
        # X v less its parts along earlier left vectors: u'(X v) = (X'u)'v.
        p = new - left @ (image.T @ new)
        squares, transposed, _ = _products(fit, centre, p)
        size, turn = np.linalg.eigh(squares)
        largest = max(largest, float(size.max(initial=0.0)))
        some = size > 1e-20 * largest
        turn = turn[:, some] / np.sqrt(size[some])
        right = np.hstack([right, new])
        left, image = np.hstack([left, p @ turn]), np.hstack([image, transposed @ turn])
        u, deviation, v = np.linalg.svd(image.T @ right)
        found = min(count, len(deviation))
        components = right @ v[:count].T
        rest = image @ u[:, :found] - components[:, :found] * deviation[:found]
        top = deviation.max(initial=0.0)
        new = _orthogonal(transposed @ turn, right, tolerance * top)
        if not new.shape[1] or np.abs(rest).max(initial=0.0) <= tolerance * top:
            return components, np.pad(deviation[:count], (0, components.shape[1] - found))


def whitened_vectors(vectors: DataFrame, count: int = 4, scale: float = 256.0) -> DataFrame:
    """Every vector on the ``count`` leading components, in units of their standard deviation.

    ``vectors`` has vec_id and embedding, taken as x = floor(scale *
    component); see ``scaled_vectors`` for those that take no part.  The fit
    counts equal x once, so copies don't weigh.  Returns per row and component
    (from 1 by falling variance): vec_id, component, n (vectors in the fit),
    deviation (sum over the dimensions of (n x - sum of x) squared, exact;
    null beyond 38 digits), whitened, explained (share of all variance) and
    identity_error (the largest difference between the covariance of
    ``whitened`` over the fit and the identity matrix).

    Repeated rows and null ids each keep their rows.  Components without
    variance, as with a single vector, have a null ``whitened``.  An empty
    table gives an empty result, as do vectors without components.
    """
    rows = scaled_vectors(vectors, scale)
    fit = materialize(rows.select("x").distinct(), "whitening")
    n = fit.count()
    cells = (fit.select(F.posexplode("x").alias("at", "x")).groupBy("at")
             .agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("total"), F.max(F.abs("x")).alias("most"))
             .orderBy("at").collect())
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if not cells:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = [int(cell.total) for cell in cells]
    centre = np.array([total / n for total in sums])
    components, singular = principal_components(fit, centre, min(count, len(cells)))
    some = singular > 1e-10 * singular[0]
    turn = components[:, some] / (singular[some] / n ** 0.5)
    covariance, _, squares = _products(fit, centre, turn)
    error = float(np.abs(covariance / n - np.eye(len(covariance))).max(initial=0.0))
    explained = singular ** 2 / squares if squares else np.zeros(len(singular))
    # Beyond 64 bits the deviations are added up as Python integers.
    kind = np.int64 if len(cells) * (2 * n * max(cell.most for cell in cells)) ** 2 < 1 << 63 else object

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(singular)
        for batch in batches:
            x = matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            apart = ((x.astype(kind) * n - np.array(sums, kind)) ** 2).sum(1)
            exact = pa.array([Decimal(int(a)) if a < 10 ** 38 else None for a in apart], pa.decimal128(38, 0))
            whitened = np.full((len(x), width), np.nan)
            whitened[:, some] = (x - centre) @ turn
            row = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), exact.take(row), pa.array(whitened.ravel(), from_pandas=True),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("id", "x").mapInArrow(whiten, schema)
