"""Whitening of embeddings: leading principal components, scaled to unit variance.

Components come from the Jacobi-Davidson method.  The covariance matrix is
never formed: Spark multiplies it with a few vectors at a time, by passes over
the centred embeddings.  A small subspace gives the best estimates so far
(Rayleigh-Ritz); each estimate is improved by a correction equation, which a few
steps of MINRES solve; estimates that are exact to double precision are locked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pingscope.llm.store import keep

#: Steps of MINRES for each correction, and vectors of the subspace before it is cut back.
INNER_STEPS, SUBSPACE = 4, 64
#: Rounds of corrections after which the method gives up.
ROUNDS = 500
#: Estimates that are improved beside the wanted ones, which speeds these up.
SPARE = 4

Product = Callable[[np.ndarray], np.ndarray]


def _minres(product: Product, shifts: np.ndarray, outside: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve (A - shift) x = right for each column, orthogonally to ``outside``; all columns share each product."""
    def clear(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - outside @ (outside.T @ v)
        return v

    v = clear(right)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.where(beta > 0, beta, 1)
    before, x = np.zeros_like(v), np.zeros_like(v)
    way, way_before = np.zeros_like(v), np.zeros_like(v)
    rest, last = beta.copy(), np.zeros_like(beta)
    c, s, c_before, s_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = clear(product(v) - shifts * v)
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v - last * before
        following = np.linalg.norm(w, axis=0)
        # Two earlier rotations turn the new column of the tridiagonal matrix, a third one clears its last entry.
        upper, middle = s_before * last, c * c_before * last + s * alpha
        corner = c * alpha - s * c_before * last
        size = np.hypot(corner, following)
        safe = np.where(size > 0, size, 1)
        c_before, s_before, c, s = c, s, corner / safe, following / safe
        way, way_before = (v - middle * way - upper * way_before) / safe, way
        x = x + c * rest * way
        rest = -s * rest
        before, v, last = v, w / np.where(following > 0, following, 1), following
    return x


def leading_eigenpairs(product: Product, size: int, wanted: int, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix of which only products are known.

    Ends when all residuals are within ``noise``, the rounding error of a product.
    """
    wanted, block = min(wanted, size), min(wanted + SPARE, size)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, block)))[0]
    image = product(basis)
    for _ in range(ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        best = basis @ turn[:, :block]
        residual = image @ turn[:, :block] - best * values[:block]
        is_open = np.linalg.norm(residual, axis=0) > noise
        if not is_open[:wanted].any() or basis.shape[1] == size:
            return values[:wanted], best[:, :wanted]
        if basis.shape[1] + block > max(SUBSPACE, 3 * block):
            basis, image = basis @ turn[:, :2 * block], image @ turn[:, :2 * block]
        step = _minres(product, values[:block][is_open], best, -residual[:, is_open], INNER_STEPS)
        for _ in range(2):
            step = step - basis @ (basis.T @ step)
            step = np.linalg.qr(step / np.maximum(np.linalg.norm(step, axis=0), 1e-300))[0]
        step = step[:, :size - basis.shape[1]]
        basis, image = np.hstack([basis, step]), np.hstack([image, product(step)])
    raise ArithmeticError(f"no convergence within {ROUNDS} rounds")


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, x) with x = floor(scale * entry), without rows whose vector is null, empty or has an entry that is null, not finite or beyond a long."""
    rows = rows.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: scale * c.cast("double")).alias("x"))
    usable = F.forall("x", lambda c: F.coalesce(F.abs(c) < 2.0 ** 62, F.lit(False)))
    return rows.where(F.col("x").isNotNull() & (F.size("x") > 0) & usable).select("id", F.transform("x", lambda c: F.floor(c)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one matrix of the narrowest integers that hold it, with the exact sum of its rows."""
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            width = next(w for w in (1, 2, 4, 8) if x.min() >= -(1 << 8 * w - 1) and x.max() < 1 << 8 * w - 1)
            sums = [Decimal(int(v)) for v in x.sum(axis=0, dtype=object)]
            yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([width]), pa.array([x.astype(f"<i{width}").tobytes()], pa.binary()), pa.array([sums], pa.list_(pa.decimal128(38, 0)))],
                                             ["n", "width", "matrix", "sums"])


def _add_up(partial: DataFrame, groups: int) -> np.ndarray:
    """Sum of the matrices that tasks return, added up in groups before they reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(x.as_py()) for batch in batches for x in batch.column(0)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["sums"])
    return np.sum([np.frombuffer(r.sums) for r in partial.repartition(groups).mapInArrow(run, "sums binary").collect()], axis=0)


@dataclass
class Whitening:
    """What :func:`fit` learned: ``n`` distinct vectors with their exact ``sums``, the largest eigenvalues
    (``values``) and eigenvectors (columns of ``vectors``) of their covariance, its ``trace``, and the largest
    entry of the whitened vectors' covariance minus the identity (``identity_error``)."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from each distinct ``x`` of ``rows`` once; None if there are none.

    Vectors must be of one length.  Components without variance are left out.
    """
    packed = keep(rows.select("x").distinct().mapInArrow(_pack, "n bigint, width bigint, matrix binary, sums array<decimal(38,0)>"), "packed-vectors")
    n, blocks = packed.agg(F.sum("n"), F.count("*")).first()
    if not n:
        return None
    totals = packed.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    sums = [int(r.value) for r in totals.orderBy("at").collect()]
    mean = np.array([s / n for s in sums])

    def over_all(work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``work`` over all centred vectors, a block at a time, divided by their number."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for width, matrix in zip(batch.column(0).to_pylist(), batch.column(1)):
                    total = total + work(np.frombuffer(matrix.as_buffer(), f"<i{width}").reshape(-1, len(mean)) - mean)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
        return _add_up(packed.select("width", "matrix").mapInArrow(run, "sums binary"), math.isqrt(blocks) + 1) / n

    def product(vectors: np.ndarray) -> np.ndarray:
        return over_all(lambda x: x.T @ (x @ vectors)).reshape(vectors.shape)

    trace = float(over_all(lambda x: (x * x).sum(axis=0)).sum())
    precision = np.finfo(float).eps * trace
    if not trace:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0, 0.0)
    values, vectors = leading_eigenpairs(product, len(sums), components, 4 * precision)
    varied = values > len(sums) * precision
    values, vectors = values[varied], vectors[:, varied]
    scaled = vectors / np.sqrt(values)
    return Whitening(n, sums, values, vectors, trace, float(abs(scaled.T @ product(scaled) - np.eye(len(values))).max()))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) for each of ``rows`` (id, x).

    ``deviation`` is the exact sum over all dimensions of (n * x - sum)^2, null
    beyond a long.  ``whitened`` holds the centred vector along each component,
    over its standard deviation.
    """
    wide = "decimal(38,0)"
    sums = F.array(*[F.lit(str(s)).cast(wide) for s in model.sums])
    off = F.zip_with("x", sums, lambda x, s: F.lit(str(model.n)).cast("decimal(20,0)") * x.cast("decimal(19,0)") - s)
    deviation = F.aggregate(off, F.lit(0).cast(wide), lambda total, d: F.try_add(total, F.try_multiply(d, d)).cast(wide))
    mean, scaled = model.mean, model.vectors / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = (_matrix(batch.column(2)) - mean) @ scaled
                bounds = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(bounds), pa.array(white.reshape(-1)))], ["id", "deviation", "whitened"])
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", deviation.try_cast("bigint").alias("deviation"), "x").mapInArrow(run, f"id {id_type}, deviation bigint, whitened array<double>")


def whitened_embeddings(embeddings: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per embedding and leading component: ``id``, ``component`` (from 1, by
    falling variance), ``whitened``, ``explained`` (the component's share of all
    variance), ``n``, ``deviation`` and ``identity_error``.

    Embeddings that are null, empty or hold null or not finite entries are left
    out, and so are those whose length is not the most common one.  Copies count
    once in the fit, and each gets its rows.  Components without variance have no
    rows: an empty table and one of equal vectors give an empty result.
    """
    rows = integer_vectors(embeddings, id_col, vector_col)
    size = rows.select(F.mode(F.size("x"), True)).first()[0]
    rows = rows.where(F.size("x") == F.lit(size))
    model = fit(rows, components)
    empty = model is None or not len(model.values)
    if empty:
        model = Whitening(1, [], np.zeros(0), np.zeros((0, 0)), 1.0, 0.0)
        rows = rows.limit(0)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    one = whiten(rows, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return one.select("id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                      F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
