"""Whitening of embeddings by shifted Cholesky QR.

The rows of the centred matrix are spread over the cluster; only small square matrices reach the driver. Each pass
takes the Gram matrix of the rows, factors it into triangles and solves every row against the factor,
which makes the columns more orthogonal. The first factor gets a shift, so that nearly dependent columns don't stop
it; the following passes remove what the shift left. The product of the factors is R of the whole matrix, and the singular
values and vectors of R are those of the matrix, without squaring them in a covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrow import map_arrow
from keelson.llm.stored import stored

# Embeddings become whole numbers of 1/256.
SCALE = 256
PASSES = 3
# Components whose variance is a smaller share of the largest one are rounding error.
NOISE = 1e-12
_MOST = 2**63 - 1


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``embeddings`` with ``vector``: the entries of ``column`` times 256, rounded down.

    Rows without a vector, with an empty one, or with null or non-finite entries are left out.
    """
    c = F.col(column)
    finite = ~F.exists(c, lambda e: e.isNull() | F.isnan(e) | (F.abs(e.cast("double")) == float("inf")))
    return embeddings.filter(c.isNotNull() & (F.size(c) > 0) & finite).withColumn(
        "vector", F.transform(c, lambda e: F.floor(e.cast("double") * SCALE))
    )


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Vectors as rows; they must all have ``size`` entries."""
    column = batch.column("vector")
    if (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError(f"vectors of different lengths; expected {size} entries")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a small square matrix that ``of`` makes of a block of rows."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch, size))
                total = part if total is None else total + part
        if total is not None:
            at = np.arange(len(total), dtype=np.int32)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1, dtype=np.int32) * len(total)), pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(at), rows], names=["i", "row"])

    rows = map_arrow(vectors.select("vector"), blocks, "i int, row array<double>")
    sums = rows.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    side = round(len(sums) ** 0.5)
    out = np.zeros((side, side))
    for r in sums:
        out[r["i"], r["j"]] = r["v"]
    return out


def solve_rows(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangle in turn, by forward substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def _factor(gram: np.ndarray, n: int, shift: bool) -> np.ndarray:
    """The upper triangle of a Gram matrix, shifted by what rounding may take from it if asked to or needed."""
    size = len(gram)
    while True:
        shifted = gram + np.eye(size) * (11 * size * (n + size + 1) * np.finfo(float).eps / 2 * np.trace(gram) if shift else 0)
        try:
            return np.linalg.cholesky(shifted).T
        except np.linalg.LinAlgError:
            if shift:
                gram = shifted
            shift = True


@dataclass(frozen=True)
class Whitening:
    """What a set of distinct vectors says about scale and direction.

    ``components`` has one unit vector per column, by falling variance; ``variances`` has theirs and ``total`` the sum
    over all directions. ``identity_error`` is how far the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the whole part of the mean goes first, so nothing is rounded before the difference."""
        whole, rest = zip(*[divmod(s, self.n) for s in self.sums], strict=True)
        return (vectors - np.array(whole, np.int64)) - np.array(rest) / self.n

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over dimensions of the squares of n times the entry less the column sum; null beyond 64 bits."""
        most = self.n * max(int(vectors.max()), -int(vectors.min()), 0) + max(map(abs, self.sums))
        kind = np.int64 if most**2 * vectors.shape[1] <= _MOST else object
        gaps = vectors.astype(kind) * self.n - np.array(self.sums, kind)
        return [int(d) if d <= _MOST else None for d in (gaps * gaps).sum(axis=1)]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The leading ``components`` directions of the distinct values of ``vector``; None without rows.

    Repeated vectors count once. Fewer components are returned where the vectors vary in fewer directions. All vectors must have
    the same length.
    """
    distinct = stored(vectors.select("vector").distinct(), "vectors")
    sums = distinct.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n"))
    found = sorted(sums.collect())
    if not found:
        return None
    size, n = len(found), found[0]["n"]
    model = Whitening(n, [r["s"] for r in found], np.empty((size, 0)), np.empty(0), 0.0)

    factors: list[np.ndarray] = []
    whole = np.eye(size)
    for _ in range(PASSES):
        gram = _summed(distinct, size, lambda x: (q := solve_rows(model.centred(x), factors)).T @ q)
        if not np.trace(gram):
            return model
        factors.append(_factor(gram, n, shift=not factors))
        whole = factors[-1] @ whole
    _, singular, directions = np.linalg.svd(whole)
    variances = singular**2 / n
    kept = min(components, int((variances > NOISE * variances[0]).sum()))
    signs = np.sign(directions[np.arange(size), np.abs(directions).argmax(axis=1)])
    model = Whitening(n, model.sums, (directions * signs[:, None])[:kept].T, variances[:kept], float(variances.sum()))

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([model.whiten(x), np.ones(len(x))])
        return w.T @ w

    m = _summed(distinct, size, moments) / n
    covariance = m[:kept, :kept] - np.outer(m[:kept, kept], m[:kept, kept])
    return Whitening(n, model.sums, model.components, model.variances, model.total, float(np.abs(covariance - np.eye(kept)).max()))


def _whiten(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = len(model.variances)
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch, len(model.sums))
        n = len(x)
        each = np.repeat(np.arange(n), kept)
        yield pa.RecordBatch.from_pydict(
            {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), n)),
                "n": pa.array(np.full(n * kept, model.n)),
                "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                "whitened": pa.array(model.whiten(x).ravel()),
                "explained": pa.array(np.tile(model.variances / model.total, n)),
                "identity_error": pa.array(np.full(n * kept, model.identity_error)),
            }
        )


def whiten_embeddings(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Every embedding on the leading principal directions, each with variance one.

    Reads ``vec_id`` and ``embedding``; entries count in whole 1/256. Returns one row per vector and component, numbered from 1 by falling
    variance: ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance to the mean, times n squared; null if
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``.

    Vectors that are null, empty or hold null or non-finite entries have no rows; repeated rows stay. A table whose vectors are all equal varies in no
    direction and gives no rows, like an empty one. Vectors of different lengths are an error.
    """
    vectors = whole_vectors(embeddings).select("vec_id", "vector")
    model = fit_whitening(vectors, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    return map_arrow(vectors, partial(_whiten, model), schema)
