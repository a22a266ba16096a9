"""Whitening of vectors along the leading principal components of their distinct values.

The eigenvalues of the covariance are found by slicing its spectrum: the signs of the
pivots of an LDL' factorisation, shifted by s, tell how many eigenvalues lie above s.
Bisection with these counts isolates each leading eigenvalue, Rayleigh quotient iteration
then converges to it within a few steps, and the counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared_files import stored
from barwise.llm.text_blocks import table

# Components whose variance is a smaller share of the largest are lost in rounding.
LEAST_SHARE = 1e-10
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the inertia of its LDL' factors.

    Pivots are chosen as by Bunch and Kaufman; a pivot of two rows has one eigenvalue of
    either sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        column = np.abs(rest[:, 0])
        own, column[0] = column[0], 0
        r = int(column.argmax())
        most, pivot = column[r], [0]
        if own < _PIVOT * most:
            other = np.abs(rest[:, r])
            diagonal, other[r] = other[r], 0
            if own * other.max() < _PIVOT * most**2:
                pivot = [r] if diagonal >= _PIVOT * other.max() else [0, r]
        block, columns = rest[np.ix_(pivot, pivot)], np.delete(rest[:, pivot], pivot, axis=0)
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        rest = np.delete(np.delete(rest, pivot, axis=0), pivot, axis=1)
        if block.any():
            rest = rest - columns @ np.linalg.solve(block, columns.T)
    return above


def _eigenvector(matrix: np.ndarray, low: float, high: float, alone: bool, known: np.ndarray) -> tuple[float, np.ndarray] | None:
    """An eigenvalue between two shifts and its vector, orthogonal to the ``known`` ones.

    None if the iteration leaves the interval, which must then be narrowed.
    """
    size, shift = np.abs(matrix).sum(axis=1).max(), (low + high) / 2
    vector = np.random.default_rng(7).standard_normal(len(matrix))
    least = np.inf
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += 1e-15 * size
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        left = np.linalg.norm(matrix @ vector - value * vector)
        if left <= 1e-15 * size or step > 3 and left >= least:
            break
        least = min(least, left)
        if alone and step:
            if not low < value < high:
                return None
            shift = value
    return (value, vector) if not alone or low < value < high else None


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, at most ``most``, and their unit vectors as rows."""
    size = np.abs(matrix).sum(axis=1).max() if len(matrix) else 0.0
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    if not size:
        return values, vectors
    above = {2 * size: 0, LEAST_SHARE * size: eigenvalues_above(matrix, LEAST_SHARE * size)}
    for number in range(1, min(most, above[LEAST_SHARE * size]) + 1):
        found = None
        while found is None:
            low = max(s for s, n in above.items() if n >= number)
            high = min(s for s, n in above.items() if n < number)
            alone = above[low] == number and above[high] == number - 1
            # Eigenvalues that agree to rounding share a space, in which any vectors will do.
            same = high - low <= 1e-14 * size
            if alone or same:
                found = _eigenvector(matrix, low, high, alone and not same, vectors)
            if found is None:
                middle = (low + high) / 2
                above[middle] = eigenvalues_above(matrix, middle)
        values, vectors = np.append(values, found[0]), np.vstack([vectors, found[1]])
    return values, vectors


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, shape: tuple[int, ...],
            kind: str) -> np.ndarray:
    """The sum of an array that ``part`` computes from each batch, added up in Spark."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, "i8" if kind == "long" else "f8")
        for batch in batches:
            total += part(_matrix(batch, width))
        yield table(at=np.arange(total.size), value=total.ravel())

    rows = vectors.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    out = np.zeros(int(np.prod(shape)), "i8" if kind == "long" else "f8")
    for at, value in rows:
        out[at] = value
    return out.reshape(shape)


def whitened(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Whole-number vectors projected on the leading components of their covariance, scaled to variance 1.

    ``vectors`` has vec_id and ``x``, an array of long.  The covariance is that of the
    distinct vectors, so copies do not weigh more.  Returns a row per vector and component:
    vec_id, ``component`` (from 1, by falling variance), ``n`` distinct vectors,
    ``deviation`` (the sum of (n * x - S)^2 with the sums S, null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity).
    Vectors that are null, hold nulls or have another length than most are left out; so are
    components without variance.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = vectors.where("size(x) > 0 AND forall(x, e -> e IS NOT NULL)").select(F.col("vec_id").cast("long"), "x")
    length = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = length["width"]
    rows = rows.where(F.size("x") == width)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(axis=0), width, (width,), "long")

    def deviations(x: np.ndarray) -> np.ndarray:
        """n * x - S without rounding."""
        if len(x) and n * max(int(x.max()), -int(x.min())) >= 1 << 62:
            return x.astype(object) * n - sums
        return x * n - sums

    def centred(x: np.ndarray) -> np.ndarray:
        return (deviations(x) / n).astype(np.float64)

    covariance = _summed(fit, lambda x: centred(x).T @ centred(x), width, (width, width), "double") / n
    variances, components = leading_components((covariance + covariance.T) / 2, most)
    number = len(variances)
    if not number:
        return vectors.sparkSession.createDataFrame([], schema)
    turn = (components / np.sqrt(variances)[:, None]).T
    second = _summed(fit, lambda x: (centred(x) @ turn).T @ (centred(x) @ turn), width, (number, number), "double") / n
    error = float(np.abs(second - np.eye(number)).max())
    explained = variances / np.trace(covariance)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = deviations(_matrix(batch, width))
            if len(d) and max(int(d.max()), -int(d.min())) ** 2 * width >= 1 << 63:
                squares = [s if s < 1 << 63 else None for s in (d.astype(object) ** 2).sum(axis=1)]
            else:
                squares = (d * d).sum(axis=1)
            each = np.repeat(np.arange(len(d)), number)
            size = len(each)
            yield table(vec_id=batch.column("vec_id").take(pa.array(each)),
                        component=np.tile(np.arange(1, number + 1, dtype=np.int32), len(d)), n=np.full(size, n),
                        deviation=pa.array(squares, pa.int64()).take(pa.array(each)),
                        whitened=((d / n).astype(np.float64) @ turn).ravel(), explained=np.tile(explained, len(d)),
                        identity_error=np.full(size, error))

    return rows.mapInArrow(project, schema)
