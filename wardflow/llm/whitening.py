"""Whitening of embeddings along their strongest directions.

The covariance of all distinct vectors is summed up in the tasks that hold them.
Its largest eigenvalues lie in one interval, whose eigenvectors are found by
contour integration: solves with the covariance shifted to points on a circle
round the interval add up to a projection on just these eigenvectors, and a
Rayleigh-Ritz step extracts them. How many there must be is known beforehand from
the inertia of the shifted covariance, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import saved

NODES = 8               # points on the upper half of the circle
ROWS = 4096             # vectors multiplied at a time
LARGEST = 2.0 ** 45     # entries of this size or more aren't exact as whole numbers


def eigenvalues_above(v: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above `shift`: positive pivots of v - shift * I.

    Symmetric elimination with complete pivoting, by one or two rows at a time.
    """
    a = v - shift * np.eye(len(v))
    positive = 0
    while len(a):
        size = np.abs(a)
        diagonal = int(np.argmax(size.diagonal()))
        row, column = np.unravel_index(int(np.argmax(size)), a.shape)
        if not size[row, column]:
            break
        pivot = [diagonal] if size[diagonal, diagonal] >= 0.64 * size[row, column] else [row, column]
        block = a[np.ix_(pivot, pivot)]
        positive += 1 if len(pivot) == 2 else int(block[0, 0] > 0)   # a pair of rows has a pivot of each sign
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return positive


def _interval(v: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the `wanted` largest eigenvalues and few others, and
    the number that it holds."""
    high = float(np.abs(v).sum(axis=1).max()) * 1.001
    low, above = -high * 1e-3, len(v)
    top = high
    for _ in range(60):
        if above <= wanted + wanted // 2 or top - low < 1e-12 * high:
            break
        middle = (low + top) / 2
        count = eigenvalues_above(v, middle)
        if count >= wanted:
            low, above = middle, count
        else:
            top = middle
    return low, high, above


def strongest_directions(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, in falling order, and their
    unit eigenvectors as columns."""
    wanted = min(wanted, len(v))
    if not v.any():
        return np.zeros(wanted), np.eye(len(v))[:, :wanted]
    scale = float(np.abs(v).max()) * len(v)
    v = v / scale
    low, high, inside = _interval(v, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(1j * np.pi / 2 * (1 - at))
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(len(v)) - v) for t in turn]
    columns = min(len(v), inside + inside // 2 + 8)
    space = np.random.default_rng(0).normal(size=(len(v), columns))
    last = np.inf
    for _ in range(50):
        space = sum(w / 2 * (radius * t * (inverse @ space)).real for w, t, inverse in zip(weights, turn, inverses))
        space = np.linalg.qr(space)[0]
        values, mix = np.linalg.eigh(space.T @ v @ space)
        values, space = values[::-1], space @ mix[:, ::-1]
        error = float(np.abs(v @ space[:, :inside] - space[:, :inside] * values[:inside]).max())
        if error < 1e-15 or error < 1e-12 and error > last / 2:
            break
        last = error
    if int((values > low).sum()) < inside:
        raise ArithmeticError(f"{inside} eigenvalues lie above {low * scale}, fewer were found")
    return values[:wanted] * scale, space[:, :wanted]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _summed(rows: DataFrame, width: int, part) -> np.ndarray:
    """The sum over all vectors `x` of a matrix that `part` makes of a block of
    them. Each task adds up its own blocks; their sums are added in Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                more = part(_matrix(batch.column("x").slice(i, ROWS), width))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], names=["row", "line"])

    lines = rows.select("x").mapInArrow(add, "row int, line array<double>").select("row", F.posexplode("line").alias("at", "value"))
    cells = lines.groupBy("row", "at").agg(F.sum("value").alias("value")).toPandas()   # one for each two dimensions
    out = np.zeros((cells["row"].max() + 1, cells["at"].max() + 1))
    out[cells["row"], cells["at"]] = cells["value"]
    return out


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitens vectors (vec_id, embedding) along up to `components` directions.

    An entry c counts as the whole number x = floor(64 * c) + 1000000. Mean and
    covariance are those of the distinct vectors x. Columns: vec_id, n (distinct
    vectors), deviation (sum over dimensions of (n * x - S) ** 2, with S the sum
    of all distinct vectors; null if no long holds it), whitened (an array with one
    coordinate for each component, strongest first), explained (each component's
    share of the variance) and identity_error, the largest difference between the
    covariance of the whitened vectors and the identity.

    Left out are vectors that are null or empty, hold a null, a non-finite value or
    one of 2 ** 45 or more, or don't have the most common length. Directions
    without variance are no components, so arrays are shorter or empty if distinct
    vectors are few. Repeated rows stay and count once; ids may be null.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1000000)
    rows = saved(vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", whole.alias("x")), "whole-vectors")
    fields = "vec_id {}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    fields = fields.format(rows.schema["vec_id"].dataType.simpleString())
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], fields)
    width = width["width"]
    rows = rows.where(F.size("x") == width)
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    sums = {r["at"]: r["sum"] for r in distinct.select(F.posexplode("x").alias("at", "value"))
            .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("sum")).collect()}   # one for each dimension
    sums = [int(sums[at]) for at in range(width)]
    n = distinct.count()
    mean = [divmod(s, n) for s in sums]
    base, rest = (np.array(part) for part in zip(*mean))

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest / n

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return c.T @ c

    covariance = _summed(distinct, width, products) / n
    values, directions = strongest_directions(covariance, components)
    strong = values > 1e-12 * max(float(np.trace(covariance)), 1e-300)
    values, directions = values[strong], directions[:, strong]
    to_white = directions / np.sqrt(values)
    explained = (values / np.trace(covariance)).tolist() if len(values) else []

    def white_products(x: np.ndarray) -> np.ndarray:
        c = centred(x) @ to_white
        return np.vstack([c.T @ c, c.sum(axis=0)])

    error = 0.0
    if len(values):
        *square, total = _summed(distinct, width, white_products) / n
        error = float(np.abs(square - np.outer(total, total) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                x = _matrix(part.column("x"), width)
                far = centred(x)
                about = ((n * far) ** 2).sum(axis=1)
                deviation = ((n * (x - base) - rest) ** 2).sum(axis=1).astype(object)   # exact where a long holds the sum
                for row in np.flatnonzero(about > 9.2e18):
                    exact = sum((n * a - s) ** 2 for a, s in zip(x[row].tolist(), sums)) if about[row] < 9.3e18 else 2 ** 63
                    deviation[row] = exact if exact < 2 ** 63 else None
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array([n] * len(x), pa.int64()), pa.array(deviation.tolist(), pa.int64()),
                     pa.array((far @ to_white).tolist(), pa.list_(pa.float64())),
                     pa.array([explained] * len(x), pa.list_(pa.float64())), pa.array([error] * len(x))],
                    names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, fields)
