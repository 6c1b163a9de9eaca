"""Whitening of vectors along their principal components, found without forming a covariance matrix.

Vectors are read as fixed-point integers, so that sums over any number of rows
are exact.  The components are eigenvectors of their covariance V, found by the
Jacobi-Davidson method.  V is used only through products with a few columns at a
time, each one pass over the stored vectors: every task centres its rows, sums its share
of the product, and Spark adds the shares.  The driver holds at most a hundred or so columns as long as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import cut_lineage

SCALE, OFFSET = 1024, 100_000
#: Steps of MINRES for each correction.
INNER_STEPS = 3
#: A residual of this many units of rounding, relative to the largest eigenvalue, is as small as doubles allow.
ROUNDING_UNITS = 16
#: Bytes of vectors that a task centres at once.
BLOCK_BYTES = 1 << 24
#: Fixed-point entries from here on don't leave room for exact sums.
LARGEST_ENTRY = 2.0 ** 52

Product = Callable[[np.ndarray], np.ndarray]


def usable(vector: Column) -> Column:
    """True for vectors with entries that are all finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST_ENTRY, F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fixed_point(vector: Column, offset: int = 0) -> Column:
    """``floor(1024 * x) + offset`` of every entry, as integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE) + F.lit(offset).cast("long"))


def one_length(points: DataFrame, column: str) -> int:
    """The length that all vectors of a table share; 0 for an empty table, an error if there are several."""
    least, most = points.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors of {least} and of {most} entries can't be used together")
    return least or 0


def blocks(batches: Iterator[pa.RecordBatch], column: str, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches of bounded size, each with its vectors as the rows of a matrix."""
    most = max(1, BLOCK_BYTES // (8 * max(length, 1)))
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            part = batch.slice(at, most)
            yield part, part[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _sum_columns(points: DataFrame, share: Callable[[np.ndarray], np.ndarray], length: int, width: int) -> np.ndarray:
    """The sum over all tasks of ``share``, which maps a task's block of vectors to ``length`` rows of ``width``."""
    def partial(batches):
        total = sum((share(x) for _, x in blocks(batches, "x", length)), np.zeros((length, width)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), *map(pa.array, total.T.copy())],
                                         ["row", *(f"c{k}" for k in range(width))])

    schema = "row long, " + ", ".join(f"c{k} double" for k in range(width))
    sums = points.select("x").mapInArrow(partial, schema).groupBy("row").agg(*(F.sum(f"c{k}") for k in range(width)))
    found = np.array(sums.orderBy("row").collect(), float)
    return found[:, 1:]


def covariance_product(points: DataFrame, sums: list[int], n: int) -> Product:
    """Multiplication of the covariance of ``x`` with a few columns, in one pass over the vectors."""
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - rest
            return centred.T @ (centred @ columns)

        return _sum_columns(points, share, *columns.shape) / n

    return product


def _without(columns: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the (orthonormal) ``known`` columns."""
    known = np.hstack(known)
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        lengths = np.linalg.norm(columns, axis=0)
        columns = columns[:, lengths > 0] / lengths[lengths > 0]
        basis, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = basis[:, size > 1e-8]
    return columns


def _corrections(product: Product, residuals: np.ndarray, values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Solve (1 - KK')(V - value)(1 - KK') t = -residual for every column, by a few steps of MINRES side by side."""
    def clear(a: np.ndarray) -> np.ndarray:
        return a - known @ (known.T @ a)

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    step = -clear(residuals)
    length = np.linalg.norm(step, axis=0)
    left, solved = length, np.zeros_like(step)
    step, step_before = over(step, length), solved
    way, way_before = solved, solved
    cos, cos_before = np.ones_like(length), np.ones_like(length)
    sin, sin_before = np.zeros_like(length), np.zeros_like(length)
    for _ in range(INNER_STEPS):
        image = clear(product(step) - values * step)
        middle = (step * image).sum(axis=0)
        image -= middle * step + length * step_before
        next_length = np.linalg.norm(image, axis=0)
        turned = cos * middle - cos_before * sin * length
        diagonal = np.hypot(turned, next_length)
        above, far_above = sin * middle + cos_before * cos * length, sin_before * length
        way, way_before = over(step - far_above * way_before - above * way, diagonal), way
        cos, cos_before, sin, sin_before = over(turned, diagonal), cos, over(next_length, diagonal), sin
        solved = solved + cos * left * way
        left = -sin * left
        step, step_before, length = over(image, next_length), step, next_length
    return solved


def leading_eigenvectors(product: Product, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with columns.  Every round takes the best
    approximations within the search space, locks those in front that are exact to
    rounding, and widens the space by the corrections of the others.  A residual that
    no longer shrinks has met the limit of rounding too.  Fewer pairs are returned if the
    others have an eigenvalue of zero.
    """
    wanted = min(wanted, length)
    most = max(10 * wanted, 80)
    locked, values = np.zeros((length, 0)), np.zeros(0)
    space = _without(np.random.default_rng(0).normal(size=(length, wanted)), locked)
    images, before = product(space), np.full(wanted, np.inf)
    while True:
        small = space.T @ images
        found, mixes = np.linalg.eigh((small + small.T) / 2)
        found, mixes = found[::-1], mixes[:, ::-1]
        if space.shape[1] + wanted - len(values) > most:
            mixes = mixes[:, :2 * wanted]
            space, images = space @ mixes, images @ mixes
            found, mixes = found[:2 * wanted], np.eye(mixes.shape[1])
        missing = min(wanted - len(values), len(found))
        near = space @ mixes[:, :missing]
        residuals = images @ mixes[:, :missing] - near * found[:missing]
        residuals -= locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        scale = np.finfo(float).eps * max(np.max(values, initial=0), found[0], 0)
        exact = (sizes <= ROUNDING_UNITS * scale) | ((sizes <= 1e4 * scale) & (sizes > before[:missing] / 2))
        done = missing if exact.all() else int(exact.argmin())
        complete = len(values) + space.shape[1] == length
        if complete or done == missing:
            values, locked = np.append(values, found[:missing]), np.hstack([locked, near])
            order = np.argsort(-values, kind="stable")
            order = order[values[order] > length * scale]
            return values[order], locked[:, order]
        if done:
            values, locked = np.append(values, found[:done]), np.hstack([locked, near[:, :done]])
            space, images = space @ mixes[:, done:], images @ mixes[:, done:]
        before = sizes[done:]
        added = _without(_corrections(product, residuals[:, done:], found[done:missing], np.hstack([locked, near[:, done:]])),
                         locked, space)
        if not added.shape[1]:
            added = _without(np.random.default_rng(len(values)).normal(size=(length, 1)), locked, space)
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])


def whiten(vectors: DataFrame, id_column: str, vector: str, components: int = 8) -> DataFrame:
    """Every vector along the leading principal components of all, each scaled to a variance of one.

    Entries are read as ``x = floor(1024 * entry) + 100000``.  Vectors that are null or
    empty, or hold null or non-finite entries (or such as don't fit into 52 bits), are left out.
    Returns one row per remaining row and component: ``id``, ``component``
    (from 1), ``n`` (vectors used), ``deviation`` (squared distance of
    ``n * x`` from the sum of all x, exact), ``whitened``, ``explained`` (the component's
    share of the whole variance) and ``identity_error`` (how far the covariance
    of ``whitened`` is from the identity at most).  Directions without variance have no
    component, so a table of equal vectors, or an empty one, gives no rows.  Repeated rows count
    and are returned as often as they occur.  Vectors of different length are an error.
    """
    points = cut_lineage(vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("x"))
                         .where(usable(F.col("x"))).withColumn("x", fixed_point(F.col("x"), OFFSET)), "points")
    length, n = one_length(points, "x"), points.count()
    schema = f"id {points.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), " \
             "whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = [int(r["s"]) for r in points.select(F.posexplode("x").alias("at", "v")).groupBy("at")
            .agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s")).orderBy("at").collect()]
    values, axes = leading_eigenvectors(covariance_product(points, sums, n), length, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums]) / n
    scaled = axes / np.sqrt(values)

    def along_axes(batches):
        for batch, x in blocks(batches, "x", length):
            found = ((x - whole) - rest) @ scaled
            bounds = np.arange(len(found) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["deviation"], pa.ListArray.from_arrays(bounds, found.ravel())],
                                             ["id", "deviation", "whitened"])

    off_centre = F.zip_with("x", F.array(*(F.lit(s).cast("decimal(38,0)") for s in sums)),
                            lambda v, s: (v.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off_centre, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    found = cut_lineage(points.select("id", "x", deviation.alias("deviation")).mapInArrow(
        along_axes, f"id {points.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"), "whitened")
    w = [F.col("whitened")[k] for k in range(len(values))]
    *means, spread = found.agg(*(F.avg(v) for v in w), F.avg(F.col("deviation").cast("double"))).first()
    pairs = [(i, j) for i in range(len(w)) for j in range(i + 1)]
    covariance = found.agg(*(F.avg((w[i] - means[i]) * (w[j] - means[j])) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    explained = values / (spread / n / n)
    return found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(explained.tolist()), F.col("at") + 1).alias("explained"), F.lit(float(error)).alias("identity_error"))
