"""Whitening embeddings: uncorrelated components of variance 1 along the main directions of the data.

The main directions are the leading eigenvectors of the covariance matrix.  They are
found by Chebyshev-filtered subspace iteration: a polynomial of the covariance matrix,
applied to a few directions at a time, damps all that lies outside the wanted part of
the spectrum.  Every application is one pass over the data in which each task returns a
small matrix, so the covariance matrix itself is never formed and memory does not grow
with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.vectors import common_length, is_finite, matrix
from spatula.session import new_run_dir, share_with_workers, table

COMPONENTS = 16
STEPS = 64
"""Grid steps to a unit: entries are rounded down to such a grid before anything is counted."""
ORIGIN = 1_000_000
DEGREE = 8
MOST_AMPLIFIED = 1e8
"""How much more than the unwanted part a polynomial may enlarge the first direction; beyond, the others drown in its rounding errors."""
BOUND_STEPS = 8
PRECISION = 1e-13
MOST_ROUNDS = 40

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fitted points."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points minus their mean, which loses no digits to a far-off origin."""
        return centred(points, self.count, self.sums)


def centred(points: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    whole = sums // count
    return (points - whole) - (sums - whole * count) / count


def on_grid(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vectors can be used, with `point`, the vector in whole grid steps.

    Rows are dropped if the vector is null, has null or non-finite entries, or has
    another length than most.
    """
    usable = vectors.where(is_finite(vector) & (F.size(vector) == common_length(vectors, vector)))
    return usable.withColumn("point", F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS) + ORIGIN))


def summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str, width: int) -> np.ndarray:
    """The sum over all points of what `part` makes of a batch of them: a matrix of `width` columns.

    Each task adds up its own batches; the tasks' matrices are added up by row.
    """
    share_with_workers()
    names = [f"v{k}" for k in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch["point"])) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([np.arange(len(total)), *np.ascontiguousarray(total.T)], ["row", *names])

    parts = points.select("point").mapInArrow(run, ", ".join(["row long", *(f"{x} {kind}" for x in names)]))
    rows = parts.groupBy("row").agg(*[F.sum(x).alias(x) for x in names]).orderBy("row").collect()
    return np.array([[row[x] for x in names] for row in rows])


def lower_bound(product: Product, size: int, seed: np.random.Generator) -> float:
    """A number that no eigenvalue is far below, from a few Lanczos steps."""
    basis = [seed.normal(size=size)]
    basis[0] /= np.linalg.norm(basis[0])
    images = []
    for _ in range(min(BOUND_STEPS, size)):
        images.append(product(basis[-1][:, None])[:, 0])
        q = np.array(basis)
        rest = images[-1] - q.T @ (q @ images[-1])
        rest -= q.T @ (q @ rest)
        length = np.linalg.norm(rest)
        if length <= 1e-9 * np.linalg.norm(images[-1]):
            break
        basis.append(rest / length)
    small = np.array(basis[: len(images)]) @ np.array(images).T
    return max(0.0, float(np.linalg.eigvalsh((small + small.T) / 2)[0]) - float(length))


def leading_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    `product` multiplies the matrix by a block of columns.  Each round applies a Chebyshev
    polynomial that stays small on the unwanted spectrum, makes the columns orthonormal
    and solves the small problem between them.  It ends when what is left of
    A v - e v is down to rounding errors.
    """
    seed = np.random.default_rng(5)
    width = min(size, 2 * count)
    columns, _ = np.linalg.qr(seed.normal(size=(size, width)))
    lowest = lower_bound(product, size, seed) if width < size else 0.0
    best = np.inf
    for _ in range(MOST_ROUNDS):
        image = product(columns)
        small = columns.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, image = columns @ turn, image @ turn
        errors = np.abs(image - columns * values)[:, :count].max(axis=0)
        error = errors.max()
        if width == size or error <= PRECISION * values[0] or error > best / 2 and best <= 1e3 * PRECISION * values[0]:
            return values[:count], columns[:, :count]
        best = min(best, error)
        # Directions that are found are kept aside, so that a dominant one does not drown the others.
        found = int(np.argmax(errors > 10 * PRECISION * values[0]))
        done, now = columns[:, :found], columns[:, found:]
        # Scaled Chebyshev recurrence: the unwanted interval maps to [-1, 1], the largest eigenvalue left to about 1.
        middle, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-12 * values[0])
        first = scale = half / (values[found] - middle)
        degree = int(min(DEGREE, max(1, np.arccosh(MOST_AMPLIFIED) / np.arccosh(max(1 / scale, 1.0001)))))
        before, now = now, (image[:, found:] - middle * now) * scale / half
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (product(now) - middle * now) * 2 * following / half - scale * following * before
            now -= done @ (done.T @ now)
            scale = following
        columns, _ = np.linalg.qr(np.hstack([done, now]))
    raise ArithmeticError(f"no eigenvectors to double precision after {MOST_ROUNDS} rounds; left: {best}")


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening fitted to `points`, rows with whole numbers in an array `point`; None without any row.

    The covariance has the number of points as divisor.  Directions without any variance
    are left out.
    """
    count = points.count()
    if not count:
        return None
    sums = summed(points, lambda x: x.sum(axis=0)[:, None], "long", 1)[:, 0]
    size = len(sums)

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            own = centred(x, count, sums)
            return own.T @ (own @ columns)

        return summed(points, part, "double", columns.shape[1]) / count

    total = float(summed(points, lambda x: (centred(x, count, sums) ** 2).sum(axis=0)[:, None], "double", 1).sum()) / count
    values, directions = np.empty(0), np.empty((size, 0))
    if total > 0:
        values, directions = leading_eigenvectors(covariance_times, size, min(components, size))
        there = values > 1e-12 * values[0]
        values, directions = values[there], directions[:, there]
    error = 0.0
    if len(values):
        own = directions / np.sqrt(values)
        error = float(np.abs(own.T @ covariance_times(own) - np.eye(len(values))).max())
    return Whitening(count, sums, directions, values, total, error)


def exact_deviations(points: np.ndarray, model: Whitening) -> np.ndarray:
    """The sum over dimensions of (count * point - sums) ** 2 for each point, exact; an error if it passes 64 bits."""
    whole = model.sums // model.count
    apart = model.count * (points - whole) - (model.sums - whole * model.count)
    if (apart.astype(float) ** 2).sum(axis=1).max(initial=0) > 2.0**62:
        apart = apart.astype(object)
    return np.array((apart * apart).sum(axis=1), np.int64)


def whitened(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The whitened components of each usable vector, one row for each vector and component.

    Equal grid points count once in the fit.  Columns: `key`, component (from 1, by
    falling variance), n (fitted points), deviation (see `exact_deviations`), whitened,
    explained (share of the total variance) and identity_error (how far the covariance of
    the whitened fit is from the identity).  Rows that `on_grid` drops are missing, and so
    are components without variance; if all vectors are equal, no row is left.  Repeated and
    null keys stay as they are, and further columns are ignored.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whitening")
    rows = on_grid(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector").select("key", "point")
    rows.select("point").distinct().write.parquet(path)
    model = fit(spark.read.schema("point array<long>").parquet(path), components)
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variances)
        for batch in batches:
            points = matrix(batch["point"])
            values = model.centred(points) @ model.directions / np.sqrt(model.variances)
            size = values.size
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(np.repeat(np.arange(len(points)), count))),
                    np.tile(np.arange(1, count + 1, dtype=np.int32), len(points)),
                    np.full(size, model.count),
                    np.repeat(exact_deviations(points, model), count),
                    values.ravel(),
                    np.tile(model.variances / model.total_variance, len(points)),
                    np.full(size, model.identity_error),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    share_with_workers()
    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of all usable rows of the `embeddings` table."""
    return whitened(table(spark, folder, "embeddings"))
