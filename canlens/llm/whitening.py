"""Whitens embeddings along the directions in which they vary most.

Components are put on a grid of whole numbers first, so that sums and
deviations are exact at any size. Each pass reduces a task's vectors to sums;
only those, whose number depends on the vectors' length alone, meet and reach
the eigenvalue search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.llm.contour import largest_pairs
from canlens.llm.vectors import matrices

GRID, SHIFT = 1024, 100_000
# Larger components could not be summed exactly; they count as not finite.
LARGEST = 2.0**37


def on_grid(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and grid vectors (whole numbers) for each length, or for `size` alone."""
    for places, found in matrices(column):
        if size in (None, found.shape[1]):
            fits = (np.abs(found) < LARGEST).all(axis=1)
            yield places[fits], np.floor(GRID * found[fits]).astype(np.int64) + SHIFT


class Centre:
    """The mean of n grid vectors: a whole part, and the rest as an exact sum."""

    def __init__(self, n: int, totals: list[int]):
        self.n = n
        self.whole = [round(total / n) for total in totals]
        self.rest = [total - n * whole for total, whole in zip(totals, self.whole)]

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - np.array(self.whole, np.int64)) - np.array([rest / self.n for rest in self.rest])

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * x - total)^2 for each vector."""
        near = grid - np.array(self.whole, np.int64)
        if near.size and max(np.abs(near).max(), self.n) > 1 << 24:
            near = near.astype(object)
        squares, along = (near * near).sum(axis=1), near @ np.array(self.rest, near.dtype)
        own = sum(rest * rest for rest in self.rest)
        return [self.n**2 * int(s) - 2 * self.n * int(a) + own for s, a in zip(squares, along)]


def _sums(vectors: DataFrame) -> Centre | None:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grid in on_grid(batch.column(0)):
                n, size = grid.shape
                columns = [np.full(size, size), np.arange(size), np.full(size, n), grid.sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["size", "place", "n", "total"])

    sums = vectors.mapInArrow(read, "size long, place long, n long, total long").groupBy("size", "place")
    rows = sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    n, size = max(((r.n, r.size) for r in rows), default=(0, 0))
    totals = {r.place: int(r.total) for r in rows if r.size == size}
    return Centre(n, [totals[k] for k in range(size)]) if n else None


def _covariance(vectors: DataFrame, centre: Centre, basis: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what `basis` makes of all centred vectors. Each task sends
    one matrix, by entries."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for _, grid in on_grid(batch.column(0), len(centre.whole)):
                own = basis(centre.centred(grid))
                total = total + own.T @ own
        if np.ndim(total):
            rows, columns = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(total[rows, columns])], ["a", "b", "value"]
            )

    entries = vectors.mapInArrow(read, "a int, b int, value double").groupBy("a", "b").agg(F.sum("value").alias("value"))
    found = entries.toPandas()
    out = np.zeros((found["b"].max() + 1,) * 2)
    out[found["a"], found["b"]] = out[found["b"], found["a"]] = found["value"] / centre.n
    return out


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Every vector along the `count` strongest components, scaled to unit variance.

    vectors has vec_id and embedding. A component c is taken as
    floor(1024 * c) + 100000; mean and covariance are those of all vectors.
    Returns a row for each vector and component:

    - vec_id; component, from 1 by falling variance; n, the number of vectors
    - deviation: n^2 times the vector's squared distance from the mean, exact
      (null beyond 38 digits)
    - whitened; explained, the component's share of the whole variance
    - identity_error: how far the covariance of all whitened values is from
      the identity at most, one number for all rows

    Vectors that are null, empty or hold null, non-finite or huge components
    (2^37 and more) are left out, as are those of another length than most.
    Repeated rows and ids each count, and a null vec_id stays null. Directions
    without variance are no components, so equal vectors, a single one or an
    empty table give no rows. Other columns are left out.
    """
    only = vectors.select("embedding")
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    centre = _sums(only)
    covariance = _covariance(only, centre, lambda own: own) if centre else np.zeros((1, 1))
    variances, directions = largest_pairs(covariance, count)
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(_covariance(only, centre, lambda own: own @ scaled) - np.eye(len(variances))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, grid in on_grid(batch.column("embedding"), len(centre.whole)):
                far = [Decimal(d) if d < 10**38 else None for d in centre.deviations(grid)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(places)),
                        pa.array(far, pa.decimal128(38, 0)),
                        pa.array((centre.centred(grid) @ scaled).tolist(), pa.list_(pa.float64())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
