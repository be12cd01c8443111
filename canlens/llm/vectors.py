"""Batches of vectors as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector in a list column: the places of its rows, and
    the vectors as one matrix of doubles. Vectors that are null, empty or hold
    null or non-finite components are left out."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        places = np.flatnonzero(sizes == size)
        values = column.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        found = values.reshape(-1, size)
        finite = np.isfinite(found).all(axis=1)
        yield places[finite], found[finite]
