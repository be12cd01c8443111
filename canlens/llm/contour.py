"""Largest eigenpairs of a symmetric matrix by contour integration.

The spectrum is cut into intervals. Within each, a quadrature of complex
shifted solves projects random vectors onto the interval's eigenvectors, and a
Rayleigh-Ritz step extracts them (the FEAST method: Polizzi, "Density-matrix-based
algorithm for solving eigenvalue problems", 2009). Inertia counts tell how many
eigenvalues an interval holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Quadrature points on the upper half of each contour.
POINTS = 8
# Rounds of projection and extraction before the search space is widened.
ROUNDS = 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same
    eigenvalues, by Householder reflections."""
    rest, beside = np.array(matrix, float), []
    diagonal = []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        column, rest = rest[1:, 0], rest[1:, 1:]
        length = np.copysign(np.linalg.norm(column), column[0])
        beside.append(-length)
        mirror = column.copy()
        mirror[0] += length
        norm = np.linalg.norm(mirror)
        if norm > 0:
            mirror /= norm
            turned = rest @ mirror
            turned -= mirror * (mirror @ turned)
            rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return np.array([*diagonal, *rest.diagonal()]), np.array(beside)


def count_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: the negative pivots of the
    shifted tridiagonal matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, found = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for value, off in zip(diagonal, [0.0, *beside]):
        pivot = value - shifts - off * off / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def intervals(diagonal: np.ndarray, beside: np.ndarray, low: float, high: float, most: int) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues) from the top down. An interval with more than
    `most` eigenvalues is cut in its widest gap, unless they all but coincide."""
    below = count_below(diagonal, beside, np.array([low, high]))
    held = int(below[1] - below[0])
    if held <= most or high - low < 1e-13:
        if held:
            yield _off_border(diagonal, beside, low, high), high, held
        return
    points = np.linspace(low, high, 67)[1:-1]
    counts = count_below(diagonal, beside, points)
    middle = len(points) // 4
    edges = np.flatnonzero(np.diff(counts[middle:-middle], prepend=-1, append=-1)) + middle
    widest = np.argmax(np.diff(edges))
    cut = (points[edges[widest]] + points[edges[widest + 1] - 1]) / 2
    yield from intervals(diagonal, beside, cut, high, most)
    yield from intervals(diagonal, beside, low, cut, most)


def _off_border(diagonal: np.ndarray, beside: np.ndarray, low: float, high: float) -> float:
    """About halfway from low to the smallest eigenvalue above it, since
    eigenvalues right at a contour are hard to tell apart from those inside."""
    below, free = count_below(diagonal, beside, np.array([low]))[0], low
    for _ in range(20):
        middle = (free + high) / 2
        if count_below(diagonal, beside, np.array([middle]))[0] == below:
            free = middle
        else:
            high = middle
    return (low + free) / 2


def pairs_between(matrix: np.ndarray, low: float, high: float, held: int) -> tuple[np.ndarray, np.ndarray]:
    """The `held` eigenvalues between low and high, and their unit vectors."""
    n, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(1j * np.pi / 2 * (1 - points))
    solvers = [np.linalg.inv((centre + turn) * np.eye(n) - matrix) for turn in turns]
    projector = sum((weight / 2 * turn * solver).real for weight, turn, solver in zip(weights, turns, solvers))
    for size in (min(n, held * 3 // 2 + 4), n):
        basis = np.random.default_rng(size).normal(size=(n, size))
        last = np.inf
        for _ in range(ROUNDS):
            space, _ = np.linalg.qr(projector @ basis)
            values, turned = np.linalg.eigh(space.T @ matrix @ space)
            basis = space @ turned
            inside = (values >= low) & (values < high)
            error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            if inside.sum() == held and error < 1e-11 and error >= last / 2:
                return values[inside], basis[:, inside]
            last = error
    raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, {int(inside.sum())} were found")


def largest_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a positive semidefinite matrix,
    falling, and their unit vectors as columns. Each vector's largest entry is
    positive. Eigenvalues that rounding could have made (below 1e-11 of the
    trace) are left out."""
    trace = np.trace(matrix)
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    scaled = matrix / trace
    values, vectors = [], []
    for low, high, held in intervals(*tridiagonal(scaled), 1e-11, 1.001, max(count, 4)):
        own, basis = pairs_between(scaled, low, high, held)
        values += own[::-1].tolist()
        vectors += basis.T[::-1].tolist()
        if len(values) >= count:
            break
    found = np.reshape(vectors[:count], (-1, len(matrix))).T
    signs = np.sign(np.take_along_axis(found, np.abs(found).argmax(axis=0)[None], 0)) if found.size else 1
    return np.array(values[:count]) * trace, found * signs
