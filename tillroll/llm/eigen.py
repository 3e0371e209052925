"""Largest eigenpairs of a symmetric matrix that is known only by its products.

Jacobi-Davidson on blocks: the current approximations of all wanted vectors are
corrected together, so that one product with a block of vectors, which may be a
pass over a large table, serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Vectors beyond the wanted ones that the search starts with.
EXTRA_VECTORS = 8
# A pair is final when its residual is this small beside the largest eigenvalue.
PRECISION = 100 * np.finfo(float).eps


def minres(product: Product, right: np.ndarray, steps: int = 10,
           tolerance: float = 0.05) -> np.ndarray:
    """Approximate solutions x of ``product(x) = right``, one system per column.

    Ends when every residual has shrunk to ``tolerance`` of its start, or after ``steps``.
    """
    start = np.linalg.norm(right, axis=0)
    inverse = lambda x: np.divide(1.0, x, out=np.zeros_like(x), where=x > 0)
    solution = np.zeros_like(right)
    before, vector = np.zeros_like(right), right * inverse(start)
    older, old = np.zeros_like(right), np.zeros_like(right)
    beta, rest = np.zeros_like(start), start.copy()
    cosines, sines = (np.ones_like(start),) * 2, (np.zeros_like(start),) * 2
    for _ in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(axis=0)
        image = image - alpha * vector - beta * before
        next_beta = np.linalg.norm(image, axis=0)
        diagonal = cosines[1] * alpha - cosines[0] * sines[1] * beta
        above = sines[1] * alpha + cosines[0] * cosines[1] * beta
        pivot = np.hypot(diagonal, next_beta)
        direction = (vector - sines[0] * beta * older - above * old) * inverse(pivot)
        cosines = cosines[1], diagonal * inverse(pivot)
        sines = sines[1], next_beta * inverse(pivot)
        solution += cosines[1] * rest * direction
        rest = -sines[1] * rest
        older, old = old, direction
        before, vector, beta = vector, image * inverse(next_beta), next_beta
        if np.all(np.abs(rest) <= tolerance * start):
            break
    return solution


def _orthonormal(block: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``others``."""
    norms = np.linalg.norm(block, axis=0)
    block = block[:, norms > 0] / norms[norms > 0]
    for _ in range(2):
        block = block - others @ (others.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block[:, :len(others) - others.shape[1]]


def largest_eigenpairs(product: Product, size: int, count: int,
                       rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the symmetric matrix of ``size`` rows with a block of
    columns. Pairs are locked, largest first, when their residual reaches double
    precision. Raises ArithmeticError when that takes more than ``rounds`` rounds.
    """
    count = min(count, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    start = np.random.default_rng(0).standard_normal((size, min(size, count + EXTRA_VECTORS)))
    basis = _orthonormal(start, locked)
    image = product(basis)
    for _ in range(rounds):
        ritz_values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * ritz_values[:wanted]
        largest = max(values[0] if len(values) else 0.0, ritz_values[0])
        final = np.linalg.norm(residual, axis=0) <= PRECISION * largest
        if basis.shape[1] + len(values) == size:
            final[:] = True  # the search covers the whole space
        done = int(np.argmin(np.append(final, False)))
        locked = np.hstack([locked, basis[:, :done]])
        values = np.append(values, ritz_values[:done])
        if len(values) == count:
            return values, locked
        kept = slice(done, done + 2 * count + EXTRA_VECTORS)
        basis, image, residual = basis[:, kept], image[:, kept], residual[:, done:]
        shift = ritz_values[done:wanted]
        known = np.hstack([locked, basis[:, :len(shift)]])
        project = lambda block: block - known @ (known.T @ block)
        correction = minres(lambda t: project(product(t) - t * shift), project(-residual))
        added = _orthonormal(correction, np.hstack([locked, basis]))
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise ArithmeticError(f"{count - len(values)} eigenpairs left after {rounds} rounds")
