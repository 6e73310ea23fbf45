"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Jacobi-Davidson for several pairs at once.  A Rayleigh-Ritz step takes the best pairs that
the search basis holds.  Each pair that isn't exact yet gets a correction: the matrix,
shifted by the pair's value and projected away from all pairs in hand, is solved for the
pair's residual by a few steps of MINRES.  The corrections extend the basis.  A pair whose
residual has reached double precision is locked: it stays as it is, and the search goes on
at right angles to it.  One product with a block of vectors serves all pairs, since each
product may be a pass over a large table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
EXACT = 64 * np.finfo(float).eps
INNER_STEPS = 3


def orthonormal(new: np.ndarray, *held: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to those held."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        for own in held:
            new = new - own @ (own.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def minres(product: Product, shifts: np.ndarray, away: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of P (A - shift) P x = right, column by column, where P
    projects away from the columns of ``away``; ``right`` is at right angles to them."""
    size = np.maximum(np.linalg.norm(right, axis=0), 1e-300)
    vector, earlier, beta = right / size, np.zeros_like(right), np.zeros(len(size))
    found, near, far = (np.zeros_like(right) for _ in range(3))
    left, cos, sin, cos_before, sin_before = size, *(np.full(len(size), x) for x in (1.0, 0.0, 1.0, 0.0))
    for _ in range(steps):
        image = product(vector) - vector * shifts
        image = image - away @ (away.T @ image) - earlier * beta
        alpha = (vector * image).sum(axis=0)
        image = image - vector * alpha
        following = np.linalg.norm(image, axis=0)
        over = sin_before * beta
        upper = cos * cos_before * beta + sin * alpha
        middle = cos * alpha - sin * cos_before * beta
        pivot = np.maximum(np.hypot(middle, following), 1e-300)
        cos_before, sin_before = cos, sin
        cos, sin = middle / pivot, following / pivot
        direction = (vector - near * upper - far * over) / pivot
        found = found + direction * (cos * left)
        left = -sin * left
        far, near = near, direction
        earlier, vector, beta = vector, image / np.maximum(following, 1e-300), following
    return found


def leading_eigenpairs(product: Product, size: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` largest eigenvalues (at most ``size``) in falling order, their unit
    vectors as columns, and the largest residual relative to the first value.  ``product``
    multiplies the matrix, which has no negative eigenvalues, by a block of columns."""
    count = min(count, size)
    random = np.random.default_rng(seed)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(random.standard_normal((size, min(size, count + 2))))
    images, best, idle, worst = product(basis), np.inf, 0, 0.0
    while len(values) < count:
        inner = basis.T @ images
        found, turned = np.linalg.eigh((inner + inner.T) / 2)
        basis, images, found = basis @ turned[:, ::-1], images @ turned[:, ::-1], found[::-1]
        wanted = count - len(values)
        errors = images[:, :wanted] - basis[:, :wanted] * found[:wanted]
        errors -= locked @ (locked.T @ errors)
        top = max(found[0], values[0] if len(values) else 0.0, 1e-300)
        sizes = np.linalg.norm(errors, axis=0) / top
        complete = locked.shape[1] + basis.shape[1] >= size
        idle = 0 if sizes.sum() < best / 2 else idle + 1
        best = min(best, sizes.sum())
        done = wanted if complete or idle > 5 else int(np.argmin(np.r_[sizes <= EXACT, False]))
        if done:
            worst, best = max(worst, float(sizes[:done].max())), np.inf
            locked, values = np.c_[locked, basis[:, :done]], np.r_[values, found[:done]]
            basis, images, found, errors = basis[:, done:], images[:, done:], found[done:], errors[:, done:]
            if len(values) == count:
                break
        if basis.shape[1] > 8 * count:
            basis, images = basis[:, : 3 * count], images[:, : 3 * count]
        wanted = errors.shape[1]
        away = np.c_[locked, basis[:, :wanted]]
        steps = minres(product, found[:wanted], away, -(errors - away @ (away.T @ errors)), INNER_STEPS)
        new = orthonormal(steps, locked, basis)
        if new.shape[1] == 0:
            new = orthonormal(random.standard_normal((size, 1)), locked, basis)
        basis, images = np.c_[basis, new], np.c_[images, product(new)]
    return values, locked, worst
