"""Newton's method for the penalised logistic regression.

A pass over the rows sums the loss, its gradient and its second derivatives; each task
returns its sums only.  Newton's steps don't depend on the scales of the features, so a
few passes are enough even where one customer, such as a reseller, has values thousands of
times larger than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel


def _packed(rows: DataFrame, features: tuple[str, ...], label: str) -> DataFrame:
    """``rows`` as blocks of numbers (features, a one for the intercept, label), which every
    pass reads as they are instead of converting each row again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [batch.column(f).to_numpy(zero_copy_only=False) for f in features]
            y = batch.column(label).to_numpy(zero_copy_only=False)
            block = np.column_stack([*x, np.ones(batch.num_rows), y])
            yield pa.RecordBatch.from_pydict({"block": pa.array([block.tobytes()], pa.binary())})

    return rows.mapInArrow(pack, "block binary")


def _sums(blocks: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss of ``weights`` (the intercept last), its gradient and second derivatives."""
    size = len(weights)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            for block in batch.column("block"):
                table = np.frombuffer(block.as_buffer()).reshape(-1, size + 1)
                x, y = table[:, :size], table[:, size]
                z = x @ weights
                p = np.exp(-np.logaddexp(0, -z))
                total[0] += (np.logaddexp(0, z) - y * z).sum()
                total[1 : 1 + size] += x.T @ (p - y)
                total[1 + size :] += (x.T @ (x * (p * np.exp(-np.logaddexp(0, z)))[:, None])).ravel()
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    total = np.sum([r.sums for r in blocks.mapInArrow(partial, "sums array<double>").collect()], axis=0)
    return total[0], total[1 : 1 + size], total[1 + size :].reshape(size, size)


def minimise(
    rows: DataFrame, features: tuple[str, ...], label: str, c: float, max_iter: int, tol: float
) -> np.ndarray:
    """Coefficients and, last, the intercept that minimise ``0.5 * |w|^2 + c * loss`` over
    ``rows``, which hold numbers only and both labels."""
    blocks = _packed(rows, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _newton(blocks, len(features), c, max_iter, tol)
    finally:
        blocks.unpersist()


def _newton(blocks: DataFrame, n_features: int, c: float, max_iter: int, tol: float) -> np.ndarray:
    penalty = np.append(np.ones(n_features), 0.0)

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = _sums(blocks, weights)
        return 0.5 * penalty @ weights**2 + c * loss, penalty * weights + c * gradient, np.diag(penalty) + c * curvature

    weights = np.zeros(len(penalty))
    value, gradient, curvature = at(weights)
    for _ in range(max_iter):
        # Solved with a unit diagonal: the features' scales differ by many powers of ten.
        scale = 1 / np.sqrt(np.diag(curvature))
        step = scale * np.linalg.lstsq(curvature * np.outer(scale, scale), -scale * gradient, rcond=None)[0]
        # Twice what the step would gain if the curvature stayed as it is.
        gain = -gradient @ step
        if gain <= tol * tol * max(value, 1.0):
            break
        size = 1.0
        while (new := at(weights + size * step))[0] > value - 1e-4 * size * gain and size > 1e-9:
            size /= 2
        if new[0] >= value:
            break
        weights = weights + size * step
        value, gradient, curvature = new
    return weights
