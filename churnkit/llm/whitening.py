"""Whiten vectors: centre them, turn them to their principal components and scale each of
these to unit variance.

The vectors are packed once into blocks of numbers in the shared checkpoint folder.  The
covariance is never built: its products with a few columns are sums over the blocks, of
each centred vector times its own product with the columns, and its leading eigenpairs
come from those (see ``eigenpairs``).  A product sends one small matrix per task to the
driver, and nothing is shuffled.

Vectors that are null, hold null, infinite or NaN entries, or have another length than
most (the longest of equally frequent lengths) are left out and get null.  Components
without variance are left out as well, so fewer than asked for may remain, none for an
empty table or one of equal vectors.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import stored
from churnkit.llm.eigenpairs import leading_eigenpairs

BLOCK_NUMBERS = 1 << 17


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found: ``count`` vectors with these ``sums``, the unit
    ``components`` as columns, their variances in falling order, the variance of all
    dimensions together, and the largest entry by which the covariance of the whitened
    vectors differs from the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)


def usable_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length, without unusable ones."""
    offsets = column.offsets.to_numpy()
    values = np.asarray(column.values.cast(pa.float64()).fill_null(np.nan))
    wrong = np.r_[0, np.cumsum(~np.isfinite(values))]
    good = column.is_valid().to_numpy(zero_copy_only=False) & (wrong[offsets[1:]] == wrong[offsets[:-1]])
    sizes = np.where(good, np.diff(offsets), 0)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[offsets[rows][:, None] + np.arange(size)]


def packed_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Blocks of usable vectors: their length, number, and numbers in row order."""

    def pack(batches):
        for batch in batches:
            for rows, matrix in usable_rows(batch.column(0)):
                step = max(1, BLOCK_NUMBERS // matrix.shape[1])
                parts = [matrix[i : i + step] for i in range(0, len(rows), step)]
                columns = [[matrix.shape[1]] * len(parts), [len(p) for p in parts], [p.tobytes() for p in parts]]
                kinds = (pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["size", "vectors", "numbers"])

    return stored(vectors.select(F.col(f"`{column}`")).mapInArrow(pack, "size int, vectors long, numbers binary"), "vectors")


def summed(blocks: DataFrame, size: int, part, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(matrix)``, an array of ``shape``, over all blocks."""

    def add(batches):
        total = np.zeros(shape)
        for batch in batches:
            for numbers in batch.column("numbers"):
                total += part(np.frombuffer(numbers.as_buffer(), np.float64).reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = blocks.select("numbers").mapInArrow(add, "total binary").collect()
    return sum((np.frombuffer(row.total).reshape(shape) for row in parts), np.zeros(shape))


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening:
    """Fit on the array column ``column``; sums of whole numbers are exact below 2**53."""
    packed = packed_vectors(vectors, column)
    common = packed.groupBy("size").agg(F.sum("vectors").alias("count")).orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, count = common["size"], common["count"]
    blocks = packed.where(F.col("size") == size)
    sums = summed(blocks, size, lambda rows: rows.sum(axis=0), (size,))
    mean = sums / count

    def spread(rows):
        return ((rows - mean) ** 2).sum(axis=0)

    total = float(summed(blocks, size, spread, (size,)).sum()) / count

    def product(columns):
        def part(rows):
            centred = rows - mean
            return centred.T @ (centred @ columns)

        return summed(blocks, size, part, columns.shape) / count

    if total == 0:
        return Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    variances, turned, _ = leading_eigenpairs(product, size, components)
    real = variances > 1e-12 * total
    model = Whitening(count, sums, turned[:, real], variances[real], total)
    width = int(real.sum())

    def moments(rows):
        whitened = np.c_[model.apply(rows), np.ones(len(rows))]
        return whitened.T @ whitened

    found = summed(blocks, size, moments, (width + 1, width + 1)) / count
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    error = float(np.abs(covariance - np.eye(width)).max())
    return Whitening(count, sums, model.components, model.variances, total, error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector", whitened: str = "whitened") -> DataFrame:
    """``vectors`` with the array ``whitened``, which has one number per component."""
    vectors = vectors.drop(*[whitened] if whitened != column else [])
    others = [name for name in vectors.columns if name != whitened]
    schema = vectors.select(*[F.col(f"`{n}`") for n in others], F.lit(None).cast("array<double>").alias(whitened)).schema
    width = model.components.shape[1]

    def turn(batches):
        for batch in batches:
            found, known = np.zeros((batch.num_rows, width)), np.zeros(batch.num_rows, bool)
            for rows, matrix in usable_rows(batch.column(column)):
                if matrix.shape[1] == len(model.sums):
                    found[rows], known[rows] = model.apply(matrix), True
            ends = pa.array(np.r_[0, np.cumsum(known * width)].astype(np.int32), mask=np.r_[~known, False])
            lists = pa.ListArray.from_arrays(ends, pa.array(found[known].ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), lists], names=[*others, whitened])

    return vectors.mapInArrow(turn, schema)
