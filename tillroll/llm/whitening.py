"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Entries become whole numbers, so that sums over any number of rows are exact.
The covariance matrix is never formed: its product with a block of vectors is
one distributed pass over the stored rows, each centred before it is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.eigen import largest_eigenpairs
from tillroll.sources.stages import materialize

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
# Entries that one numpy block holds at most, unless a single row is longer.
BLOCK_ENTRIES = 2_000_000


@dataclass(frozen=True)
class Whitening:
    """What a fit found: rows, exact sums, and components as columns with their eigenvalues.

    ``identity_error`` is the largest absolute entry of the whitened rows' covariance
    minus the identity matrix.
    """

    rows: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """Entries in steps of 1/64, moved by a million, as longs."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT)
                       .cast("long") + SHIFT)


class CentredRows:
    """Rows of whole numbers, stored in blocks of small integers for repeated passes."""

    def __init__(self, numbers: DataFrame, rows: int, sums: list[int]):
        middle = np.array([round(s / rows) for s in sums])
        self.rows, self.size = rows, len(sums)
        # What is left to subtract from a stored entry, exact before its one rounding.
        self.rest = np.array([(s - rows * int(m)) / rows for s, m in zip(sums, middle)])
        size = self.size

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, max(1, BLOCK_ENTRIES // size)):
                    part = batch.column(0).slice(start, max(1, BLOCK_ENTRIES // size))
                    block = part.flatten().to_numpy().reshape(-1, size) - middle
                    kind = np.promote_types(np.min_scalar_type(block.min()),
                                            np.min_scalar_type(block.max()))
                    yield pa.RecordBatch.from_pydict(
                        {"kind": [kind.str], "data": [block.astype(kind).tobytes()]})

        self.blocks = materialize(numbers.mapInArrow(pack, "kind string, data binary"))

    def _summed(self, of_block) -> np.ndarray:
        """Sum over all blocks of the array that ``of_block`` makes of centred rows."""
        rest, size = self.rest, self.size

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for kind, data in zip(*(c.to_pylist() for c in batch.columns)):
                    part = of_block(np.frombuffer(data, kind).reshape(-1, size) - rest)
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_pydict(
                    {"cell": pa.array(np.arange(total.size)), "x": pa.array(total.ravel())})

        cells = (self.blocks.mapInArrow(add, "cell long, x double")
                 .groupBy("cell").agg(F.sum("x").alias("x")).toPandas())
        return cells.sort_values("cell")["x"].to_numpy()

    def trace(self) -> float:
        return float(self._summed(lambda y: np.array([(y * y).sum()]))[0]) / self.rows

    def product(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``."""
        found = self._summed(lambda y: y.T @ (y @ block))
        return found.reshape(block.shape) / self.rows

    def covariance_of(self, vectors: np.ndarray) -> np.ndarray:
        """Covariance of the rows after projection on each of ``vectors``."""
        def of_block(y: np.ndarray) -> np.ndarray:
            projected = y @ vectors
            return projected.T @ projected
        return self._summed(of_block).reshape(2 * (vectors.shape[1],)) / self.rows


def fit_whitening(numbers: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on the only column of ``numbers``, arrays of longs that all have one length.

    Directions in which the rows don't vary are left out, so there may be fewer than
    ``components``, and none for equal rows. Without rows the result is None. Raises
    ValueError when lengths differ.
    """
    numbers = numbers.toDF("x")
    summed = (numbers.select(F.posexplode("x").alias("place", "x"))
              .groupBy("place").agg(F.sum("x").alias("total"), F.count("x").alias("n"))
              .orderBy("place").collect())
    if not summed:
        return None
    rows = summed[0]["n"]
    if summed[-1]["n"] != rows:
        raise ValueError("vectors differ in length")
    sums = [r["total"] for r in summed]
    data = CentredRows(numbers, rows, sums)
    trace = data.trace()
    if trace == 0:
        return Whitening(rows, tuple(sums), np.empty(0), np.empty((len(sums), 0)), 0.0, 0.0)
    values, vectors = largest_eigenpairs(data.product, len(sums), components)
    varying = values > len(sums) * np.finfo(float).eps * values[0]
    values, vectors = values[varying], vectors[:, varying]
    covariance = data.covariance_of(vectors / np.sqrt(values))
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(rows, tuple(sums), values, vectors, trace, error)


def _squares(off: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; None where it exceeds a long."""
    largest = max(abs(int(off.min())), abs(int(off.max()))) if off.size else 0
    if off.shape[1] * largest**2 < 2**63:
        return (off * off).sum(axis=1).tolist()
    return [s if s < 2**63 else None for s in (off.astype(object) ** 2).sum(axis=1)]


def whiten(model: Whitening, numbers: Column) -> Column:
    """Struct of a row's whitened components and its deviation.

    The deviation is the exact sum over all entries of (rows x entry - sum of
    entries) squared, null where that exceeds a long.
    """
    sums = np.array(model.sums)
    scaled = model.vectors / np.sqrt(model.eigenvalues)

    @F.arrow_udf("components array<double>, deviation long")
    def project(rows: pa.Array) -> pa.Array:
        off = rows.flatten().to_numpy().reshape(len(rows), -1) * model.rows - sums
        found = off / model.rows @ scaled
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(found.ravel())),
             pa.array(_squares(off), pa.int64())], ["components", "deviation"])

    return project(numbers)
