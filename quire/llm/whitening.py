"""Embedding whitening: decorrelated coordinates of unit variance, by Jacobi-Davidson.

The covariance matrix is never built. Each step of the eigenpair search multiplies it
by a small block of vectors in one pass over the distinct embeddings, spread over all
tasks; only sums as large as that block come back to the driver.

Entries are first turned into whole numbers (``fixed_point``), so that counts, means and
deviations are exact whatever the order in which rows are added. Every distinct vector
counts once in the fit, however often it is repeated, and every usable row is
transformed. Rows without a usable vector (see ``usable_vectors``) are left out. Fewer
components come back where the data vary in fewer directions, and none at all for an
empty table or equal vectors. Ids may be NULL or repeated; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.eigen import leading_pairs
from quire.llm.vectors import matrix, usable_vectors
from quire.session import stored
from quire.sources.tables import read_table

NO_VARIANCE = 1e-12  # of the largest eigenvalue: below it, a direction is only rounding noise
COMBINING_TASKS = 8


def fixed_point(vector: Column | str, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Every entry as the whole number ``floor(scale * entry) + shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all rows of ``vector`` of an array that ``measure`` gives for a matrix of rows.

    Every task sends one partial sum; a few tasks add these up before the driver does.
    None if there are no rows.
    """

    def add_up(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for array in arrays:
            found = array if found is None else found + array
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary()), pa.array([found.dtype.str]),
                                              pa.array([list(found.shape)], pa.list_(pa.int64()))], names=["sum", "kind", "shape"])

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row in batch.to_pylist():
            yield np.frombuffer(row["sum"], row["kind"]).reshape(row["shape"])

    def per_task(batches):
        return add_up(measure(matrix(b.column(0))) for b in batches if len(b))

    def combined(batches):
        return add_up(array for b in batches for array in read(b))

    schema = "sum binary, kind string, shape array<long>"
    partial = vectors.select("vector").mapInArrow(per_task, schema)
    rows = partial.repartition(COMBINING_TASKS).mapInArrow(combined, schema).collect()
    return sum(np.frombuffer(bytes(r["sum"]), r["kind"]).reshape(r["shape"]) for r in rows) if rows else None


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation of whole-number vectors."""

    n: int  # distinct vectors in the fit
    sums: np.ndarray  # of every dimension over these
    eigenvalues: np.ndarray  # falling
    directions: np.ndarray  # unit eigenvectors as columns
    variance: float  # of all dimensions together
    identity_error: float = 0.0  # largest entry of (covariance of the whitened fit - identity)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean. The whole part is taken off first, so nothing is rounded away."""
        whole = self.sums // self.n
        return (rows - whole) - (self.sums - whole * self.n) / self.n

    def transform(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.eigenvalues)

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """The exact sum of ``(n * x - sum)^2`` of each row; NULL where it exceeds 64 bits."""
        whole = self.sums // self.n
        away = self.n * (rows - whole) - (self.sums - whole * self.n)
        too_large = np.sum(away.astype(np.float64) ** 2, axis=1) > 2.0**62
        return pa.array(np.sum(away * away, axis=1), pa.int64(), mask=too_large)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on each distinct ``vector`` once; None if the vectors do not vary."""
    distinct = stored(vectors.select("vector").distinct(), "distinct_vectors")
    sums = total(distinct, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if sums is None:
        return None
    n, sums = int(sums[-1]), sums[:-1]
    plain = Whitening(n, sums, np.ones(len(sums)), np.eye(len(sums)), 0.0)
    variance = float(total(distinct, lambda rows: np.sum(plain.centred(rows) ** 2))) / n
    if variance == 0:
        return None

    def product(block: np.ndarray) -> np.ndarray:
        def measure(rows: np.ndarray) -> np.ndarray:
            centred = plain.centred(rows)
            return centred.T @ (centred @ block)
        return total(distinct, measure) / n

    values, directions = leading_pairs(product, len(sums), components)
    kept = values > NO_VARIANCE * values[0]
    fitted = Whitening(n, sums, values[kept], directions[:, kept], variance)

    def white_products(rows: np.ndarray) -> np.ndarray:
        white = fitted.transform(rows)
        return np.vstack((white.T @ white, white.sum(axis=0)))

    white = total(distinct, white_products) / n
    covariance = white[:-1] - np.outer(white[-1], white[-1])
    return replace(fitted, identity_error=float(np.abs(covariance - np.eye(len(covariance))).max()))


def whitened(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``(id, deviation, whitened)``: the distance of each row from the mean, see
    ``Whitening.deviations``, and its coordinates by falling variance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = matrix(batch.column(1))
                white = fitted.transform(rows)
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), fitted.deviations(rows), pa.ListArray.from_arrays(bounds, white.ravel())],
                    names=["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")


def whitened_components(table: DataFrame, components: int = 16, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component (from 1): the whitened coordinate, the share
    of all variance that the component explains, and figures to judge the fit by."""
    usable = usable_vectors(table, id_col, vector_col)
    vectors = usable.select("id", fixed_point("vector").alias("vector"))
    fitted = fit_whitening(vectors, components)
    kind = usable.schema["id"].dataType.simpleString()
    if fitted is None:
        return table.sparkSession.createDataFrame(
            [], f"{id_col} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(e)) for e in fitted.eigenvalues / fitted.variance])
    return (whitened(vectors, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened coordinates of every embedding."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
