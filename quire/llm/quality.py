"""Quality classifier: regularised quadratic discriminant on text statistics.

Every document is reduced to a few statistics of its whole text (shares of
character kinds, word lengths, repetition), put on a logarithmic scale. Each
class gets a mean and a covariance, shrunk towards the covariance of all
labelled documents. The score of a document is the difference of the two
Gaussian log densities, computed from Mahalanobis distances with Cholesky factors
that are factored once, and mapped to a probability.

All labelled documents are used: the means and covariances are ordinary Spark
aggregates, so only one row per class reaches the driver.

Defined results: NULL and empty texts have the statistics of an empty text and
get a score like any other; labels that are NULL or not 0 or 1 are ignored; with
no usable label of one class every score is that of the other class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.session import stored
from quire.sources.tables import read_table

SHRINKAGE = 0.1
RIDGE = 1e-3
STATISTICS = ("length", "upper", "space", "line_end", "digit", "exclamation", "bar", "symbol", "stop", "comma",
              "word_length", "distinct_words", "repeats_last")
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t", b"\n", b"0123456789", b"!", b"|", b"#$%&*@^~<>=+\\/_{}[]", b".?", b",;:")
_KIND_OF_BYTE = np.zeros((256, len(_KINDS)))
for _k, _bytes in enumerate(_KINDS):
    _KIND_OF_BYTE[list(_bytes), _k] = 1


def text_statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS`` for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF_BYTE
    tokens = (text or "").split()
    n = max(1, len(tokens))
    again = sum(map(str.__eq__, tokens, tokens[1:]))
    return [np.log1p(len(data)), *np.log(counts / max(1, len(data)) + 1e-3), np.log1p(len(data) / n),
            np.log((len(set(tokens)) + 1) / (n + 1)), np.log(again / n + 1e-2)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([text_statistics(t) for t in batch])


@dataclass
class QuadraticDiscriminant:
    """Two Gaussians with cached inverse Cholesky factors."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QuadraticDiscriminant:
        """From the row count, sum and summed outer products of each class."""
        d = sums.shape[1]
        total = max(counts.sum(), 1)
        centre = sums.sum(0) / total
        pooled = products.sum(0) / total - np.outer(centre, centre) + RIDGE * np.eye(d)
        means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centre)
        factors, constants = [], []
        for k in range(2):
            own = products[k] / counts[k] - np.outer(means[k], means[k]) if counts[k] else pooled
            lower = np.linalg.cholesky((1 - SHRINKAGE) * own + SHRINKAGE * pooled + RIDGE * np.eye(d))
            factors.append(np.linalg.inv(lower))
            constants.append(np.log((counts[k] + 1e-9) / total) - np.log(np.diag(lower)).sum())
        return cls(means, np.array(factors), np.array(constants))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame) -> QuadraticDiscriminant:
    """Fit on rows ``(stats, label)``, of any number."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("stats")[i] for i in range(d)]
    rows = (labelled.where(F.col("label").isin(0, 1)).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in x]).alias("sums"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect())
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in rows:
        counts[row.label], sums[row.label] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products):
            products[row.label, i, j] = products[row.label, j, i] = value
    return QuadraticDiscriminant.from_moments(counts, sums, products)


def score(model: QuadraticDiscriminant, stats: Column) -> Column:
    @F.pandas_udf(T.DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.stack(batch)) if len(batch) else [], dtype="float64")

    return scored(stats)


def held_out(id_col: str) -> Column:
    """A third of the ids, fixed by their checksum, never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``(id, held_out, score, predicted)`` for every document."""
    stats = stored(docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"),
                               statistics(F.col(text_col)).alias("stats")), "text_statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    model = fit(stats.where(~F.col("held_out")).join(known, "id"))
    return (stats.select("id", "held_out", score(model, F.col("stats")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("id", id_col))


def without_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality") -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    stats = docs.where(~held_out(id_col)).select(F.col(id_col).alias("id"), statistics(F.col(text_col)).alias("stats"))
    model = fit(stats.join(known, "id"))
    return docs.where(score(model, statistics(F.col(text_col))) >= 0.5)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
