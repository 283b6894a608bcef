"""Vector operators against brute force, on small vectors made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives, nearest, whitening
from quire.llm.eigen import leading_pairs, minres

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, list int, component string"
ODD = [None, [], [None] * 12, [float("nan")] + [0.5] * 11, [float("inf")] * 12, [1.0, 2.0]]


def table(spark, vectors, labels):
    """Rows with clashing column names, repeated vectors and rows that cannot take part."""
    rows = [(k, v.tolist(), int(lab), "x", "y", 1, "z") for k, (v, lab) in enumerate(zip(vectors, labels))]
    odd = [(10_000 + k, v, 1, None, None, None, None) for k, v in enumerate(ODD)]
    return spark.createDataFrame(rows + odd + [(None, vectors[0].tolist(), None, "x", "y", 1, "z")], SCHEMA)


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(5)
    labels = draw.integers(0, 3, 600)
    vectors = (draw.standard_normal((600, 12)) + 1.5 * draw.standard_normal((3, 12))[labels]).astype(np.float32)
    vectors[300:500] = vectors[300]  # a third of all rows are copies
    vectors[7] = vectors[8]
    return vectors, labels


@pytest.fixture(scope="module")
def embeddings(spark, data):
    return table(spark, *data)


def test_eigenpairs_of_a_large_matrix():
    rows = np.random.default_rng(1).standard_normal((900, 240)) * np.arange(1, 241) ** -0.3
    matrix = rows.T @ rows
    calls = []

    def product(block):
        calls.append(block.shape[1])
        return matrix @ block

    values, vectors = leading_pairs(product, 240, 10)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:10], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert max(calls) <= 20
    right = rows[:3].T
    assert np.allclose(matrix @ minres(lambda b: matrix @ b, right, 400), right, atol=1e-6)


def test_whitening_equals_a_dense_solution(spark, embeddings, data):
    got = whitening.whitened_components(embeddings, 5).toPandas()
    x = np.floor(64 * data[0].astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    by_id = got[got.vec_id.notna()].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - mean) @ vectors[:, :5] / np.sqrt(values[:5])
    assert np.allclose(by_id * np.sign((by_id * want).sum(axis=0)), want, atol=1e-8)
    first = got[(got.component == 1) & got.vec_id.notna()].sort_values("vec_id")
    assert (first.deviation.to_numpy() == ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1)).all() and (got.n == n).all()
    assert np.allclose(sorted(set(got.explained), reverse=True), values[:5] / values.sum()) and got.identity_error.max() < 1e-10
    assert got.vec_id.isna().sum() == 5  # the row without an id is transformed too


def test_whitening_of_data_without_variance(spark, embeddings):
    assert whitening.whitened_components(embeddings.limit(0)).count() == 0
    assert whitening.whitened_components(embeddings.where("vec_id BETWEEN 300 AND 499")).count() == 0
    flat = spark.createDataFrame([(k, [float(k), 1.0, 2.0]) for k in range(5)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whitened_components(flat).collect()} == {1}


def test_nearest_neighbours_find_nearly_all(embeddings, data):
    vectors = data[0].astype(float)
    got = nearest.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        mine = got[got.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, distance[mine.vec_id], rtol=1e-14)
        assert mine.sort_values(["score", "vec_id"]).vec_id.tolist() == mine.vec_id.tolist()
        hits += len(set(mine.vec_id) & set(np.lexsort((np.arange(600), distance))[:10]))
    assert hits >= 0.95 * 300


def test_nearest_neighbours_of_few_rows(spark, embeddings):
    few = nearest.nearest_neighbours(embeddings.where("vec_id < 4"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]
    assert nearest.nearest_neighbours(embeddings.limit(0), F.lit(True)).count() == 0
    zero = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(zero, F.lit(True)).count() == 0


def test_hard_negatives_equal_brute_force(embeddings, data):
    x, labels = np.floor(256 * data[0].astype(float)).astype(int), data[1]
    got = [tuple(r) for r in hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 10 == 0).collect()]
    want, ids = set(), np.arange(len(x))
    for anchor in range(0, 600, 10):
        scores = x @ x[anchor]
        order = np.lexsort((ids, -scores))
        for positive in order[(labels[order] == labels[anchor]) & (order != anchor)][:5]:
            s = scores[positive]
            others = order[labels[order] != labels[anchor]]
            fits = others[(30 * s <= 100 * scores[others]) & (100 * scores[others] <= 90 * s)][:10]
            want |= {(anchor, positive, rank, other, s, scores[other]) for rank, other in enumerate(fits, 1)}
    assert len(got) == len(want) and set(got) == want


def test_hard_negatives_without_anchors_or_positives(embeddings):
    assert hard_negatives.hard_negatives(embeddings.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(embeddings.where("vec_id < 3"), F.col("vec_id") == 7).count() == 0
    assert hard_negatives.hard_negatives(embeddings.where("vec_id = 1"), F.lit(True)).count() == 0


def test_intervals_hold_every_similarity(data):
    x = np.floor(256 * data[0].astype(float)).astype(int)
    turns = hard_negatives.rotations(12)
    signs, weights = hard_negatives.codes(x, turns)
    for anchor in x[:40]:
        bounds = hard_negatives.Anchor(anchor, turns).intervals(signs, weights)
        counted, off = next(bounds)
        for _ in range(hard_negatives.LEVELS - hard_negatives.FIRST_CHECK):
            assert (np.abs(counted - x @ anchor) <= off).all()
            counted, off = bounds.send(None)
        assert (np.abs(counted - x @ anchor) <= off).all()
        assert off.mean() < 0.2 * np.abs(np.linalg.norm(anchor) * np.linalg.norm(x, axis=1)).mean()


def test_probes_of_many_queries_come_in_bounded_batches(monkeypatch):
    draw = np.random.default_rng(2)
    vectors, centres = draw.standard_normal((500, 8)), draw.standard_normal((40, 8))
    queries = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(vectors.tolist())], names=["id", "vector"])
    whole = pa.Table.from_batches(nearest.probed_lists(queries, centres, vectors[:50], 30, 10))
    monkeypatch.setattr(nearest, "VALUES_AT_ONCE", 2_000)
    parts = list(nearest.probed_lists(queries, centres, vectors[:50], 30, 10))
    assert max(len(p) for p in parts) * 8 <= 2_000
    got = pa.Table.from_batches(parts)
    assert len(got) == 500 * 30
    assert got["id"].equals(whole["id"]) and got["list"].equals(whole["list"])
    assert np.allclose(got["limit"], whole["limit"])
