"""Whitening, hard negatives and highest inner products against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tranchelab.llm import blocks, pivot_search
from tranchelab.llm.blocks import scaled_vectors
from tranchelab.llm.hard_negatives import ResidueProduct, hard_negatives
from tranchelab.llm.pivot_search import highest_products
from tranchelab.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string, x string, rank string"


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Made-up vectors in clusters, with a large group of near copies and some equal ones."""
    random = np.random.default_rng(1)
    found = random.standard_normal((8, 24))[np.arange(400) % 8] + 0.5 * random.standard_normal((400, 24))
    found[100:220] = found[0] + 0.02 * random.standard_normal((120, 24))
    found[220:240] = found[1]
    return found


@pytest.fixture(scope="module")
def vectors(spark, points):
    """The points with clashing extra columns, and rows that take no part: ids of 900 and more."""
    odd = [(900, None), (901, [float("nan")] * 24), (902, [None] * 24), (903, [float("inf")] * 24), (904, [1e300] * 24)]
    rows = [(i, p.tolist(), i % 3) for i, p in enumerate(points)] + [(i, p, 1) for i, p in odd]
    return spark.createDataFrame([(*row, "a", None, "b") for row in rows], SCHEMA)


def test_whitening_equals_the_eigenvectors(vectors, points):
    found = whitened_vectors(vectors, count=4).orderBy("vec_id", "component").toPandas()
    assert len(found) == 4 * len(points) and found.component.tolist() == [1, 2, 3, 4] * len(points)
    x = np.floor(256 * points)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    plain = (x - fit.mean(0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(got * np.sign((got * plain).sum(0)), plain, atol=1e-9)
    np.testing.assert_allclose(found.explained[:4], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9
    assert [int(d) for d in found.deviation[::4]] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).astype(int).tolist()


def test_whitening_finds_equal_variances(spark):
    corners = [(i, [a, b, c]) for i, (a, b, c) in enumerate(np.ndindex(2, 2, 2))]
    rows = [(i, [float(c) for c in corner]) for i, corner in corners]
    found = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1).toPandas()
    assert len(found) == 24 and np.allclose(found.explained, 1 / 3)
    assert np.allclose(found.groupby("vec_id").whitened.apply(lambda w: (w ** 2).sum()), 3)


def test_whitening_without_variance(vectors, spark):
    one = whitened_vectors(vectors.where("vec_id = 3").union(vectors.where("vec_id = 3"))).toPandas()
    assert len(one) == 8 and one.whitened.isna().all() and set(one.n) == {1} and set(one.deviation) == {0}
    assert whitened_vectors(vectors.where("vec_id >= 900")).count() == 0
    large = whitened_vectors(spark.createDataFrame([(1, [2.0 ** 29]), (None, [0.0])], "vec_id long, embedding array<double>"), scale=1)
    assert {int(r.deviation) for r in large.collect()} == {2 ** 58}


def _best(points: np.ndarray, scale: int, query: int, k: int) -> list[tuple[int, int]]:
    x = np.floor(scale * points).astype(np.int64)
    score = x @ x[query]
    order = [int(i) for i in np.lexsort((np.arange(len(x)), -score)) if i != query]
    return [(i, int(score[i])) for i in order[:k]]


@pytest.mark.parametrize("annulus,queries", [(2048, 65_536), (16, 3)])
def test_search_equals_all_products(vectors, points, monkeypatch, annulus, queries):
    monkeypatch.setattr(pivot_search, "ANNULUS_ROWS", annulus)  # small annuli: several rounds
    monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", queries)
    rows = scaled_vectors(vectors, 1024)
    found = highest_products(rows, rows.where("id % 40 = 0"), k=10).orderBy("query_id", "rank").collect()
    assert [r["rank"] for r in found] == [*range(1, 11)] * 10
    for i, query in enumerate(range(0, 400, 40)):
        assert [(r.vec_id, r.score) for r in found[10 * i:10 * i + 10]] == _best(points, 1024, query, 10)


def test_search_in_few_rows(vectors, spark):
    rows = scaled_vectors(vectors.where("vec_id < 4"), 1024)
    assert highest_products(rows.union(rows), rows).count() == 12
    assert highest_products(rows.where("false"), rows).count() == highest_products(rows, rows.where("false")).count() == 0
    zero = scaled_vectors(spark.createDataFrame([(i, [0.0, 0.0][:i]) for i in range(3)] + [(None, [1.0])],
                                                "vec_id long, embedding array<double>"), 1)
    assert {tuple(r) for r in highest_products(zero, zero, k=1).collect()} == {(0, 1, 1, 0), (1, 1, 0, 0), (2, 1, 0, 0)}


@pytest.mark.parametrize("dimension,size", [(1, 2 ** 30), (24, 400), (3000, 2 ** 24)])
def test_products_modulo_primes_are_exact(dimension, size):
    random = np.random.default_rng(2)
    a, b = (random.integers(-size, size + 1, (n, dimension)) for n in (5, 7))
    assert (ResidueProduct(dimension, dimension * size ** 2)(a, b) == a @ b.T).all()


def _negatives(points: np.ndarray, labels: np.ndarray, anchor: int) -> list[tuple]:
    x = np.floor(256 * points).astype(np.int64)
    score, order = x @ x[anchor], np.lexsort((np.arange(len(x)), -(x @ x[anchor])))
    found = []
    for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
        near = [i for i in order if labels[i] != labels[anchor] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
        found += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near[:10], 1)]
    return sorted(found)


def test_negatives_equal_a_plain_search(vectors, points, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 64)
    monkeypatch.setattr(blocks, "BLOCK_QUERIES", 4)
    rows = scaled_vectors(vectors.union(vectors.where("vec_id = 80")), 256, label_col="label")
    found = sorted(map(tuple, hard_negatives(rows, rows.where("id % 40 = 0")).collect()))
    assert found == [row for anchor in range(0, 400, 40) for row in _negatives(points, np.arange(400) % 3, anchor)]


def test_negatives_need_labels_and_positives(vectors):
    rows = scaled_vectors(vectors, 256, label_col="label")
    unlabelled = rows.withColumn("label", F.lit(None).cast("long"))
    assert hard_negatives(unlabelled, rows).count() == hard_negatives(rows, unlabelled).count() == 0
    assert hard_negatives(rows.where("id < 3"), rows.where("id < 3")).count() == 0
