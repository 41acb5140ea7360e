"""Model fits on the test tables: least squares against NumPy, laws for the trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tranchelab.operators import features


@pytest.fixture(scope="module")
def synthetic(spark):
    """A made-up training frame: label a linear function of the features plus noise."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        x = rng.normal(size=8) * [2, 50, 10, 1, 10, 300, 80, 3] + [5, 300, 110, 2, 0, 0, 0, 1]
        y = 100 + 3 * x[0] + 0.2 * x[1] - 1.5 * x[2] + rng.normal()
        w = 2.0 if i % 5 == 0 else 1.0
        rows.append((f"S{i}", float(y), *map(float, x), w if i < 150 else None))
    cols = ["sec_id", "new_dm", *features.FEATURES, "weight"]
    return spark.createDataFrame(rows, cols)


def _label_range(df):
    r = df.where(F.col("weight").isNotNull()).agg(F.min("new_dm"), F.max("new_dm")).first()
    return r[0], r[1]


def test_approx_medians_within_stated_rank_error(spark):
    import random
    rng = random.Random(11)
    vals = [rng.random() * 100 for _ in range(5000)] + [None] * 50
    rows = [(v, v, v, "Tier 2" if i % 3 else "T1") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "wal double, floater_margin double, mvoc double, tier string")
    got = features.approx_column_medians(df).first()
    present = sorted(v for v in vals if v is not None)
    n = len(present)
    tol = math.ceil(0.01 * n)
    pos = present.index(got.med_wal) + 1
    assert abs(pos - n / 2) <= tol
    exact = features.column_medians(df).first()
    assert exact.med_wal == pytest.approx((present[n // 2 - 1] + present[n // 2]) / 2)


def _training_rows(spark, x, y, w=None):
    rows = [(*map(float, row), float(label), float(weight))
            for row, label, weight in zip(x, y, np.ones(len(y)) if w is None else w)]
    return spark.createDataFrame(rows, [*features.FEATURES, "new_dm", "weight"])


@pytest.fixture(scope="module")
def many(spark):
    """Made-up training rows: 3,000 distinct ones with repeated values in every feature, and their arrays."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 40, 3000), rng.normal(size=(3000, 7)).round(1)])
    y = np.where(x[:, 0] > 20, 100, 0) + 10 * x[:, 1] + rng.normal(size=3000).round(3)
    return _training_rows(spark, x, y), x, y


def _plain_tree(x, y, points, depth):
    """Predictions of a tree grown by trying every cut of every feature."""
    best = None
    if depth and y.min() < y.max():
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for low, high in zip(values, values[1:]):
                left = x[:, f] <= low
                error = sum(((side - side.mean()) ** 2).sum() for side in (y[left], y[~left]))
                if best is None or error < best[0] - 1e-9:
                    best = error, f, (low + high) / 2
    if best is None:
        return np.full(len(points), y.mean())
    _, f, cut = best
    below, left = points[:, f] <= cut, x[:, f] <= cut
    out = np.empty(len(points))
    out[below] = _plain_tree(x[left], y[left], points[below], depth - 1)
    out[~below] = _plain_tree(x[~left], y[~left], points[~below], depth - 1)
    return out
