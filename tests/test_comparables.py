"""Comparable securities against a plain search; all bonds here are made up for the tests."""

from __future__ import annotations

import math
import random
from statistics import median, pvariance

import pytest

from tranchelab.operators import comparables
from tranchelab.operators.comparables import TRAITS


@pytest.fixture
def bonds():
    """Few distinct values, so that many distances tie; one trait never has a value."""
    rng = random.Random(4)
    values = [1.0, 2.0, 2.5, 7.0, None, float("nan"), float("inf")]
    return {f"B{i:03d}": (rng.choice(["Mezz", "Mezz", "Senior"]), rng.choice(values), rng.choice(values),
                          rng.choice(["Tier 1", "Tier 3", "Unrated", None])) for i in range(90)} | {
        "LONE": ("Equity", 1.0, 1.0, None)}


@pytest.mark.parametrize("block", [4096, 7])
def test_nearest_quoted_peers_equal_a_plain_search(spark, bonds, monkeypatch, block):
    monkeypatch.setattr(comparables, "BLOCK", block)  # a small block splits the sectors
    snapshot = spark.createDataFrame([(i, b[0]) for i, b in bonds.items()] * 2, "sec_id string, sector string")
    info = [(i, name, None, None, value) for i, b in bonds.items() for name, value in zip(TRAITS, b[1:3])]
    info += [(i, "CollateralManagerTier", b[3], None, None) for i, b in bonds.items()]
    info = spark.createDataFrame(info, "sec_id string, field_name string, string_value string, "
                                       "integer_value long, float_value double")
    quoted = {i: (90.0 + n, "BID") for n, i in enumerate(bonds) if n % 3 == 0}
    colors = spark.createDataFrame([(i, *c) for i, c in quoted.items()] + [("OTHER", 1.0, "BID")],
                                   "cusip string, new_bid_price double, bias string")

    columns = [[b[1] for b in bonds.values()], [b[2] for b in bonds.values()],
               [float(b[3][-1]) if b[3] and b[3][-1].isdigit() else None for b in bonds.values()]]
    filled = []
    for column in columns:
        middle = median(v for v in column if v is not None and math.isfinite(v))
        filled.append([v if v is not None and math.isfinite(v) else middle for v in column])
    points = dict(zip(bonds, zip(*filled)))
    scales = [pvariance(column) for column in filled]
    want = set()
    for i, (sector, *_) in bonds.items():
        if i not in quoted:
            near = sorted((round(math.sqrt(sum((x - y) ** 2 / s for x, y, s in zip(points[i], points[j], scales))), 9), j)
                          for j in quoted if bonds[j][0] == sector)
            want |= {(i, n, j, d, *quoted[j]) for n, (d, j) in enumerate(near[:5], 1)}

    traits = comparables.security_traits(snapshot, info)
    assert traits.count() == len(bonds)
    found = {(r.sec_id, r.position, r.peer, round(r.distance, 9), r.peer_price, r.peer_bias)
             for r in comparables.quoted_comparables(traits, colors).collect()}
    assert {r[:3] + r[4:] for r in found} == {r[:3] + r[4:] for r in want}
    assert all(math.isclose(a[3], b[3], abs_tol=2e-9) for a, b in zip(sorted(found), sorted(want)))
    assert comparables.quoted_comparables(traits, colors.where("false")).count() == 0
