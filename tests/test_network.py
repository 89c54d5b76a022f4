"""Network measures against brute-force answers on a small made-up network."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tripwise.operators.network import connected_components, hops_from, pagerank
from tripwise.schema import RAW_SCHEMA

# Made-up trips: two components, a dangling station, a self-loop, nulls and repeated pairs.
PAIRS = [
    ("Hub", "A"), ("Hub", "A"), ("A", "B"), ("B", "Hub"), ("B", "C"), ("C", "D"), ("D", "D"),
    ("X", "Y"), ("Y", "X"), ("Y", "Z"), ("Hub", None), (None, "W"), ("E", "Hub"),
]


@pytest.fixture(scope="module")
def trips(spark):
    rows = [(datetime.date(2021, 1, 1), "Bus", "R", "08:00", "08:10", 1, a, b, 0) for a, b in PAIRS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _stations():
    return sorted({s for pair in PAIRS for s in pair if s is not None})


def test_components(trips):
    got = {r["station"]: (r["component"], r["size"]) for r in connected_components(trips).collect()}
    assert got["D"] == ("A", 6) and got["E"] == ("A", 6)
    assert got["Z"] == ("X", 3)
    assert got["W"] == ("W", 1)
    assert set(got) == set(_stations())


def test_hops(trips):
    got = {r["station"]: r["hops"] for r in hops_from(trips, "Hub").collect()}
    assert got == {"Hub": 0, "A": 1, "B": 2, "C": 3, "D": 4}


def test_pagerank_matches_linear_solve(trips):
    names = _stations()
    idx = {s: i for i, s in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b in PAIRS:
        if a is not None and b is not None and a != b:
            w[idx[a], idx[b]] += 1
    p = np.zeros((n, n))
    out = w.sum(1)
    p[out > 0] = w[out > 0] / out[out > 0, None]
    p[out == 0] = 1.0 / n
    m = 0.85 * p.T + 0.15 / n
    vals, vecs = np.linalg.eig(m)
    exact = np.real(vecs[:, np.argmax(np.real(vals))])
    exact = exact / exact.sum()
    got = {r["station"]: r["rank"] for r in pagerank(trips).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in names:
        assert got[s] == pytest.approx(exact[idx[s]], abs=1e-8)
    assert sorted(got) == names


def test_a_long_line_of_stations_is_one_component(spark):
    rows = [(datetime.date(2021, 1, 1), "Bus", "R", "08:00", "08:10", 1, f"S{i:04}", f"S{i + 1:04}", 0) for i in range(450)]
    got = connected_components(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(got) == 451 and {(r["component"], r["size"]) for r in got} == {("S0000", 451)}


def test_hops_go_on_to_the_end_of_a_line(spark):
    rows = [(datetime.date(2021, 1, 1), "Bus", "R", "08:00", "08:10", 1, f"S{i:04}", f"S{i + 1:04}", 0) for i in range(25)]
    assert max(r["hops"] for r in hops_from(spark.createDataFrame(rows, RAW_SCHEMA), "S0000").collect()) == 25
