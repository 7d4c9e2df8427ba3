"""Column drift against a plain computation over made-up rows."""

from __future__ import annotations

import random

import pytest

from claimwise.operators.drift import column_drift


def shares(values: list, keep) -> float:
    return sum(map(keep, values)) / len(values)


def test_drift_equals_the_plain_distances(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1994.0, 1995.0, 1997.0, None]), rng.choice([None, -1.5, 0.0, 2.0, 7.0]),
             rng.choice(["a", "A", " a", None]), 1) for _ in range(200)]
    found = {(r.period, r.feature): r for r in column_drift(
        spark.createDataFrame(rows, "year double, amount double, kind string, same int"),
        "year", ["amount", "kind", "same"]).collect()}
    assert set(found) == {(y, c) for y in (1995.0, 1997.0) for c in ("amount", "kind", "same")}
    for (year, feature), r in found.items():
        at = {"amount": 1, "kind": 2, "same": 3}[feature]
        now = [x[at] for x in rows if x[0] == year]
        before = [x[at] for x in rows if x[0] is not None and x[0] < year]
        if feature == "kind":
            gaps = [abs(shares(now, lambda v: v == k) - shares(before, lambda v: v == k)) for k in set(now + before)]
            expected = sum(gaps) / 2
        else:
            low = float("-inf")
            now, before = ([low if v is None else v for v in side] for side in (now, before))
            expected = max(abs(shares(now, lambda v: v <= k) - shares(before, lambda v: v <= k)) for k in now + before)
        assert (r.n_rows, r.n_earlier) == (len(now), len(before))
        assert r.drift == pytest.approx(expected, abs=1e-12)


def test_one_period_has_no_drift(spark):
    assert column_drift(spark.createDataFrame([(1, "x")], "year int, kind string"), "year", ["kind"]).count() == 0
