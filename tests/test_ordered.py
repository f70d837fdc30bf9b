"""Distributed positions and running totals against a plain-Python scan."""

from __future__ import annotations

import random

from listingscope.operators.ordered import with_positions, with_running


def test_running_totals_match_python(spark):
    rng = random.Random(7)
    # Made-up rows: a few equal keys broken by name, nulls in the values.
    rows = [(rng.randint(0, 20), f"f{i:03d}", rng.choice([None, rng.randint(-5, 50)]),
             rng.choice([None, rng.random()]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "t int, name string, v int, w double")
    got = with_running(df, ["t", "name"], {"v_sum": ("v", "sum"), "w_max": ("w", "max")},
                       partitions=7).collect()
    got = sorted(got, key=lambda r: r.position)
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    v_sum, w_max = None, None
    assert [r.position for r in got] == list(range(len(rows)))
    for r, (t, name, v, w) in zip(got, expected):
        if v is not None:
            v_sum = v if v_sum is None else v_sum + v
        if w is not None:
            w_max = w if w_max is None else max(w_max, w)
        assert (r.t, r.name) == (t, name)
        assert r.v_sum == v_sum
        assert r.w_max == w_max


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "t int, name string")
    assert with_positions(df, ["t", "name"]).count() == 0
