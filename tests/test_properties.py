"""Property checks on random small inputs against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedup import latest_per_key
from strata.operators.quantiles import _banded_percentiles, exact_percentiles

ROWS = st.lists(
    st.tuples(
        st.integers(0, 3),                                   # key
        st.one_of(st.none(), st.integers(0, 5)),            # version, NULLs included
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 2.5, 5.0])),  # value with ties
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, version int, value double")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["version", "value"]).collect()))

    def order(r):
        # NULL sorts lowest, as in Spark's max over structs
        return tuple((-1 if x is None else 0, x if x is not None else 0) for x in (r[1], r[2]))

    expect = {}
    for r in rows:
        if r[0] not in expect or order(r) > order(expect[r[0]]):
            expect[r[0]] = r
    assert got == sorted(expect.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, p=st.sampled_from([0.0, 0.1, 0.5, 0.75, 1.0]))
def test_exact_percentiles_match_numpy(spark, rows, p):
    df = spark.createDataFrame(rows, "k int, version int, value double")
    vals = df.selectExpr("k", "value AS _v").where("_v IS NOT NULL")
    got = {r.k: r.q for r in exact_percentiles(df, ["k"], "value", {"q": p}).collect()}
    banded = {r.k: r.q for r in _banded_percentiles(vals, ["k"], {"q": p}, 100, finish_rows=1).collect()}
    groups = {}
    for k, _, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    expect = {k: float(np.percentile(v, 100 * p)) for k, v in groups.items()}
    assert set(got) == set(expect) == set(banded)
    for k in expect:
        assert got[k] == pytest.approx(expect[k], abs=1e-12)
        assert banded[k] == pytest.approx(expect[k], abs=1e-12)
