"""Property tests on generated small tables with NULLs, NaNs and repeats."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators import cleaning as ops

NAN = float("nan")
values = st.one_of(st.none(), st.just(NAN), st.integers(min_value=-3, max_value=3).map(float))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "b"]))
rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), values, texts), min_size=0, max_size=12)
SCHEMA = "key string, x double, t string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _sort_key(v):
    # Ascending with NULLs last; NaN sorts above every number, as in Spark.
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@SETTINGS
@given(rows)
def test_drop_empty_rows_matches_brute_force_and_is_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = ops.drop_empty_rows(df)
    expected = sorted((_norm(r) for r in data if not all(_missing(v) for v in r)), key=str)
    assert sorted((_norm(r) for r in once.collect()), key=str) == expected
    assert ops.drop_empty_rows(once).count() == once.count()


@SETTINGS
@given(rows)
def test_dedupe_matches_brute_force_survivor(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {_norm(r)[0]: _norm(r) for r in ops.dedupe_by_key(df.repartition(3), ["key"]).collect()}
    expected = {}
    for r in data:
        best = expected.get(r[0])
        rank = (_sort_key(r[1]), _sort_key(r[2]))
        if best is None or rank < (_sort_key(best[1]), _sort_key(best[2])):
            expected[r[0]] = r
    assert got == {k: _norm(v) for k, v in expected.items()}


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=3))
def test_thresh_counts_present_values(spark, data, thresh):
    df = spark.createDataFrame(data, SCHEMA)
    got = ops.drop_missing_rows(df, thresh=thresh).count()
    assert got == sum(1 for r in data if sum(not _missing(v) for v in r) >= thresh)
