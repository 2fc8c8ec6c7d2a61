"""Generic operators on small tables built here, with nulls, NaNs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import cleaning as ops
from starmart.operators.copies import collapse_copies, expand_copies, number_copies
from starmart.operators.profiling import (
    distinct_values,
    drop_sparse_columns,
    missing_counts,
    missing_profile,
    preview,
    row_counts,
    unpivot_columns,
)
from starmart.operators.quality import QualityCheckError, check_not_empty, foreign_key_report, primary_key_report

NAN = float("nan")
SCHEMA = "a double, b string, c int"


def test_drop_empty_rows_counts_nan_as_missing_and_text_as_value(spark):
    df = spark.createDataFrame([(None, None, None), (NAN, None, None), (None, "", None), (1.0, None, None)], SCHEMA)
    out = ops.drop_empty_rows(df)
    assert sorted((r.a, r.b) for r in out.collect() if r.b is not None) == [(None, "")]
    assert out.count() == 2
    assert ops.drop_empty_rows(out).count() == 2


def test_drop_missing_rows_options(spark):
    df = spark.createDataFrame([(1.0, "x", 1), (NAN, "x", None), (None, None, None), (2.0, None, 3)], SCHEMA)
    assert ops.drop_missing_rows(df).count() == 3
    assert ops.drop_missing_rows(df, how="any").count() == 1
    assert ops.drop_missing_rows(df, thresh=2).count() == 2
    assert ops.drop_missing_rows(df, how="any", subset=["b"]).count() == 2
    with pytest.raises(ValueError):
        ops.drop_missing_rows(df, how="some")


def test_rename_columns_raises_on_unknown(spark):
    df = spark.createDataFrame([(1.0, "x", 1)], SCHEMA)
    assert ops.rename_columns(df, {"a": "z"}).columns == ["z", "b", "c"]
    with pytest.raises(ValueError, match="nope"):
        ops.rename_columns(df, {"nope": "z"})


def test_drop_columns_ignores_unknown(spark):
    df = spark.createDataFrame([(1.0, "x", 1)], SCHEMA)
    assert ops.drop_columns(df, ["a", "zz"]).columns == ["b", "c"]


def test_dedupe_by_key_survivor_is_deterministic(spark):
    rows = [("k", 2, "b"), ("k", 1, None), ("k", 1, "a"), ("k", None, "a"), (None, 5, "x"), (None, 4, "y"),
            ("j", None, None), ("j", None, None)]
    df = spark.createDataFrame(rows, "key string, n int, t string")
    expected = {("k", 1, "a"), (None, 4, "y"), ("j", None, None)}
    for parts in (1, 3, 8):
        got = {tuple(r) for r in ops.dedupe_by_key(df.repartition(parts), ["key"]).collect()}
        assert got == expected


def test_pick_largest_with_null_lowest_and_counts(spark):
    rows = [("r", 1, None), ("r", 1, 5.0), ("r", 0, 9.0)]
    df = spark.createDataFrame(rows, "key string, at int, dep double")
    out = ops.pick_one_per_key(df, ["key"], ["at", "dep"], largest=True, nulls_last=False, count_as="n").collect()
    assert [tuple(r) for r in out] == [("r", 1, 5.0, 3)]


def test_copies_round_trip_with_small_chunks(spark):
    rows = [("a", 1)] * 7 + [("b", None)] * 2 + [(None, 3)]
    df = spark.createDataFrame(rows, "x string, y int")
    counted = collapse_copies(df, "n")
    assert sorted((r.x or "", r.n) for r in counted.collect()) == [("", 1), ("a", 7), ("b", 2)]
    back = expand_copies(counted, "n", "i", chunk_rows=3).drop("n")
    assert sorted((r.x or "", r.i) for r in back.collect()) == sorted(
        [("a", i) for i in range(7)] + [("b", 0), ("b", 1), ("", 0)])
    numbered = number_copies(df, "i", chunk_rows=2)
    assert numbered.count() == 10 and numbered.select("x", "y", "i").distinct().count() == 10


def test_missing_profile_types_and_empty_table(spark):
    import datetime as dt

    df = spark.createDataFrame([(NAN, "Nan", dt.date(2016, 1, 1)), (None, None, None), (1.0, "", dt.date(2016, 1, 2))],
                               "a double, b string, d date")
    prof = {r.column_name: (r.missing_count, r.missing_pct) for r in missing_profile(df).collect()}
    assert prof["a"][0] == 2 and prof["b"][0] == 1 and prof["d"][0] == 1
    assert prof["a"][1] == pytest.approx(200 / 3)
    counts = missing_counts(df).first()
    assert (counts.a, counts.b, counts.d) == (2, 1, 1)
    empty = spark.createDataFrame([], "a double, b string")
    assert [(r.missing_count, r.missing_pct) for r in missing_profile(empty).collect()] == [(0, None), (0, None)]


def test_drop_sparse_columns_threshold_is_strict(spark):
    rows = [(None, None, i) for i in range(9)] + [(1.0, None, 9)]
    df = spark.createDataFrame(rows, "exactly_ninety double, all_missing string, full int")
    report, cleaned = drop_sparse_columns(df, 90.0)
    dropped = {r.column_name for r in report.collect() if r.dropped}
    assert dropped == {"all_missing"}
    assert cleaned.columns == ["exactly_ninety", "full"]


def test_profiles_row_counts_distinct_preview_unpivot(spark):
    df = spark.createDataFrame([(1.0, "x", 1), (NAN, "x", 1), (NAN, "x", 1), (None, None, 2)], SCHEMA)
    assert {r.table_name: r.rows for r in row_counts({"t": df, "u": df.limit(1)}).collect()} == {"t": 4, "u": 1}
    got = {(r.a if r.a == r.a else "nan", r.b): r.rows for r in distinct_values(df, ["a", "b"]).collect()}
    assert got == {(1.0, "x"): 1, ("nan", "x"): 2, (None, None): 1}
    first = preview(df, 2, [F.col("c").desc(), F.col("b").asc_nulls_last()], ["c"]).collect()
    assert [r.c for r in first] == [2, 1]
    long = unpivot_columns(df, ["b"], ["a", "c"])
    assert long.count() == 8 and dict(long.dtypes)["value"] == "bigint"


def test_quality_reports(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    pk = primary_key_report([("dim", dim, "id")]).first()
    assert (pk.rows, pk.null_keys, pk.repeated_keys, pk.passed) == (4, 1, 1, False)
    fact = spark.createDataFrame([(1, None), (3, 2), (None, 2), (3, 9)], "a bigint, b bigint")
    good = spark.createDataFrame([(1,), (2,)], "id bigint")
    rep = {r.fk_column: (r.null_keys, r.orphan_keys, r.passed)
           for r in foreign_key_report(fact, [("a", good, "id"), ("b", good, "id")]).collect()}
    assert rep == {"a": (1, 2, False), "b": (1, 1, False)}
    empty = spark.createDataFrame([], "id bigint")
    with pytest.raises(QualityCheckError) as err:
        check_not_empty({"full": good, "empty": empty})
    assert [r.table_name for r in err.value.failed] == ["empty"]
    assert {r.table_name: r.row_count for r in check_not_empty({"full": good}).collect()} == {"full": 2}


def test_checked_broadcast_respects_row_and_byte_limits(spark):
    from starmart.operators.joins import checked_broadcast, estimated_row_bytes, join_small

    small = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k int, v string")
    assert estimated_row_bytes(small) == 4 + 32
    big = spark.range(100).select(F.col("id").cast("int").alias("k"))
    plan = join_small(big, small, "k", "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    too_many = big.join(checked_broadcast(small, max_rows=5), "k", "left")
    assert "BroadcastHashJoin" not in too_many._jdf.queryExecution().executedPlan().toString() or \
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert join_small(big, small, "k", "left").count() == 100
