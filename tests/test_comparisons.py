"""Stays from notices, table comparison, column dependencies, counts of groups and files of different layouts. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.model.visits import match_departures
from starmart.operators.anonymity import counts_of_at_least
from starmart.operators.compare import compare_tables, count_changes
from starmart.operators.dependencies import column_dependencies
from starmart.sources.layouts import load_varying_files, read_varying_files
from starmart.sources.published import read_published
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def day(n):
    return dt.date(2016, 1, 1) + dt.timedelta(days=n)


def stays_one_by_one(arrivals, departures):
    """Give every departure to the latest arrival before it, then keep the earliest of each arrival."""
    owned, rows = defaultdict(list), []
    for who, left in sorted(set(departures)):
        before = [a for w, a in set(arrivals) if w == who and a <= left]
        owned[(who, max(before)) if before else None].append((who, left))
    for who, came in set(arrivals):
        mine = sorted(owned.get((who, came), []))
        rows.append((who, came, mine[0][1], "matched", (mine[0][1] - came).days) if mine else (who, came, None, "no_departure", None))
        rows += [(w, None, left, "no_arrival", None) for w, left in mine[1:]]
    return Counter(rows + [(w, None, left, "no_arrival", None) for w, left in owned.get(None, [])])


def test_departures_meet_the_arrival_they_end(spark):
    rng = random.Random(3)
    arrivals = [(rng.randrange(30), day(rng.randrange(40))) for _ in range(250)]
    departures = [(rng.randrange(30), day(rng.randrange(40))) for _ in range(250)]
    found = match_departures(
        spark.createDataFrame(arrivals + [(None, day(1)), (1, None)], "visitor long, arrival_date date"),
        spark.createDataFrame(departures + [(None, day(1)), (1, None)], "visitor long, departure_date date"))
    assert Counter(tuple(r) for r in found.collect()) == stays_one_by_one(arrivals, departures)


def test_no_notices_give_no_stays(spark):
    none = spark.createDataFrame([], "visitor long, arrival_date date, departure_date date")
    assert match_departures(none, none).collect() == []


VALUES = "id long, part string, amount double, note string"


def test_changes_name_their_columns_and_keep_both_values(spark):
    old = spark.createDataFrame([(1, "a", 1.0, "x"), (2, "a", float("nan"), None), (3, "b", 3.0, "y"), (4, "b", None, "z")], VALUES)
    new = spark.createDataFrame([(1, "a", 1.0, "X"), (2, "a", float("nan"), None), (4, "b", 4.0, None), (5, "c", 5.0, "n")], VALUES)
    compared = compare_tables(old, new.select("note", "amount", "part", "id"), ["id", "part"])
    found = {r.id: (r.change, r.changed_columns, r.old and tuple(r.old), r.new and tuple(r.new)) for r in compared.collect()}
    assert found == {
        1: ("changed", ["note"], (1.0, "x"), (1.0, "X")), 2: ("unchanged", [], None, None), 3: ("removed", [], (3.0, "y"), None),
        4: ("changed", ["amount", "note"], (None, "z"), (4.0, None)), 5: ("added", [], None, (5.0, "n"))}
    counts = {r.part: tuple(r)[1:] for r in count_changes(compared, ["part"]).collect()}
    assert counts == {"a": (0, 0, 1, 1, ["note"]), "b": (0, 1, 1, 0, ["amount", "note"]), "c": (1, 0, 0, 0, [])}
    back = {r.part: tuple(r)[1:] for r in count_changes(compare_tables(new, old, ["id", "part"]), ["part"]).collect()}
    assert back == {p: (removed, added, changed, same, names) for p, (added, removed, changed, same, names) in counts.items()}


def test_tables_of_different_columns_are_not_compared(spark):
    table = spark.createDataFrame([], VALUES)
    with pytest.raises(ValueError, match="note"):
        compare_tables(table, table.drop("note"), ["id"])


def test_dependencies_count_the_rows_that_break_them(spark):
    rows = [(1, "A", 10), (1, "A", 10), (1, "B", 10), (2, "C", 10), (2, None, 10), (None, "C", 20)]
    table = spark.createDataFrame(rows, "id int, code string, area int")
    found = {(r.determinant, r.dependent): (r.row_count, r.exceptions, r.holds) for r in column_dependencies(table, table.columns).collect()}
    assert found == {("id", "code"): (4, 1, False), ("code", "id"): (4, 0, True), ("id", "area"): (5, 0, True),
                     ("area", "id"): (5, 2, False), ("code", "area"): (5, 1, False), ("area", "code"): (5, 2, False)}
    empty = column_dependencies(table.limit(0), table.columns).collect()
    assert len(empty) == 6 and all((r.row_count, r.exceptions, r.holds) == (0, 0, False) for r in empty)


def test_small_groups_give_up_detail_until_they_are_large_enough(spark):
    rows = [("x", "p")] * 3 + [("x", "q")] * 2 + [("x", None)] + [("y", "p")] * 2 + [(None, "p")]
    found = counts_of_at_least(spark.createDataFrame(rows, "a string, b string"), ["a", "b"], 3).collect()
    # The two x/q and the one x/NULL meet as x; the two y and the one without a value meet without attributes.
    assert Counter(tuple(r) for r in found) == Counter([(2, "x", "p", 3), (1, "x", None, 3), (0, None, None, 3)])
    assert counts_of_at_least(spark.createDataFrame(rows[:2], "a string, b string"), ["a", "b"], 3).collect() == []


DECLARED = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("amount", DoubleType())])


def test_files_of_different_layouts_make_one_table(spark):
    root = tempfile.mkdtemp(prefix="starmart-layouts-")
    whole = spark.createDataFrame([(1, "a", 1.5), (None, None, float("nan"))], DECLARED)
    layouts = {"first": whole, "turned": whole.select(F.col("amount").alias("AMOUNT"), F.col("name").alias("Name"), F.col("id").alias("ID")),
               "more": whole.withColumn("checked", F.lit("x")), "less": whole.drop("name")}
    for name, rows in layouts.items():
        rows.write.parquet(f"{root}/{name}")
    table = load_varying_files(spark, [f"{root}/{n}" for n in layouts], DECLARED, f"{root}/table")
    assert table.columns == DECLARED.fieldNames()
    assert Counter(map(repr, table.collect())) == Counter({repr(r): 3 for r in whole.collect()}) + Counter(
        map(repr, whole.withColumn("name", F.lit(None)).collect()))
    report = {r.file.rpartition("/")[2]: (r.missing_columns, r.extra_columns) for r in read_published(spark, f"{root}/table-files").collect()}
    assert report == {"first": ([], []), "turned": ([], []), "more": ([], ["checked"]), "less": (["name"], [])}


def test_no_files_give_an_empty_table(spark):
    table, report = read_varying_files(spark, [], DECLARED)
    assert table.columns == DECLARED.fieldNames() and table.count() == report.count() == 0
