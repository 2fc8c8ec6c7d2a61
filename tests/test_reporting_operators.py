"""Presence, subtotals, drift and allocation on small made-up rows with expected values worked out apart."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from starmart.model.pipelines import load_flights_dimension
from starmart.operators.allocation import allocate
from starmart.operators.cube import cube_counts
from starmart.operators.drift import mix_shift
from starmart.operators.intervals import present_per_day
from starmart.plans.climate import suggest_country_aliases
from starmart.plans.forecasting import departure_match_classifier
from starmart.sources.published import read_published
from starmart.sources.readers import read_csv
from starmart.sources.schemas import FLIGHT_TRAFFIC
from tests import rows as R

DAY = dt.date(2016, 12, 28)


def test_presence_equals_counting_every_day(spark):
    rng = random.Random(1)
    stays = [(rng.choice(["NY", "ny", None]), DAY + dt.timedelta(rng.randrange(9)), DAY + dt.timedelta(rng.randrange(4, 30))) for _ in range(200)]
    stays += [("FL", DAY, None), ("FL", None, DAY), ("FL", DAY, DAY - dt.timedelta(1)), ("TX", DAY, DAY)]
    present, arrived, departed = Counter(), Counter(), Counter()
    for state, first, last in stays:
        if first and last and first <= last:
            arrived[first, state] += 1
            departed[last, state] += 1
            present.update((first + dt.timedelta(i), state) for i in range((last - first).days + 1))
    found = present_per_day(spark.createDataFrame(stays, "state string, a date, b date"), "a", "b", "state").collect()
    assert {(r.day, r.state): (r.present, r.arrived, r.departed) for r in found} == {k: (n, arrived[k], departed[k]) for k, n in present.items()}
    assert len(found) == len(present)


def test_cube_counts_entities_once_in_every_subset(spark):
    rng = random.Random(2)
    rows = [(rng.choice([2016, None]), rng.choice(["B2", "F1", None]), rng.choice([*range(12), None])) for _ in range(80)]
    found = cube_counts(spark.createDataFrame(rows, "year int, visa string, record int"), ["year", "visa"], ["record"]).collect()
    expected = {}
    for n in range(3):
        for chosen in combinations((0, 1), n):
            for row in rows:
                key = (",".join(("year", "visa")[i] for i in chosen), *(row[i] if i in chosen else None for i in (0, 1)))
                total, records = expected.setdefault(key, [0, set()])
                expected[key][0] += 1
                records.update({row[2]} - {None})
    assert {(r.grouped_by, r.year, r.visa): (r.rows, r.entities) for r in found} == {k: (n, len(s)) for k, (n, s) in expected.items()}


def test_shift_is_0_for_equal_mixes_1_for_disjoint_ones_and_null_after_a_gap(spark):
    mixes = {1: ["a", "b"], 2: ["a", "a", "b", "b"], 3: ["c", None], 5: ["c"], 6: ["c", "c", "c", "d"]}
    rows = [(p, v, float("nan") if v is None else 1.0) for p, values in mixes.items() for v in values] + [(None, "a", 1.0)]
    df = spark.createDataFrame(rows, "p int, text string, number double")
    found = {(r.period, r.column_name): (r.missing_pct, r["shift"]) for r in mix_shift(df, df["p"], ["text", "number"]).collect()}
    assert {k[0]: v for k, v in found.items() if k[1] == "text"} == {1: (0, None), 2: (0, 0), 3: (50, 1), 5: (0, None), 6: (0, 0.25)}
    assert found[3, "number"] == (50, 0.5)


def test_allocated_parts_sum_to_the_amount(spark):
    amounts = spark.createDataFrame([("x", 10), ("y", 7)], "k string, n long")
    weights = spark.createDataFrame([("x", "p", 1), ("x", "q", 3), ("z", "p", 9)], "k string, place string, w long")
    found = {(r.k, r.place): r.part for r in allocate(amounts, weights, ["k"], "n", "w", "part").collect()}
    assert found == {("x", "p"): 2.5, ("x", "q"): 7.5, ("y", None): 7.0}


def test_names_find_labels_that_say_more(spark, tmp_path):
    R.country_codes(spark, [{"code": 9, "Name": "MEXICO Air Sea, and Not Reported (I-94)"}, {"code": 2, "Name": "MONACO"}, {"code": 3, "Name": "INVALID: MEXICO"},
                            {"code": 4, "Name": "?!"}, {"code": 5, "Name": "BOSNIA-HERZEGOVINA"}]).write.parquet(f"{tmp_path}/country_codes.parquet")
    rows = [{"dt": DAY, "City": "x", "Country": c} for c in (" Mexico", "Bosnia And Herzegovina", "Monaco")]
    R.temperatures(spark, rows).write.parquet(f"{tmp_path}/city_temperatures.parquet")
    found = {(r.country_name, r.rank): (r.code, r.distance) for r in suggest_country_aliases(spark, str(tmp_path)).collect()}
    assert found == {("MEXICO", 1): (9, 0), ("MEXICO", 2): (2, 3), ("MEXICO", 3): (5, 6),
                     ("BOSNIA AND HERZEGOVINA", 1): (5, 4), ("BOSNIA AND HERZEGOVINA", 2): (9, 17), ("BOSNIA AND HERZEGOVINA", 3): (2, 18)}


def test_delivered_files_lose_nothing(spark, tmp_path):
    (tmp_path / "ok.csv").write_text('name,n\n"a ""b"", c",1\n" two\nlines ",2\n"",3\n,4\n\\x, 5\n'.replace(" 5", "5"))
    found = read_csv(spark, str(tmp_path / "ok.csv"), "name string, n int").collect()
    assert [tuple(r) for r in found] == [('a "b", c', 1), (" two\nlines ", 2), ("", 3), (None, 4), ("\\x", 5)]


def test_a_misfit_fails_the_load_even_in_a_dropped_column(spark, tmp_path):
    names = FLIGHT_TRAFFIC.fieldNames()
    good = ["7" if f.dataType.typeName() == "integer" else "x" for f in FLIGHT_TRAFFIC.fields]
    for total, fits in (("8", True), ("many", False)):
        path = tmp_path / f"{total}.csv"
        path.write_text("\n".join([",".join(names), ",".join(good), ",".join([*good[:-1], total])]))
        load = lambda: load_flights_dimension(spark, read_csv(spark, str(path), FLIGHT_TRAFFIC), f"{tmp_path}/{total}")
        if fits:
            assert load()[0].count() == 2
            assert read_published(spark, f"{tmp_path}/{total}/load_audit").first().rows_in == 2
        else:
            with pytest.raises(Exception, match="MALFORMED"):
                load()


def test_classifier_runs_in_a_session_that_observed_rows(spark, small_dir):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert departure_match_classifier(spark, small_dir).where("match_probability BETWEEN 0 AND 1").count() > 0
