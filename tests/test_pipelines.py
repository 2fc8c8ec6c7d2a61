"""Load pipelines, the warehouse build, month loads and record merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.model import cleaners
from starmart.model.incremental import latest_file_month, load_arrivals_month
from starmart.model.pipelines import WAREHOUSE_TABLES, build_warehouse, load_arrivals_warehouse
from starmart.model.staging import stage_arrivals
from starmart.operators.quality import QualityCheckError
from starmart.plans import inputs
from starmart.sources.published import is_published, read_published, versions
from starmart.sources.tables import table_path
from tests import rows as R


def _fresh_root():
    return tempfile.mkdtemp(prefix="starmart-test-warehouse-")


def _rows(df):
    from collections import Counter

    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_arrivals_load_writes_partitioned_tables_and_reruns(spark, small_dir):
    root = _fresh_root()
    arrivals = inputs.source(spark, small_dir, "arrivals")
    fact = load_arrivals_warehouse(spark, arrivals, root)
    assert fact.count() == cleaners.clean_arrivals(arrivals).count()
    assert os.path.isdir(os.path.join(root, "fact_arrivals", "data"))
    assert any(n.startswith("i94yr=") for n in os.listdir(os.path.join(root, "fact_arrivals", "data")))
    assert any(n.startswith("arrival_year=") for n in os.listdir(os.path.join(root, "dim_calendar", "data")))
    first = _rows(fact)
    again = load_arrivals_warehouse(spark, arrivals, root)
    assert _rows(again) == first


def test_arrivals_load_fails_on_empty_input(spark):
    empty = R.arrivals(spark, [])
    with pytest.raises(QualityCheckError):
        load_arrivals_warehouse(spark, empty, _fresh_root())


def test_build_warehouse_and_resume(spark, small_dir):
    sources = inputs.sources(spark, small_dir)
    root = _fresh_root()
    summary = {r.table_name: (r.row_count, r.passed) for r in build_warehouse(spark, sources, root).collect()}
    assert set(summary) == set(WAREHOUSE_TABLES)
    assert all(p for _, p in summary.values())
    assert summary["fact_arrivals"][0] == cleaners.clean_arrivals(sources["arrivals"]).count()
    assert all(is_published(spark, table_path(root, t)) for t in WAREHOUSE_TABLES)
    # A second build resuming over a finished one reuses every table and reports the same.
    resumed = {r.table_name: (r.row_count, r.passed) for r in build_warehouse(spark, sources, root, resume=True).collect()}
    assert resumed == summary
    assert all(versions(spark, table_path(root, t)).count() == 1 for t in WAREHOUSE_TABLES)


def test_resume_builds_again_from_changed_sources(spark, small_dir):
    sources = inputs.sources(spark, small_dir)
    root, path = _fresh_root(), os.path.join(_fresh_root(), "codes")
    build_warehouse(spark, sources, root, resume=True)
    sources["country_codes"].limit(40).write.parquet(path)
    build_warehouse(spark, sources | {"country_codes": spark.read.parquet(path)}, root, resume=True)
    assert read_published(spark, table_path(root, "dim_country")).count() == 40
    assert versions(spark, table_path(root, "fact_arrivals")).count() == 2


def test_month_load_matches_full_load_and_is_repeatable(spark, small_dir):
    arrivals = inputs.source(spark, small_dir, "arrivals")
    year, month = latest_file_month(arrivals)
    chosen = (F.col("i94yr") == year) & (F.col("i94mon") == month)
    full = load_arrivals_warehouse(spark, arrivals, _fresh_root())
    root = _fresh_root()
    load_arrivals_warehouse(spark, arrivals.where(~F.coalesce(chosen, F.lit(False))), root)
    visa_before = {r.visatype: r.visa_type_key for r in read_published(spark, table_path(root, "dim_visa")).collect()}
    once = load_arrivals_month(spark, arrivals, root, year, month)
    assert _rows(once) == _rows(full)
    twice = load_arrivals_month(spark, arrivals, root, year, month)
    assert _rows(twice) == _rows(full)
    visa_after = {r.visatype: r.visa_type_key for r in read_published(spark, table_path(root, "dim_visa")).collect()}
    assert all(visa_after[k] == v for k, v in visa_before.items())
    assert read_published(spark, table_path(root, "dim_calendar")).groupBy("arrdate").count().where("count > 1").count() == 0


def test_staging_flags_each_rule(spark):
    df = R.arrivals(spark, [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0},
        {"cicid": None, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0},
        {"cicid": 3.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 0.0, "i94bir": -1.0},
        {"cicid": 4.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "depdate": 20500.0},
    ])
    got = {r.cicid: (r.is_bad, r.reasons) for r in stage_arrivals(df).collect()}
    assert got[1] == (False, [])
    assert got[None] == (True, ["missing_record_key"])
    assert got[3] == (True, ["bad_arrival_date", "negative_age"])
    assert got[4] == (True, ["departure_before_arrival"])


def test_dimension_loads_report_their_audit_from_one_pass(spark, small_dir):
    from starmart.model import pipelines

    root = _fresh_root()
    for load, name in ((pipelines.load_demographics_dimension, "city_demographics"),
                       (pipelines.load_flights_dimension, "flight_traffic"),
                       (pipelines.load_temperatures_dimension, "city_temperatures")):
        dim, audit = load(spark, inputs.source(spark, small_dir, name), root)
        expected = {r.source: tuple(r) for r in cleaners.cleaning_audit(
            *[inputs.source(spark, small_dir, n) for n in
              ("arrivals", "flight_traffic", "city_temperatures", "city_demographics")]).collect()}
        got = audit.first()
        assert tuple(got) == expected[name]
        assert got.rows_out == dim.count()


def test_build_fails_on_an_empty_source(spark, small_dir):
    sources = inputs.sources(spark, small_dir)
    sources["flight_traffic"] = sources["flight_traffic"].limit(0)
    with pytest.raises(QualityCheckError) as err:
        build_warehouse(spark, sources, _fresh_root())
    assert [r.table_name for r in err.value.failed] == ["flight_traffic"]


def test_staging_writes_valid_and_quarantined_tables(spark, small_dir):
    from starmart.model.staging import write_staging

    root = _fresh_root()
    arrivals = inputs.source(spark, small_dir, "arrivals")
    out = write_staging(spark, arrivals, f"{root}/staged", f"{root}/quarantine")
    assert out.count() == arrivals.count()
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == out.where("is_bad").count() > 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert spark.read.parquet(f"{root}/staged").count() == out.where("NOT is_bad").count()
