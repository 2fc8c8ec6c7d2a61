"""Plan shape of the read-only queries: no row-at-a-time Python, no Cartesian or nested-loop
joins, no window without a partition key, and filters that reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from starmart.plans import approximate, cleaning, climate, deliveries, demographics, profiling, reports, traffic, warehouse

QUERIES = [
    cleaning.clean_arrivals, cleaning.clean_flights, cleaning.clean_temperatures, cleaning.clean_demographics,
    cleaning.drop_empty_rows, cleaning.require_columns, cleaning.drop_missing_rows, cleaning.dedupe_by_key,
    cleaning.drop_sparse_columns, cleaning.cleaning_audit, cleaning.rename_columns,
    profiling.missing_counts, profiling.missing_profile, profiling.unpivot_columns, profiling.distinct_values,
    profiling.row_count, profiling.preview, profiling.sas_date, profiling.calendar_parts, profiling.epoch_seconds,
    profiling.parse_flight_dates, profiling.surrogate_key,
    warehouse.dim_country, warehouse.dim_state, warehouse.dim_carrier_month, warehouse.link_visa,
    warehouse.link_calendar, warehouse.link_demographics, warehouse.link_flights, warehouse.link_temperature,
    warehouse.decode_country, warehouse.check_primary_keys, warehouse.check_foreign_keys,
    deliveries.merge_arrival_redeliveries, deliveries.arrival_record_history, deliveries.visitors_present_daily,
    deliveries.monthly_delivery_drift, reports.arrivals_cube, climate.suggest_country_aliases, traffic.estimate_origin_gateways,
    reports.arrivals_by_month_and_visa, reports.arrivals_by_residence_country, reports.arrivals_per_capita_by_state,
    reports.port_arrivals_vs_passengers, reports.carrier_arrivals_vs_passengers,
    reports.arrivals_by_origin_temperature, reports.length_of_stay_by_visa, reports.overstay_candidates,
    reports.top_ports_by_month, reports.weekly_arrivals, reports.visa_mix_by_residence,
    reports.monthly_arrival_trend, reports.rolling_port_arrivals, reports.age_gender_profile,
    reports.late_arrival_records, reports.arrivals_by_port_and_mode, reports.visa_overstay_rate,
    traffic.busiest_routes_by_year, traffic.carrier_market_share, traffic.charter_share_by_airport,
    traffic.carrier_route_growth,
    demographics.city_diversity_index, demographics.validate_demographics,
    climate.country_temperature_anomalies, climate.country_warming_trend, climate.impute_missing_temperatures,
    climate.unmatched_country_names,
    approximate.approx_distinct_travellers, approximate.approx_age_quantiles,
    approximate.approx_temperature_percentiles, approximate.approx_heavy_ports,
]

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, small_dir, query):
    df = query(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan, name
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without a partition key"


def test_cleaning_filters_reach_the_scan(spark, small_dir):
    plan = reports.weekly_arrivals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrdate)]" in plan
    assert re.search(r"ReadSchema: struct<arrdate:double>", plan)
