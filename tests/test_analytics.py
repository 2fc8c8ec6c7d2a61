"""Graph, approximate, report and predictive queries against brute-force versions computed
here with pandas and numpy on the small sample."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, weighted_pagerank
from starmart.plans import approximate, forecasting, network, reports, traffic
from starmart.plans import inputs


def _pdf(spark, data_dir, name):
    return inputs.source(spark, data_dir, name).toPandas()


def test_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (12, 11), (20, 20), (5, 4), (4, 3)]
    edges = spark.createDataFrame(pairs, "src int, dst int")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 12: 10, 20: 20}


def test_network_components_on_sample(spark, small_dir):
    t = _pdf(spark, small_dir, "flight_traffic").dropna(subset=["usg_apt_id", "fg_apt_id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(t.usg_apt_id.astype(int), t.fg_apt_id.astype(int)):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.airport_id: (r.component, r.component_size) for r in network.airport_network_components(spark, small_dir).collect()}
    assert got == expected


def test_hub_rank_matches_linear_solve(spark, small_dir):
    t = _pdf(spark, small_dir, "flight_traffic").dropna(subset=["usg_apt_id", "fg_apt_id", "Total"])
    t = t[t.Total > 0]
    a = np.minimum(t.usg_apt_id, t.fg_apt_id).astype(int)
    b = np.maximum(t.usg_apt_id, t.fg_apt_id).astype(int)
    w = t.Total.groupby([a.values, b.values]).sum()
    nodes = sorted(set(a) | set(b))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (x, y), weight in w.items():
        m[idx[x], idx[y]] += weight
        if x != y:
            m[idx[y], idx[x]] += weight
    p = m / m.sum(1, keepdims=True)
    r = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {row.airport_id: row.rank for row in network.airport_hub_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-8
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_weighted_pagerank_symmetric_star(spark):
    edges = spark.createDataFrame([(0, 1, 1.0), (0, 2, 1.0), (0, 3, 1.0)], "src int, dst int, weight double")
    got = {r.node: r.rank for r in weighted_pagerank(edges).collect()}
    assert got[1] == pytest.approx(got[2]) and got[0] > got[1]
    assert sum(got.values()) == pytest.approx(1.0)


def test_approx_distinct_within_bounds(spark, medium_dir):
    a = _pdf(spark, medium_dir, "arrivals").dropna(subset=["i94port", "admnum"])
    exact = a.groupby("i94port").admnum.nunique()
    got = {r.i94port: r.travellers for r in approximate.approx_distinct_travellers(spark, medium_dir).collect()}
    assert set(got) == set(exact.index)
    errors = []
    for port, n in exact.items():
        if n < 100:
            assert abs(got[port] - n) <= 1
        else:
            errors.append(abs(got[port] - n) / n)
            assert errors[-1] <= 0.15
    if errors:
        assert np.mean(np.array(errors) <= 0.05) >= 0.95


def test_approx_quantiles_are_actual_values_near_rank(spark, small_dir):
    clean = inputs.clean_arrivals(spark, small_dir).where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir"))
    ages = clean.select("visatype", "i94bir").toPandas()
    for row in approximate.approx_age_quantiles(spark, small_dir).collect():
        group = ages[ages.visatype.isna()] if row.visatype is None else ages[ages.visatype == row.visatype]
        values = np.sort(group.i94bir.values)
        assert row.rows == len(values)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_rank = int(np.ceil(q * len(values)))
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert v in values
            assert lo - 0.01 * len(values) - 1 <= exact_rank <= hi + 0.01 * len(values) + 1


def test_heavy_ports_are_exactly_the_heavy_ones(spark, medium_dir):
    ports = _pdf(spark, medium_dir, "arrivals").i94port.dropna()
    counts = ports.value_counts()
    got = {r.i94port: r.arrivals for r in approximate.approx_heavy_ports(spark, medium_dir).collect()}
    assert set(got) == set(counts[counts >= 0.01 * len(ports)].index)
    assert all(got[p] == counts[p] for p in got)


def test_monthly_trend_and_rolling_totals_brute_force(spark, small_dir):
    clean = inputs.clean_arrivals(spark, small_dir).select("i94port", "arrdate").toPandas()
    clean = clean[clean.arrdate.notna() & (clean.arrdate != 0)]
    clean["d"] = [dt.date(1960, 1, 1) + dt.timedelta(days=int(np.floor(x))) for x in clean.arrdate]
    months = clean.d.map(lambda d: d.replace(day=1)).value_counts()
    trend = {r.month_start: r for r in reports.monthly_arrival_trend(spark, small_dir).collect()}
    first = min(months.index)
    for m, n in months.items():
        prev = (m - dt.timedelta(days=1)).replace(day=1)
        assert trend[m].arrivals == n
        assert trend[m].prev_arrivals == (None if m == first else int(months.get(prev, 0)))
    daily = clean.dropna(subset=["i94port"]).groupby(["i94port", "d"]).size()
    got = {(r.i94port, r.arrival_date): (r.arrivals, r.last_7_days) for r in reports.rolling_port_arrivals(spark, small_dir).collect()}
    for (port, d), n in daily.items():
        window = sum(daily.get((port, d - dt.timedelta(days=k)), 0) for k in range(7))
        assert got[(port, d)] == (n, window)


def test_top_ports_and_routes_rank_rules(spark, small_dir):
    for r in traffic.busiest_routes_by_year(spark, small_dir).collect():
        assert 1 <= r.rank <= 10
    top = reports.top_ports_by_month(spark, small_dir).toPandas()
    for _, g in top.groupby(["i94yr", "i94mon"], dropna=False):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert list(g.arrivals) == sorted(g.arrivals, reverse=True)


def test_flight_report_rules(spark):
    from tests import rows as R

    row = {"data_dte": "04/01/2016", "Year": 2016, "Month": 4, "usg_apt_id": 1, "fg_apt_id": 2, "carrier": "AA",
           "Scheduled": 10, "Charter": 1, "Total": 11}
    df = R.flights(spark, [row, row, {**row, "Month": 5, "Total": 3},
                           {"Year": 2016, "Month": 4, "Total": 0}, {**row, "data_dte": "n/a", "carrier": None}])
    got = sorted(tuple(r.reasons) for r in traffic.report_rule_breaks(df).collect())
    assert got == sorted([("repeated",), ("repeated",), ("date_mismatch", "total_mismatch"),
                          ("bad_date", "blank", "no_carrier"), ("bad_date", "no_carrier")])


def test_forecast_repeats_a_shrunk_seasonal_pattern(spark):
    rows = [("P", 2016 + (m - 1) // 12, (m - 1) % 12 + 1, 200 if m % 2 == 0 else 100) for m in range(1, 25)]
    series = spark.createDataFrame(pd.DataFrame(rows, columns=["i94port", "y", "m", "n"]))
    series = series.withColumn("t", F.col("y") * 12 + F.col("m") - 1)
    first, last = series.agg(F.min("t"), F.max("t")).first()
    out = forecasting.forecast_port_arrivals(series, first, last, 3).orderBy("month_start").collect()
    assert [r.month_start for r in out] == [dt.date(2018, 1, 1), dt.date(2018, 2, 1), dt.date(2018, 3, 1)]
    # Mean 150; each calendar month seen twice, so its factor is half way to 1.
    assert [round(r.forecast_arrivals, 6) for r in out] == [125.0, 175.0, 125.0]


def test_forecast_counts_months_without_arrivals_as_zero(spark):
    first = 2016 * 12
    series = spark.createDataFrame([("RARE", first + 5, 1)], "i94port string, t int, n long")
    out = forecasting.forecast_port_arrivals(series, first, first + 23, 12).collect()
    # One arrival in two years: half an arrival over the next twelve months, most of it in June.
    assert sum(r.forecast_arrivals for r in out) == pytest.approx(0.5)
    assert max(out, key=lambda r: r.forecast_arrivals).month_start == dt.date(2018, 6, 1)


def test_forecast_totals_match_held_out_months(spark, medium_dir):
    series = forecasting.port_month_series(inputs.clean_arrivals(spark, medium_dir)).toPandas()
    first, cut = int(series.t.min()), int(series.t.max()) - 6
    train = spark.createDataFrame(series[series.t <= cut])
    forecast = forecasting.forecast_port_arrivals(train, first, cut, 6).agg(F.sum("forecast_arrivals")).first()[0]
    assert forecast == pytest.approx(series[series.t > cut].n.sum(), rel=0.15)


def test_forecast_beats_or_matches_the_mean_on_held_out_months(spark, medium_dir):
    series = forecasting.port_month_series(inputs.clean_arrivals(spark, medium_dir))
    first, last = series.agg(F.min("t"), F.max("t")).first()
    cut = last - 6
    train = series.where(F.col("t") <= cut)
    fc = forecasting.forecast_port_arrivals(train, first, cut, 6).withColumn(
        "t", F.year("month_start") * 12 + F.month("month_start") - 1)
    actual = series.where(F.col("t") > cut).select("i94port", "t", "n")
    mean = train.groupBy("i94port").agg((F.sum("n") / (cut - first + 1)).alias("mean"))
    joined = fc.join(actual, ["i94port", "t"], "left").join(mean, "i94port").fillna(0, ["n"])
    errors = joined.agg(F.avg(F.abs(F.col("forecast_arrivals") - F.col("n"))).alias("model"),
                        F.avg(F.abs(F.col("mean") - F.col("n"))).alias("mean")).first()
    assert errors.model <= errors["mean"] * 1.05
