"""Queries over repeated deliveries of the register: merged records, their history, what is counted from them, and how
deliveries change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, sas_to_date
from starmart.functions.numbers import to_int
from starmart.model.records import (
    RECORD_COLUMNS,
    delivery_batches,
    extend_history,
    latest_versions,
    merge_deliveries,
    refresh_summary,
)
from starmart.operators.anonymity import counts_of_at_least
from starmart.operators.drift import mix_shift
from starmart.operators.intervals import present_per_day
from starmart.plans import inputs
from starmart.plans.cleaning import CLEAN_ARRIVALS_SQL
from starmart.session import run_folder
from starmart.sources.published import publish, read_published
from starmart.sources.schemas import ARRIVALS

# Parts in which a backlog of deliveries is applied.
BATCHES = 2
HISTORY_COLUMNS = ("cicid", "i94yr", "i94mon", "version", "valid_from", "valid_to", "changed_columns", "arrdate", "depdate", "matflag", "visatype")
# Register columns whose codes should keep their mix from one delivery month to the next.
CODE_COLUMNS = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "visapost", "entdepa", "entdepd", "matflag", "gender", "airline", "visatype")

# Admission records that each row of the public table stands for, at least.
PUBLIC_GROUP = 10


def merge_arrival_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every admission record, with the number of deliveries that held it, from a record
    table that each part of the register is merged into."""
    path = run_folder(spark, "records")
    for batch in delivery_batches(inputs.source(spark, data_dir, "arrivals"), BATCHES):
        merged = merge_deliveries(spark, batch, path)
    return merged.select(*RECORD_COLUMNS, "versions")


def arrival_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each admission record with its period and the columns that changed."""
    path = run_folder(spark, "record-history")
    for batch in delivery_batches(inputs.source(spark, data_dir, "arrivals"), BATCHES):
        history = extend_history(spark, batch, path)
    return history.select(*HISTORY_COLUMNS)


def refresh_arrivals_dashboard(spark: SparkSession, data_dir: str, batches: int = BATCHES) -> DataFrame:
    """Admission records, and those that have departed, per arrival date, port and visa type, kept current delivery by
    delivery."""
    root = run_folder(spark, "dashboard")
    groups = {"arrival_date": sas_to_date("arrdate"), "i94port": F.col("i94port"), "visatype": F.col("visatype")}
    counts = {"admissions": F.lit(1), "departed": sas_to_date("depdate").isNotNull().cast("int")}
    for batch in delivery_batches(inputs.source(spark, data_dir, "arrivals"), batches):
        merge_deliveries(spark, batch, f"{root}/records")
        dashboard = refresh_summary(spark, f"{root}/records", f"{root}/dashboard", groups, counts)
    return dashboard


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors present in each state on every day, with those who arrived and departed that day."""
    records = latest_versions(inputs.source(spark, data_dir, "arrivals"), ["i94addr", "arrdate", "depdate"], None)
    stays = records.select(F.col("i94addr").alias("state_code"), sas_to_date("arrdate").alias("arrival"), sas_to_date("depdate").alias("departure"))
    return present_per_day(stays, "arrival", "departure", "state_code")


def monthly_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the mix of codes in each register column moved from the file month before, and what is missing."""
    month = to_int("i94yr") * 12 + to_int("i94mon") - 1
    drift = mix_shift(inputs.clean_arrivals(spark, data_dir), month, CODE_COLUMNS)
    return drift.select(F.floor(F.col("period") / 12).cast("int").alias("i94yr"), (F.pmod("period", F.lit(12)) + 1).cast("int").alias("i94mon"),
                        "column_name", "missing_pct", "shift")


def publish_anonymised_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission records counted in as much detail as leaves at least ten of them in every published row."""
    records = latest_versions(inputs.source(spark, data_dir, "arrivals"), ["arrdate", "visatype", "i94res", "i94addr", "biryear"], None)
    attributes = {
        "arrival_month": month_start(sas_to_date("arrdate")),
        "visatype": F.col("visatype"),
        "residence_code": to_int("i94res"),
        "state_code": F.col("i94addr"),
        "birth_decade": to_int(F.col("biryear") - F.pmod("biryear", F.lit(10.0))),
    }
    counts = counts_of_at_least(records.select(*[c.alias(name) for name, c in attributes.items()]), list(attributes), PUBLIC_GROUP)
    path = run_folder(spark, "public-arrivals")
    publish(counts, path)
    return read_published(spark, path)


# ---- the same results in SQL -----------------------------------------------------------------------------------

_KEY = ("cicid", "i94yr", "i94mon")
_OTHERS = [c for c in ARRIVALS.fieldNames() if c not in (*_KEY, "delivered_at", "depdate", "admnum")]
_LARGEST = ", ".join(f'"{c}" DESC NULLS LAST' for c in ("depdate", "admnum", *_OTHERS))
_COLUMNS = ", ".join(f'"{c}"' for c in ARRIVALS.fieldNames())
_SAS = "CASE WHEN {c} IS NULL OR isnan({c}) OR {c} = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END"

# One row per record and delivery, and the latest of them.
DELIVERED_VERSIONS_SQL = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid, i94yr, i94mon, delivered_at ORDER BY {_LARGEST}) AS rn
  FROM arrivals WHERE cicid IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL) WHERE rn = 1
"""
LATEST_RECORDS_SQL = f"""
SELECT * EXCLUDE (newest) FROM (
  SELECT *, count(*) OVER (PARTITION BY cicid, i94yr, i94mon) AS versions,
    row_number() OVER (PARTITION BY cicid, i94yr, i94mon ORDER BY delivered_at DESC) AS newest
  FROM ({DELIVERED_VERSIONS_SQL})) WHERE newest = 1
"""

MERGE_ARRIVAL_REDELIVERIES_SQL = f"SELECT {', '.join(RECORD_COLUMNS)}, versions FROM ({LATEST_RECORDS_SQL})"

REFRESH_ARRIVALS_DASHBOARD_SQL = f"""
SELECT {_SAS.format(c='arrdate')} AS arrival_date, i94port, visatype, count(*) AS admissions, count({_SAS.format(c='depdate')}) AS departed
FROM ({LATEST_RECORDS_SQL}) GROUP BY 1, 2, 3
"""

_COMPARED = sorted(c for c in ARRIVALS.fieldNames() if c not in (*_KEY, "delivered_at"))
_CHANGES = ", ".join(f"""CASE WHEN "{c}" IS DISTINCT FROM lag("{c}") OVER w THEN '{c}' END""" for c in _COMPARED)
ARRIVAL_RECORD_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER w AS place, list_filter([{_CHANGES}], lambda x: x IS NOT NULL) AS changes
  FROM ({DELIVERED_VERSIONS_SQL}) WINDOW w AS (PARTITION BY cicid, i94yr, i94mon ORDER BY delivered_at))
SELECT cicid, i94yr, i94mon, CAST(row_number() OVER w AS INTEGER) AS version, delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to,
  CASE WHEN place = 1 THEN [] ELSE changes END AS changed_columns, arrdate, depdate, matflag, visatype
FROM v WHERE place = 1 OR len(changes) > 0 WINDOW w AS (PARTITION BY cicid, i94yr, i94mon ORDER BY delivered_at)
"""

VISITORS_PRESENT_DAILY_SQL = f"""
WITH s AS (SELECT * FROM (SELECT i94addr AS state_code, {_SAS.format(c='arrdate')} AS a, {_SAS.format(c='depdate')} AS d FROM ({LATEST_RECORDS_SQL})) WHERE a <= d)
SELECT CAST(day AS DATE) AS day, state_code, count(*) AS present, count(*) FILTER (WHERE day = a) AS arrived, count(*) FILTER (WHERE day = d) AS departed
FROM (SELECT state_code, a, d, unnest(generate_series(a, d, INTERVAL 1 DAY)) AS day FROM s) GROUP BY 1, 2
"""

_MONTH = "CASE WHEN isnan({c}) THEN NULL ELSE TRY_CAST(trunc({c}) AS INTEGER) END"
_NUMBERS = {f.name for f in ARRIVALS.fields if f.dataType.typeName() == "double"}
MONTHLY_DELIVERY_DRIFT_SQL = f"""
WITH r AS (SELECT *, {_MONTH.format(c='i94yr')} * 12 + {_MONTH.format(c='i94mon')} - 1 AS m FROM ({CLEAN_ARRIVALS_SQL})),
v AS ({" UNION ALL ".join(f"SELECT m, '{c}' AS column_name, CAST({f'CASE WHEN isnan({c}) THEN NULL ELSE {c} END' if c in _NUMBERS else c} AS VARCHAR) AS value FROM r WHERE m IS NOT NULL" for c in CODE_COLUMNS)}),
p AS (SELECT m, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY m, column_name) AS share FROM v GROUP BY 1, 2, 3),
months AS (SELECT m, column_name, 100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct FROM v GROUP BY 1, 2),
d AS (SELECT coalesce(a.m, b.m + 1) AS m, coalesce(a.column_name, b.column_name) AS column_name, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS shift
      FROM p a FULL JOIN p b ON a.m = b.m + 1 AND a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value GROUP BY 1, 2)
SELECT CAST(floor(m / 12) AS INTEGER) AS i94yr, CAST(m % 12 + 1 AS INTEGER) AS i94mon, column_name, missing_pct,
  CASE WHEN m - 1 IN (SELECT m FROM months) THEN shift END AS shift
FROM months JOIN d USING (m, column_name)
"""

_PUBLIC = ("arrival_month", "visatype", "residence_code", "state_code", "birth_decade")
# One grouping per number of attributes, each over the groups that were too small in the one before.
_SMALLER = ", ".join(f"g{n} AS (SELECT {''.join(c + ', ' for c in _PUBLIC[:n])}sum(records) AS records FROM g{n + 1} WHERE records < {PUBLIC_GROUP} GROUP BY ALL)"
                     for n in range(len(_PUBLIC) - 1, -1, -1))
PUBLISH_ANONYMISED_ARRIVALS_SQL = f"""
WITH g5 AS (
  SELECT CAST(date_trunc('month', {_SAS.format(c='arrdate')}) AS DATE) AS arrival_month, visatype, {_MONTH.format(c='i94res')} AS residence_code,
    i94addr AS state_code, CASE WHEN NOT isnan(biryear) THEN CAST(floor(biryear / 10) * 10 AS INTEGER) END AS birth_decade, count(*) AS records
  FROM ({LATEST_RECORDS_SQL}) GROUP BY ALL), {_SMALLER}
{" UNION ALL ".join(f"SELECT {n} AS detail, {', '.join(c if i < n else f'NULL AS {c}' for i, c in enumerate(_PUBLIC))}, records FROM g{n} WHERE records >= {PUBLIC_GROUP}" for n in range(5, -1, -1))}
"""
