"""Warehouse queries: dimensions, roll-ups, the fact, its links, the loads and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import dimensions as dims
from starmart.model import pipelines
from starmart.model.fact import (
    LINKED_FACT_COLUMNS,
    arrival_facts,
    decode_countries,
    link_carrier_month,
    link_country,
    link_state,
    linked_facts,
)
from starmart.model.staging import write_staging
from starmart.operators.quality import foreign_key_report, primary_key_report
from starmart.plans import inputs
from starmart.session import run_folder
from starmart.sources.published import publish, read_published


def _published(spark: SparkSession, df: DataFrame, name: str, partition_by=(), cluster=False) -> DataFrame:
    path = run_folder(spark, name)
    publish(df, path, partition_by, cluster=cluster)
    return read_published(spark, path)


def dim_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa type dimension, written as Parquet and read back."""
    return _published(spark, dims.dim_visa(inputs.clean_arrivals(spark, data_dir)), "dim_visa")


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of observed arrival dates, written partitioned by year, month and week."""
    cal = dims.dim_calendar(inputs.clean_arrivals(spark, data_dir))
    return _published(spark, cal, "dim_calendar", pipelines.CALENDAR_PARTITIONS, cluster=True)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup code with name, validity flag and mean city temperature."""
    return dims.dim_country(inputs.source(spark, data_dir, "country_codes"), inputs.clean_temperatures(spark, data_dir))


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State roll-up of the listed cities' demographics."""
    return dims.dim_state(inputs.clean_demographics(spark, data_dir))


def dim_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and month roll-up of the traffic report."""
    return dims.dim_carrier_month(inputs.clean_flights(spark, data_dir))


def _rollups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    temps = inputs.clean_temperatures(spark, data_dir)
    return (dims.dim_state(inputs.clean_demographics(spark, data_dir)),
            dims.dim_carrier_month(inputs.clean_flights(spark, data_dir)),
            dims.dim_country(inputs.source(spark, data_dir, "country_codes"), temps))


def fact_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrivals fact with all five keys, written partitioned by file year and month."""
    state, carrier_month, country = _rollups(spark, data_dir)
    fact = linked_facts(inputs.clean_arrivals(spark, data_dir), state, carrier_month, country)
    return _published(spark, fact.select(*LINKED_FACT_COLUMNS), "fact_arrivals", pipelines.FACT_PARTITIONS)


def link_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival with its visa dimension key."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    return facts.select("record_id", "i94yr", "i94mon", "visatype", "visa_type_key")


def link_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival with its calendar key and ISO week."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    return facts.select("record_id", "arrival_date", F.weekofyear("arrival_date").alias("arrival_week"),
                        "arrival_date_id")


def link_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival linked to the state roll-up of its state of stay."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    state = dims.dim_state(inputs.clean_demographics(spark, data_dir))
    return link_state(facts, state).select("record_id", "state_code", "total_population", "demographics_id")


def link_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival linked to its carrier's traffic in its month of arrival."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    months = dims.dim_carrier_month(inputs.clean_flights(spark, data_dir))
    return link_carrier_month(facts, months).select(
        "record_id", "airline", "arrival_year", "arrival_month", "scheduled", "flight_id")


def link_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival linked to the country dimension of its residence code."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    country = dims.dim_country(inputs.source(spark, data_dir, "country_codes"), inputs.clean_temperatures(spark, data_dir))
    return link_country(facts, country).select(
        "record_id", "country_residence_code", "average_temperature", "temperature_id")


def decode_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence and birth codes of every register row decoded to lookup names."""
    return decode_countries(inputs.source(spark, data_dir, "arrivals"), inputs.source(spark, data_dir, "country_codes"))


def load_arrivals_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the visa and calendar dimensions and the fact; return the written fact."""
    root = run_folder(spark, "arrivals-warehouse")
    return pipelines.load_arrivals_warehouse(spark, inputs.source(spark, data_dir, "arrivals"), root)


def load_demographics_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the demographics dimension; return it read back."""
    root = run_folder(spark, "demographics-dimension")
    dim, _ = pipelines.load_demographics_dimension(spark, inputs.source(spark, data_dir, "city_demographics"), root)
    return dim


def load_flights_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flight dimension; return it read back."""
    root = run_folder(spark, "flights-dimension")
    dim, _ = pipelines.load_flights_dimension(spark, inputs.source(spark, data_dir, "flight_traffic"), root)
    return dim


def load_temperatures_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the temperature dimension; return it read back."""
    root = run_folder(spark, "temperatures-dimension")
    dim, _ = pipelines.load_temperatures_dimension(spark, inputs.source(spark, data_dir, "city_temperatures"), root)
    return dim


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the whole warehouse; one summary row per published table."""
    root = run_folder(spark, "warehouse")
    return pipelines.build_warehouse(spark, inputs.sources(spark, data_dir), root)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL keys and repeated keys of every dimension and roll-up of a warehouse."""
    tables = _warehouse(spark, data_dir)
    return primary_key_report([(n, tables[n], k) for n, k in pipelines.PRIMARY_KEYS.items()])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and orphan counts of each fact foreign key of a warehouse."""
    tables = _warehouse(spark, data_dir)
    return foreign_key_report(tables[pipelines.FACT_TABLE], [(fk, tables[dim], key) for fk, dim, key in pipelines.FOREIGN_KEYS])


def _warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    root = run_folder(spark, "warehouse")
    pipelines.write_warehouse(spark, inputs.sources(spark, data_dir), root)
    return pipelines.warehouse_tables(spark, root)


def stage_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging of the raw register; bad rows go to a quarantine table with reasons."""
    root = run_folder(spark, "arrivals-staging")
    return write_staging(spark, inputs.source(spark, data_dir, "arrivals"), f"{root}/staged", f"{root}/quarantine")


# SQL statements of the same results, over the source tables as views. Fragments are written
# once and placed into the statements with <name> markers.

def sql_key(*exprs: str) -> str:
    """The surrogate key of :mod:`starmart.functions.keys` written in SQL."""
    parts = [f"CASE WHEN ({e}) IS NULL THEN '~' ELSE length(CAST(({e}) AS VARCHAR)) || ':' || CAST(({e}) AS VARCHAR) END"
             for e in exprs]
    return "CAST(('0x' || substr(md5(" + " || ".join(parts) + "), 1, 15)) AS BIGINT)"


def _sas(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c} = 0 THEN NULL "
            f"ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END")


def _int(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE TRY_CAST(trunc({c}) AS {t}) END"


# The traffic report's text month read as a date (M/d/yyyy or yyyy-MM-dd).
_MONTH_TEXT = """CAST(coalesce(
    CASE WHEN regexp_full_match(data_dte, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(data_dte, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(data_dte, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(data_dte, '%Y-%m-%d') END)
  AS DATE)"""


def _with(template: str, **parts: str) -> str:
    from starmart.plans.cleaning import (
        CLEAN_ARRIVALS_SQL,
        CLEAN_DEMOGRAPHICS_SQL,
        CLEAN_FLIGHTS_SQL,
        CLEAN_TEMPERATURES_SQL,
    )

    fragments = {"clean_arrivals": CLEAN_ARRIVALS_SQL, "clean_flights": CLEAN_FLIGHTS_SQL,
                 "clean_temperatures": CLEAN_TEMPERATURES_SQL, "clean_demographics": CLEAN_DEMOGRAPHICS_SQL,
                 "arrival": _sas("arrdate"), "departure": _sas("depdate"), "month_text": _MONTH_TEXT,
                 "record": _int("cicid", "BIGINT"), "yr": _int("i94yr"), "mon": _int("i94mon"),
                 "res": _int("i94res"), **parts}
    for name, text in fragments.items():
        template = template.replace(f"<{name}>", text)
    return template


DIM_VISA_SQL = _with("""
SELECT visatype, <key> AS visa_type_key FROM (SELECT DISTINCT visatype FROM (<clean_arrivals>))
""", key=sql_key("visatype"))

DIM_CALENDAR_SQL = _with("""
SELECT d AS arrdate, CAST(day(d) AS INTEGER) AS arrival_day, CAST(weekofyear(d) AS INTEGER) AS arrival_week,
  CAST(month(d) AS INTEGER) AS arrival_month, CAST(year(d) AS INTEGER) AS arrival_year,
  CAST(dayofweek(d) + 1 AS INTEGER) AS arrival_weekday, <key> AS id
FROM (SELECT DISTINCT <arrival> AS d FROM (<clean_arrivals>))
""", key=sql_key("d"))

DIM_STATE_SQL = _with("""
WITH c AS (
  SELECT city, state, state_code, max(male_population) AS male_population, max(female_population) AS female_population,
    max(total_population) AS total_population, max(number_of_veterans) AS number_of_veterans, max(foreign_born) AS foreign_born
  FROM (<clean_demographics>) GROUP BY city, state, state_code)
SELECT <key> AS id, state_code, count(*) AS cities, CAST(sum(male_population) AS BIGINT) AS male_population,
  CAST(sum(female_population) AS BIGINT) AS female_population, CAST(sum(total_population) AS BIGINT) AS total_population,
  CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans, CAST(sum(foreign_born) AS BIGINT) AS foreign_born
FROM c GROUP BY state_code
""", key=sql_key("state_code"))

DIM_CARRIER_MONTH_SQL = _with("""
WITH f AS (SELECT carrier, <month_text> AS d, usg_apt_id, fg_apt_id, Scheduled, Charter FROM (<clean_flights>))
SELECT <key> AS id, carrier, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  count(DISTINCT struct_pack(u := usg_apt_id, f := fg_apt_id)) AS routes, count(*) AS report_rows,
  CAST(sum(Scheduled) AS BIGINT) AS scheduled, CAST(sum(Charter) AS BIGINT) AS charter
FROM f WHERE carrier IS NOT NULL AND d IS NOT NULL GROUP BY carrier, year(d), month(d)
""", key=sql_key("carrier", "CAST(year(d) AS INTEGER)", "CAST(month(d) AS INTEGER)"))

DIM_COUNTRY_SQL = _with("""
WITH t AS (SELECT upper(trim(Country)) AS k, avg(AverageTemperature) AS average_temperature
           FROM (<clean_temperatures>) GROUP BY 1)
SELECT <key> AS id, code, Name AS name,
  NOT (starts_with(Name, 'INVALID:') OR starts_with(Name, 'Collapsed') OR starts_with(Name, 'No Country Code')) AS is_valid,
  t.average_temperature
FROM country_codes LEFT JOIN t ON upper(trim(Name)) = t.k
""", key=sql_key("code"))

LINK_VISA_SQL = _with("""
SELECT <record> AS record_id, <yr> AS i94yr, <mon> AS i94mon, visatype, <key> AS visa_type_key
FROM (<clean_arrivals>)
""", key=sql_key("visatype"))

LINK_CALENDAR_SQL = _with("""
SELECT <record> AS record_id, d AS arrival_date, CAST(weekofyear(d) AS INTEGER) AS arrival_week, <key> AS arrival_date_id
FROM (SELECT cicid, <arrival> AS d FROM (<clean_arrivals>))
""", key=sql_key("d"))

LINK_DEMOGRAPHICS_SQL = _with("""
WITH s AS (<states>)
SELECT <record> AS record_id, a.i94addr AS state_code, s.total_population, s.id AS demographics_id
FROM (<clean_arrivals>) a LEFT JOIN s ON a.i94addr = s.state_code
""", states=DIM_STATE_SQL, record=_int("a.cicid", "BIGINT"))

LINK_FLIGHTS_SQL = _with("""
WITH a AS (SELECT <record> AS record_id, airline, CAST(year(d) AS INTEGER) AS arrival_year,
                  CAST(month(d) AS INTEGER) AS arrival_month
           FROM (SELECT cicid, airline, <arrival> AS d FROM (<clean_arrivals>)))
SELECT a.record_id, a.airline, a.arrival_year, a.arrival_month, m.scheduled, m.id AS flight_id
FROM a LEFT JOIN (<carrier_months>) m ON m.carrier = a.airline AND m.year = a.arrival_year AND m.month = a.arrival_month
""", carrier_months=DIM_CARRIER_MONTH_SQL)

LINK_TEMPERATURE_SQL = _with("""
WITH a AS (SELECT <record> AS record_id, <res> AS country_residence_code FROM (<clean_arrivals>))
SELECT a.record_id, a.country_residence_code, c.average_temperature, c.id AS temperature_id
FROM a LEFT JOIN (<countries>) c ON c.code = a.country_residence_code
""", countries=DIM_COUNTRY_SQL)

DECODE_COUNTRY_SQL = _with("""
SELECT a.cicid, <res> AS residence_code, r.Name AS residence_name,
  CASE WHEN r.Name IS NULL THEN NULL ELSE NOT (starts_with(r.Name, 'INVALID:') OR starts_with(r.Name, 'Collapsed')
       OR starts_with(r.Name, 'No Country Code')) END AS residence_valid,
  <cit> AS birth_code, b.Name AS birth_name
FROM arrivals a
LEFT JOIN country_codes r ON r.code = <res_long>
LEFT JOIN country_codes b ON b.code = <cit_long>
""", res=_int("a.i94res"), cit=_int("a.i94cit"), res_long=_int("a.i94res", "BIGINT"), cit_long=_int("a.i94cit", "BIGINT"))

STAGE_RAW_ARRIVALS_SQL = _with("""
SELECT <record> AS cicid, <yr> AS i94yr, <mon> AS i94mon,
  CASE WHEN arrdate > 0 AND NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
  delivered_at,
  (cicid IS NULL OR isnan(cicid) OR i94yr IS NULL OR isnan(i94yr) OR i94mon IS NULL OR isnan(i94mon)
   OR arrdate IS NULL OR isnan(arrdate) OR arrdate <= 0 OR coalesce(i94bir < 0, false)
   OR coalesce(NOT isnan(arrdate) AND NOT isnan(depdate) AND depdate < arrdate, false)) AS is_bad
FROM arrivals
""")

LOAD_DEMOGRAPHICS_DIMENSION_SQL = _with("""
SELECT <key> AS id, city, state, race, count, median_age, male_population, female_population, total_population,
  number_of_veterans, foreign_born, average_household_size, state_code
FROM (<clean_demographics>)
""", key=sql_key("city", "state", "state_code", "race"))

LOAD_TEMPERATURES_DIMENSION_SQL = _with("""
SELECT <key> AS id, dt AS date, AverageTemperature AS average_temperature,
  AverageTemperatureUncertainty AS average_temperature_uncertainty, City AS city, Country AS country,
  Latitude AS latitude, Longitude AS longitude
FROM (<clean_temperatures>)
""", key=sql_key("dt", "City", "Country"))

LOAD_FLIGHTS_DIMENSION_SQL = _with("""
SELECT row_number() OVER (ORDER BY data_dte NULLS FIRST, usg_apt_id NULLS FIRST, usg_apt NULLS FIRST, usg_wac NULLS FIRST, fg_apt_id NULLS FIRST, fg_apt NULLS FIRST,
    fg_wac NULLS FIRST, airlineid NULLS FIRST, carrier NULLS FIRST, carriergroup NULLS FIRST, type NULLS FIRST, Scheduled NULLS FIRST, Charter NULLS FIRST) AS flight_key,
  <month_text> AS flight_date,
  usg_apt_id, usg_apt AS us_airport_code, fg_apt_id, fg_apt AS foreign_airport_code, airlineid,
  carrier AS air_carrier_code, type AS flight_type, Scheduled AS scheduled, Charter AS charter
FROM (<clean_flights>)
""")

LOAD_ARRIVALS_WAREHOUSE_SQL = _with("""
SELECT <record> AS record_id, <yr> AS i94yr, <mon> AS i94mon, <res> AS country_residence_code, i94port,
  a AS arrival_date, dd AS departure_date, i94addr AS state_code, <bir> AS i94bir, visatype, gender, airline,
  <visa_key> AS visa_type_key, <date_key> AS arrival_date_id
FROM (SELECT *, <arrival> AS a, <departure> AS dd FROM (<clean_arrivals>))
""", bir=_int("i94bir"), visa_key=sql_key("visatype"), date_key=sql_key("a"))

FACT_ARRIVALS_SQL = _with("""
WITH a AS (
  SELECT CASE WHEN i94yr = floor(i94yr) AND i94yr BETWEEN 1 AND 9999 AND i94mon = floor(i94mon) AND i94mon BETWEEN 1 AND 12
              AND cicid = floor(cicid) AND cicid >= 0 AND cicid < 10000000000
         THEN (CAST(i94yr AS BIGINT) * 100 + CAST(i94mon AS BIGINT)) * 10000000000 + CAST(cicid AS BIGINT)
         ELSE -<triple_key> - 1 END AS id,
    <record> AS record_id, <yr> AS i94yr, <mon> AS i94mon, <res> AS country_residence_code, i94port,
    d AS arrival_date, <departure> AS departure_date, i94addr AS state_code, <bir> AS i94bir, visatype, gender, airline,
    <visa_key> AS visa_type_key, <date_key> AS arrival_date_id
  FROM (SELECT *, <arrival> AS d FROM (<clean_arrivals>)))
SELECT a.*, s.id AS demographics_id, m.id AS flight_id, c.id AS temperature_id
FROM a
LEFT JOIN (<states>) s ON s.state_code = a.state_code
LEFT JOIN (<carrier_months>) m ON m.carrier = a.airline AND m.year = year(a.arrival_date) AND m.month = month(a.arrival_date)
LEFT JOIN (<countries>) c ON c.code = a.country_residence_code
""", bir=_int("i94bir"), triple_key=sql_key("i94yr", "i94mon", "cicid"), visa_key=sql_key("visatype"), date_key=sql_key("d"),
    states=DIM_STATE_SQL, carrier_months=DIM_CARRIER_MONTH_SQL, countries=DIM_COUNTRY_SQL)

STREAM_PORT_DAILY_COUNTS_SQL = _with("""
SELECT i94port, d AS arrival_date, count(*) AS arrivals
FROM (SELECT i94port, <arrival> AS d FROM (<clean_arrivals>)) WHERE i94port IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
""")

STREAM_FIRST_DELIVERY_SQL = """
SELECT cicid, i94yr, i94mon, arrdate, depdate, delivered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid, i94yr, i94mon
    ORDER BY delivered_at, depdate NULLS FIRST, admnum NULLS FIRST, arrdate NULLS FIRST) AS rn
  FROM arrivals WHERE cicid IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL) WHERE rn = 1
"""

# Arrivals per visa type and calendar year through the published star schema, in Spark SQL.
WAREHOUSE_VISA_YEAR_STATEMENT = """
SELECT c.arrival_year, v.visatype, count(*) AS arrivals, count(DISTINCT f.arrival_date) AS days
FROM fact_arrivals f
JOIN dim_visa v ON v.visa_type_key = f.visa_type_key
JOIN dim_calendar c ON c.id = f.arrival_date_id
GROUP BY c.arrival_year, v.visatype
"""


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrivals warehouse, expose its tables as SQL views and report arrivals per
    visa type and year with a SQL statement over them."""
    from starmart.sources.views import run_sql

    root = run_folder(spark, "warehouse-sql")
    fact = pipelines.load_arrivals_warehouse(spark, inputs.source(spark, data_dir, "arrivals"), root)
    tables = {
        "fact_arrivals": fact,
        "dim_visa": read_published(spark, f"{root}/dim_visa"),
        "dim_calendar": read_published(spark, f"{root}/dim_calendar"),
    }
    return run_sql(spark, tables, WAREHOUSE_VISA_YEAR_STATEMENT)


WAREHOUSE_SQL_SQL = _with("""
SELECT CAST(year(d) AS INTEGER) AS arrival_year, visatype, count(*) AS arrivals, count(DISTINCT d) AS days
FROM (SELECT <arrival> AS d, visatype FROM (<clean_arrivals>)) GROUP BY 1, 2
""")

_DIMENSION_SQL = {
    "dim_visa": (DIM_VISA_SQL, "visa_type_key"),
    "dim_calendar": (DIM_CALENDAR_SQL, "id"),
    "dim_demographics": (LOAD_DEMOGRAPHICS_DIMENSION_SQL, "id"),
    "dim_flight": (LOAD_FLIGHTS_DIMENSION_SQL, "flight_key"),
    "dim_temperature": (LOAD_TEMPERATURES_DIMENSION_SQL, "id"),
    "dim_country": (DIM_COUNTRY_SQL, "id"),
    "dim_state": (DIM_STATE_SQL, "id"),
    "dim_carrier_month": (DIM_CARRIER_MONTH_SQL, "id"),
}

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS rows, count(*) FILTER (WHERE {key} IS NULL) AS null_keys, "
    f"count(*) - count(*) FILTER (WHERE {key} IS NULL) - count(DISTINCT {key}) AS repeated_keys, "
    f"count(*) FILTER (WHERE {key} IS NULL) = 0 AND count(*) - count(*) FILTER (WHERE {key} IS NULL) - count(DISTINCT {key}) = 0 AS passed "
    f"FROM ({sql})" for name, (sql, key) in _DIMENSION_SQL.items())

CHECK_FOREIGN_KEYS_SQL = "WITH f AS (" + FACT_ARRIVALS_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{fk}' AS fk_column, count(*) FILTER (WHERE f.{fk} IS NULL) AS null_keys, "
    f"count(*) FILTER (WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {key} FROM ({_DIMENSION_SQL[dim][0]}) WHERE {key} IS NOT NULL)) AS orphan_keys, "
    f"count(*) FILTER (WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {key} FROM ({_DIMENSION_SQL[dim][0]}) WHERE {key} IS NOT NULL)) = 0 AS passed "
    f"FROM f" for fk, dim, key in pipelines.FOREIGN_KEYS)

BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({sql})"
     for name, (sql, _) in _DIMENSION_SQL.items()]
    + [f"SELECT 'fact_arrivals' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({FACT_ARRIVALS_SQL})"])
