"""Profiling, conversion and key queries over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts as parts_of
from starmart.functions.dates import epoch_seconds as epoch_of
from starmart.functions.dates import iso_text, parse_month_text, sas_to_date
from starmart.functions.keys import surrogate_key as key_of
from starmart.operators import profiling as prof
from starmart.operators.quality import check_not_empty as not_empty_gate
from starmart.plans import inputs

SOURCE_NAMES = ("arrivals", "flight_traffic", "city_temperatures", "city_demographics", "country_codes")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: missing values per arrivals column (NULL, or NaN on doubles)."""
    return prof.missing_counts(inputs.source(spark, data_dir, "arrivals"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arrivals column with its missing count and percentage."""
    return prof.missing_profile(inputs.source(spark, data_dir, "arrivals"))


# Demographics identifiers and measures of the long form.
DEMOGRAPHICS_IDS = ("city", "state_code", "race")
DEMOGRAPHICS_MEASURES = (
    "male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "count",
)


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics in long form: one row per row and measure, values as BIGINT."""
    df = inputs.source(spark, data_dir, "city_demographics")
    return prof.unpivot_columns(df, DEMOGRAPHICS_IDS, DEMOGRAPHICS_MEASURES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (port, mode) pairs of the register with their row counts."""
    return prof.distinct_values(inputs.source(spark, data_dir, "arrivals"), ["i94port", "i94mode"])


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each source table."""
    return prof.row_counts({n: inputs.source(spark, data_dir, n) for n in SOURCE_NAMES})


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness gate over the five sources; raises when any is empty."""
    return not_empty_gate({n: inputs.source(spark, data_dir, n) for n in SOURCE_NAMES})


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` register rows by record id, delivery time and admission number."""
    df = inputs.source(spark, data_dir, "arrivals")
    order = [F.col("cicid").asc_nulls_last(), F.col("delivered_at").asc(), F.col("admnum").asc_nulls_last()]
    return prof.preview(df, n, order, ["cicid", "delivered_at", "i94port", "visatype"])


def sas_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure day numbers decoded to dates, with the arrival as ISO text."""
    df = inputs.source(spark, data_dir, "arrivals")
    arrival = sas_to_date("arrdate")
    return df.select("cicid", "arrdate", arrival.alias("arrival_date"), iso_text(arrival).alias("arrival_text"),
                     sas_to_date("depdate").alias("departure_date"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival date split into day, ISO week, month, calendar year and weekday."""
    df = inputs.source(spark, data_dir, "arrivals").select("cicid", sas_to_date("arrdate").alias("arrival_date"))
    parts = parts_of(F.col("arrival_date"))
    return df.select("cicid", "arrival_date", *[parts[p].alias(p) for p in ("day", "week", "month", "year", "weekday")])


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature dates as exact seconds since 1970-01-01 UTC."""
    df = inputs.source(spark, data_dir, "city_temperatures")
    return df.select("dt", "City", "Country", epoch_of(F.col("dt")).alias("epoch_seconds"))


def parse_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's text month read as a date, and whether it agrees with Year and Month."""
    df = inputs.source(spark, data_dir, "flight_traffic")
    d = parse_month_text("data_dte")
    return df.select("data_dte", "Year", "Month", d.alias("flight_date")).withColumn(
        "matches_year_month",
        F.when(F.col("flight_date").isNotNull(),
               F.coalesce((F.year("flight_date") == F.col("Year")) & (F.month("flight_date") == F.col("Month")),
                          F.lit(False))))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable key for every distinct (visatype, i94port) pair, NULL being a value."""
    pairs = inputs.source(spark, data_dir, "arrivals").select("visatype", "i94port").distinct()
    return pairs.withColumn("key", key_of("visatype", "i94port"))


_ARRIVAL_COLUMNS = (
    "cicid i94yr i94mon i94cit i94res i94port arrdate i94mode i94addr depdate i94bir i94visa count dtadfile "
    "visapost occup entdepa entdepd entdepu matflag biryear dtaddto gender insnum airline admnum fltno visatype "
    "delivered_at").split()
_ARRIVAL_DOUBLES = set("cicid i94yr i94mon i94cit i94res arrdate i94mode depdate i94bir i94visa count biryear admnum".split())


def _miss(c: str) -> str:
    return f'("{c}" IS NULL OR isnan("{c}"))' if c in _ARRIVAL_DOUBLES else f'"{c}" IS NULL'


MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f'count(*) FILTER (WHERE {_miss(c)}) AS "{c}"' for c in _ARRIVAL_COLUMNS) + " FROM arrivals"

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss(c)}) AS missing_count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {_miss(c)}) / count(*) END AS missing_pct "
    "FROM arrivals" for c in _ARRIVAL_COLUMNS)

DROP_SPARSE_COLUMNS_SQL = f"SELECT column_name, missing_pct, coalesce(missing_pct > 90, false) AS dropped FROM ({MISSING_PROFILE_SQL})"

UNPIVOT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT city, state_code, race, '{m}' AS measure, CAST(\"{m}\" AS BIGINT) AS value FROM city_demographics"
    for m in DEMOGRAPHICS_MEASURES)

DISTINCT_VALUES_SQL = "SELECT i94port, i94mode, count(*) AS rows FROM arrivals GROUP BY i94port, i94mode"

ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in SOURCE_NAMES)

CHECK_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {n}" for n in SOURCE_NAMES)

SAS_DATE_SQL = """
SELECT cicid, arrdate,
  CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL
       ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
  strftime(CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL
       ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END, '%Y-%m-%d') AS arrival_text,
  CASE WHEN depdate IS NULL OR isnan(depdate) OR depdate = 0 THEN NULL
       ELSE DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date
FROM arrivals
"""

CALENDAR_PARTS_SQL = """
SELECT cicid, d AS arrival_date, CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week,
  CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday
FROM (SELECT cicid, CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL
       ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d FROM arrivals)
"""

EPOCH_SECONDS_SQL = """
SELECT dt, City, Country, CAST(date_diff('day', DATE '1970-01-01', dt) AS BIGINT) * 86400 AS epoch_seconds
FROM city_temperatures
"""

PARSE_FLIGHT_DATES_SQL = """
SELECT data_dte, Year, Month, d AS flight_date,
  CASE WHEN d IS NULL THEN NULL ELSE year(d) = Year AND month(d) = Month END AS matches_year_month
FROM (SELECT *, CAST(coalesce(
         CASE WHEN regexp_full_match(data_dte, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(data_dte, '%m/%d/%Y') END,
         CASE WHEN regexp_full_match(data_dte, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(data_dte, '%Y-%m-%d') END)
       AS DATE) AS d
      FROM flight_traffic)
"""


def _key_sql(*cols: str) -> str:
    from starmart.plans.warehouse import sql_key

    return sql_key(*cols)


SURROGATE_KEY_SQL = ("SELECT visatype, i94port, " + _key_sql("visatype", "i94port")
                     + " AS key FROM (SELECT DISTINCT visatype, i94port FROM arrivals)")
