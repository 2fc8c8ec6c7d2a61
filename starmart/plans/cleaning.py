"""Cleaning queries: the four source cleaners, generic missing-row operators and the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import cleaners
from starmart.operators import cleaning as ops
from starmart.operators.profiling import drop_sparse_columns as drop_sparse
from starmart.plans import inputs
from starmart.session import run_folder
from starmart.sources.published import publish


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals without the three sparse columns and without rows left empty; repeats stay."""
    return inputs.clean_arrivals(spark, data_dir)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic report without Year, Month and Total and without rows left empty; repeats stay."""
    return inputs.clean_flights(spark, data_dir)


def clean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete temperature rows, one per date, city and country."""
    return inputs.clean_temperatures(spark, data_dir)


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics rows with the five required figures, one per city, state, code and race."""
    return inputs.clean_demographics(spark, data_dir)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic report without rows in which every column is missing."""
    return ops.drop_empty_rows(inputs.source(spark, data_dir, "flight_traffic"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature rows holding both the mean and its uncertainty; repeats stay."""
    return ops.require_columns(inputs.source(spark, data_dir, "city_temperatures"), cleaners.TEMPERATURE_REQUIRED)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics rows with male and female population and median age all present."""
    df = inputs.source(spark, data_dir, "city_demographics")
    return ops.drop_missing_rows(df, how="any", subset=["male_population", "female_population", "median_age"])


# Natural key of a traffic report row: month, route and airline.
TRAFFIC_KEY = ("Year", "Month", "usg_apt_id", "fg_apt_id", "airlineid")


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One traffic row per month, route and airline; the survivor is the first by the other
    columns in table order, NULLs last."""
    return ops.dedupe_by_key(inputs.source(spark, data_dir, "flight_traffic"), TRAFFIC_KEY)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the register without its columns that are over 90% missing; return per column the percentage missing
    and whether it was dropped."""
    report, kept = drop_sparse(inputs.source(spark, data_dir, "arrivals"), 90.0)
    publish(kept, run_folder(spark, "register-without-sparse-columns"))
    return report


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped as incomplete, dropped as repeats and kept, per source."""
    src = inputs.sources(spark, data_dir)
    return cleaners.cleaning_audit(src["arrivals"], src["flight_traffic"], src["city_temperatures"],
                                   src["city_demographics"])


# Renames that align the register with the warehouse model.
REGISTER_RENAMES = {"cicid": "record_id", "i94res": "country_residence_code", "i94addr": "state_code"}


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrivals register with its key columns renamed; every other column unchanged."""
    return ops.rename_columns(inputs.source(spark, data_dir, "arrivals"), REGISTER_RENAMES)


def _not_all_null(cols):
    return " OR ".join(f"{c} IS NOT NULL AND NOT isnan({c})" if d else f"{c} IS NOT NULL" for c, d in cols)


_ARRIVAL_KEPT = [
    ("cicid", 1), ("i94yr", 1), ("i94mon", 1), ("i94cit", 1), ("i94res", 1), ("i94port", 0), ("arrdate", 1),
    ("i94mode", 1), ("i94addr", 0), ("depdate", 1), ("i94bir", 1), ("i94visa", 1), ("count", 1),
    ("dtadfile", 0), ("visapost", 0), ("entdepa", 0), ("entdepd", 0), ("matflag", 0), ("biryear", 1),
    ("dtaddto", 0), ("gender", 0), ("airline", 0), ("admnum", 1), ("fltno", 0), ("visatype", 0),
]
_FLIGHT_KEPT = [
    ("data_dte", 0), ("usg_apt_id", 0), ("usg_apt", 0), ("usg_wac", 0), ("fg_apt_id", 0), ("fg_apt", 0),
    ("fg_wac", 0), ("airlineid", 0), ("carrier", 0), ("carriergroup", 0), ("type", 0), ("Scheduled", 0),
    ("Charter", 0),
]

CLEAN_ARRIVALS_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c, _ in _ARRIVAL_KEPT) + ", delivered_at FROM arrivals WHERE "
    + _not_all_null([(f'"{c}"', d) for c, d in _ARRIVAL_KEPT])
)

CLEAN_FLIGHTS_SQL = (
    "SELECT " + ", ".join(c for c, _ in _FLIGHT_KEPT) + " FROM flight_traffic WHERE " + _not_all_null(_FLIGHT_KEPT)
)

CLEAN_TEMPERATURES_SQL = """
SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dt, City, Country
    ORDER BY AverageTemperature, AverageTemperatureUncertainty, Latitude NULLS LAST, Longitude NULLS LAST) AS rn
  FROM city_temperatures
  WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    AND AverageTemperatureUncertainty IS NOT NULL AND NOT isnan(AverageTemperatureUncertainty)
) WHERE rn = 1
"""

CLEAN_DEMOGRAPHICS_SQL = """
SELECT city, state, median_age, male_population, female_population, total_population, number_of_veterans,
       foreign_born, average_household_size, state_code, race, count
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY city, state, state_code, race
    ORDER BY count NULLS LAST, median_age NULLS LAST, male_population NULLS LAST, female_population NULLS LAST,
             total_population NULLS LAST, number_of_veterans NULLS LAST, foreign_born NULLS LAST,
             average_household_size NULLS LAST) AS rn
  FROM city_demographics
  WHERE male_population IS NOT NULL AND female_population IS NOT NULL AND number_of_veterans IS NOT NULL
    AND foreign_born IS NOT NULL AND average_household_size IS NOT NULL AND NOT isnan(average_household_size)
) WHERE rn = 1
"""

DROP_EMPTY_ROWS_SQL = "SELECT * FROM flight_traffic WHERE " + _not_all_null(
    [("data_dte", 0), ("Year", 0), ("Month", 0)] + _FLIGHT_KEPT[1:] + [("Total", 0)])

REQUIRE_COLUMNS_SQL = """
SELECT * FROM city_temperatures
WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
  AND AverageTemperatureUncertainty IS NOT NULL AND NOT isnan(AverageTemperatureUncertainty)
"""

DROP_MISSING_ROWS_SQL = """
SELECT * FROM city_demographics
WHERE male_population IS NOT NULL AND female_population IS NOT NULL
  AND median_age IS NOT NULL AND NOT isnan(median_age)
"""

DEDUPE_BY_KEY_SQL = """
SELECT data_dte, Year, Month, usg_apt_id, usg_apt, usg_wac, fg_apt_id, fg_apt, fg_wac, airlineid, carrier,
       carriergroup, type, Scheduled, Charter, Total
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Year, Month, usg_apt_id, fg_apt_id, airlineid
    ORDER BY data_dte NULLS LAST, usg_apt NULLS LAST, usg_wac NULLS LAST, fg_apt NULLS LAST, fg_wac NULLS LAST,
             carrier NULLS LAST, carriergroup NULLS LAST, type NULLS LAST, Scheduled NULLS LAST,
             Charter NULLS LAST, Total NULLS LAST) AS rn
  FROM flight_traffic
) WHERE rn = 1
"""

CLEANING_AUDIT_SQL = f"""
WITH a AS (SELECT count(*) AS rows_in, count(*) FILTER (WHERE {_not_all_null([(f'"{c}"', d) for c, d in _ARRIVAL_KEPT])}) AS rows_out FROM arrivals),
f AS (SELECT count(*) AS rows_in, count(*) FILTER (WHERE {_not_all_null(_FLIGHT_KEPT)}) AS rows_out FROM flight_traffic),
t AS (SELECT count(*) AS rows_in,
        count(*) FILTER (WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
          AND AverageTemperatureUncertainty IS NOT NULL AND NOT isnan(AverageTemperatureUncertainty)) AS complete
      FROM city_temperatures),
tk AS (SELECT count(*) AS rows_out FROM (SELECT DISTINCT dt, City, Country FROM city_temperatures
      WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
        AND AverageTemperatureUncertainty IS NOT NULL AND NOT isnan(AverageTemperatureUncertainty))),
d AS (SELECT count(*) AS rows_in,
        count(*) FILTER (WHERE male_population IS NOT NULL AND female_population IS NOT NULL
          AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
          AND average_household_size IS NOT NULL AND NOT isnan(average_household_size)) AS complete
      FROM city_demographics),
dk AS (SELECT count(*) AS rows_out FROM (SELECT DISTINCT city, state, state_code, race FROM city_demographics
      WHERE male_population IS NOT NULL AND female_population IS NOT NULL
        AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
        AND average_household_size IS NOT NULL AND NOT isnan(average_household_size)))
SELECT 'arrivals' AS source, rows_in, rows_in - rows_out AS dropped_missing, 0::BIGINT AS dropped_duplicate, rows_out FROM a
UNION ALL SELECT 'flight_traffic', rows_in, rows_in - rows_out, 0::BIGINT, rows_out FROM f
UNION ALL SELECT 'city_temperatures', rows_in, rows_in - complete, complete - rows_out, rows_out FROM t, tk
UNION ALL SELECT 'city_demographics', rows_in, rows_in - complete, complete - rows_out, rows_out FROM d, dk
"""

RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{c}" AS "{REGISTER_RENAMES.get(c, c)}"' for c in (
        "cicid i94yr i94mon i94cit i94res i94port arrdate i94mode i94addr depdate i94bir i94visa count dtadfile "
        "visapost occup entdepa entdepd entdepu matflag biryear dtaddto gender insnum airline admnum fltno visatype "
        "delivered_at").split()) + " FROM arrivals"
