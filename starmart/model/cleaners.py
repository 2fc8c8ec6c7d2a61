"""Cleaners of the four raw sources, with their audit counts.

Step order is part of each cleaner's meaning: columns are dropped before empty rows are, so a
row holding only dropped columns goes too; required columns are checked before repeats are
collapsed, so a key whose only complete row is a repeat still survives once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import is_present, qcol
from starmart.operators.cleaning import any_present, dedupe_by_key, drop_columns, require_columns

# Register columns that are almost always empty; dropped before empty rows are.
ARRIVALS_SPARSE_COLUMNS = ("occup", "entdepu", "insnum")
# Load bookkeeping, not a register value: ignored when deciding whether a row is empty.
ARRIVALS_BOOKKEEPING = ("delivered_at",)
# Traffic report columns dropped before empty rows are (the report's own calendar and total).
FLIGHT_DROPPED_COLUMNS = ("Year", "Month", "Total")
# Temperature columns a row must hold, and the key rows are deduplicated on.
TEMPERATURE_REQUIRED = ("AverageTemperature", "AverageTemperatureUncertainty")
TEMPERATURE_KEY = ("dt", "City", "Country")
TEMPERATURE_SURVIVOR_ORDER = ("AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude")
# Demographics columns a row must hold, and the key rows are deduplicated on.
DEMOGRAPHICS_REQUIRED = (
    "male_population", "female_population", "number_of_veterans", "foreign_born", "average_household_size",
)
DEMOGRAPHICS_KEY = ("city", "state", "state_code", "race")


def _demographics_order(df: DataFrame) -> list[str]:
    return ["count"] + [c for c in df.columns if c not in DEMOGRAPHICS_KEY and c != "count"]


def _arrivals_nonempty(df: DataFrame):
    cols = [c for c in df.columns if c not in ARRIVALS_BOOKKEEPING]
    return any_present(df, cols)


def clean_arrivals(df: DataFrame) -> DataFrame:
    """Drop the sparse register columns, then rows whose 25 remaining register columns are all
    NULL or NaN. Repeats stay; values and types are unchanged. Idempotent."""
    kept = drop_columns(df, ARRIVALS_SPARSE_COLUMNS)
    return kept.where(_arrivals_nonempty(kept))


def clean_flights(df: DataFrame) -> DataFrame:
    """Drop the report's Year, Month and Total, then rows left with nothing in them. Repeats stay."""
    kept = drop_columns(df, FLIGHT_DROPPED_COLUMNS)
    return kept.where(any_present(kept, kept.columns))


def complete_temperatures(df: DataFrame) -> DataFrame:
    """Temperature rows holding both the mean and its uncertainty (neither NULL nor NaN)."""
    return require_columns(df, TEMPERATURE_REQUIRED)


def clean_temperatures(df: DataFrame) -> DataFrame:
    """Complete rows, one per (dt, City, Country) compared exactly. The survivor has the lowest
    temperature, then lowest uncertainty, then smallest Latitude and Longitude text."""
    return dedupe_by_key(complete_temperatures(df), TEMPERATURE_KEY, TEMPERATURE_SURVIVOR_ORDER)


def complete_demographics(df: DataFrame) -> DataFrame:
    """Demographics rows holding the five required city figures (median age may be missing)."""
    return require_columns(df, DEMOGRAPHICS_REQUIRED)


def clean_demographics(df: DataFrame) -> DataFrame:
    """Complete rows, one per (city, state, state_code, race) compared exactly. The survivor has
    the smallest count, then the other columns in table order, ascending, NULLs last."""
    complete = complete_demographics(df)
    return dedupe_by_key(complete, DEMOGRAPHICS_KEY, _demographics_order(complete))


def _audit_empty_rows(source: str, df: DataFrame, nonempty) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(nonempty).alias("rows_out"))
    return agg.select(
        F.lit(source).alias("source"),
        "rows_in",
        (F.col("rows_in") - F.col("rows_out")).alias("dropped_missing"),
        F.lit(0).cast("bigint").alias("dropped_duplicate"),
        "rows_out",
    )


def _audit_keyed(source: str, df: DataFrame, required, key) -> DataFrame:
    # One shuffle: rows are pre-aggregated per key, then the per-key counts are summed.
    cond = required
    per_key = df.groupBy(*[qcol(k) for k in key]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(cond).alias("c"))
    agg = per_key.agg(
        F.sum("n").alias("rows_in"),
        F.sum("c").alias("complete"),
        F.count_if(F.col("c") > 0).alias("rows_out"),
    )
    return agg.select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.col("rows_in") - F.col("complete"), F.lit(0)).cast("bigint").alias("dropped_missing"),
        F.coalesce(F.col("complete") - F.col("rows_out"), F.lit(0)).cast("bigint").alias("dropped_duplicate"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )


def all_present(df: DataFrame, cols) -> object:
    """True when every one of ``cols`` holds a value."""
    return _all_present(df, cols)


def _all_present(df: DataFrame, cols) -> object:
    cond = None
    for c in cols:
        p = is_present(df, c)
        cond = p if cond is None else cond & p
    return cond


def audit_arrivals(df: DataFrame) -> DataFrame:
    kept = drop_columns(df, ARRIVALS_SPARSE_COLUMNS)
    return _audit_empty_rows("arrivals", kept, _arrivals_nonempty(kept))


def audit_flights(df: DataFrame) -> DataFrame:
    kept = drop_columns(df, FLIGHT_DROPPED_COLUMNS)
    return _audit_empty_rows("flight_traffic", kept, any_present(kept, kept.columns))


def audit_temperatures(df: DataFrame) -> DataFrame:
    return _audit_keyed("city_temperatures", df, _all_present(df, TEMPERATURE_REQUIRED), TEMPERATURE_KEY)


def audit_demographics(df: DataFrame) -> DataFrame:
    return _audit_keyed("city_demographics", df, _all_present(df, DEMOGRAPHICS_REQUIRED), DEMOGRAPHICS_KEY)


def cleaning_audit(arrivals: DataFrame, flights: DataFrame, temperatures: DataFrame,
                   demographics: DataFrame) -> DataFrame:
    """Per source: rows read, dropped as incomplete, dropped as repeats, and kept by its
    cleaner; ``rows_in = dropped_missing + dropped_duplicate + rows_out``. One pass per source."""
    return (audit_arrivals(arrivals)
            .unionByName(audit_flights(flights))
            .unionByName(audit_temperatures(temperatures))
            .unionByName(audit_demographics(demographics)))
