"""Approximate aggregates over the register and the temperature series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model.dimensions import normalised_country
from starmart.operators.approx import approx_distinct_by, approx_quantiles_by, heavy_hitters
from starmart.plans import inputs

# Share of all arrivals that makes a port heavy.
HEAVY_PORT_SHARE = 0.01


def approx_distinct_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per port of admission."""
    a = inputs.source(spark, data_dir, "arrivals").where(
        F.col("i94port").isNotNull() & F.col("admnum").isNotNull() & ~F.isnan("admnum"))
    return approx_distinct_by(a, ["i94port"], "admnum", "travellers")


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles per visa type, with exact row counts."""
    a = inputs.arrivals_holding(spark, data_dir, "i94bir")
    return approx_quantiles_by(a, ["visatype"], F.col("i94bir"), {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th and 90th percentile monthly temperature per country."""
    t = inputs.clean_temperatures(spark, data_dir).withColumn("country", normalised_country(F.col("Country")))
    return approx_quantiles_by(t, ["country"], F.col("AverageTemperature"), {"p10": 0.1, "p90": 0.9})


def approx_heavy_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports carrying at least one percent of all arrivals, with their counts."""
    return heavy_hitters(inputs.source(spark, data_dir, "arrivals"), "i94port", HEAVY_PORT_SHARE, "arrivals")

# The counts are exact, so the result can be stated in SQL.
APPROX_HEAVY_PORTS_SQL = """
WITH c AS (SELECT i94port, count(*) AS arrivals FROM arrivals WHERE i94port IS NOT NULL GROUP BY 1)
SELECT i94port, arrivals FROM c WHERE arrivals >= 0.01 * (SELECT sum(arrivals) FROM c)
"""
