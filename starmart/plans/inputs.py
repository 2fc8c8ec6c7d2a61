"""Shared loading steps of the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import cleaners
from starmart.operators.cleaning import require_columns
from starmart.sources.tables import stage
from starmart.sources.readers import read_source


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


def sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("arrivals", "flight_traffic", "city_temperatures", "city_demographics", "country_codes")
    return {n: source(spark, data_dir, n) for n in names}


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaners.clean_arrivals(source(spark, data_dir, "arrivals"))


def arrivals_holding(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Register rows in which every one of ``cols`` holds a value (not NULL, not NaN).

    Such rows are never empty, so they are exactly the cleaned rows that hold ``cols``; the
    cleaner's empty-row rule, which must read all 25 register columns, is implied, and the scan
    reads only the columns the query uses, with ``IS NOT NULL`` pushed to Parquet.
    """
    return require_columns(source(spark, data_dir, "arrivals"), cols)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaners.clean_flights(source(spark, data_dir, "flight_traffic"))


def clean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaners.clean_temperatures(source(spark, data_dir, "city_temperatures"))


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaners.clean_demographics(source(spark, data_dir, "city_demographics"))


def with_share(grouped: DataFrame, count_col: str, share_as: str) -> DataFrame:
    """Add ``100 * count / total`` over all groups of an aggregated result.

    The aggregate is staged (it is small: one row per group), the total is one number read
    from it, and the share is a plain column expression, so no step gathers all groups into
    one task.
    """
    frozen = stage(grouped, "shares")
    total = frozen.agg(F.sum(count_col)).first()[0]
    return frozen.withColumn(share_as, F.try_divide(F.col(count_col).cast("double") * F.lit(100.0),
                                                    F.lit(total).cast("double")))
