"""SQL access to published tables: each table becomes a session view named as the table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose each DataFrame as a temporary view of the same name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register ``tables`` as views and run ``statement`` over them; Catalyst plans the SQL
    exactly as it would the equivalent DataFrame calls."""
    register_views(tables)
    return spark.sql(statement)
