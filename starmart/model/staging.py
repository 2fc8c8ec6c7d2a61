"""Typed staging of the raw arrivals register with a quarantine for rows that break its rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sas_to_date
from starmart.functions.numbers import to_int
from starmart.sources.tables import write_table


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def staging_rules() -> list[tuple[str, F.Column]]:
    """(reason, condition) pairs; a row is bad when any condition holds."""
    both_dates = ~_missing("arrdate") & ~_missing("depdate")
    return [
        ("missing_record_key", _missing("cicid") | _missing("i94yr") | _missing("i94mon")),
        ("bad_arrival_date", _missing("arrdate") | (F.col("arrdate") <= 0)),
        ("negative_age", F.coalesce(F.col("i94bir") < 0, F.lit(False))),
        ("departure_before_arrival", both_dates & (F.col("depdate") < F.col("arrdate"))),
    ]


def stage_arrivals(arrivals: DataFrame) -> DataFrame:
    """Typed staging rows with ``is_bad`` and the sorted list of broken rules in ``reasons``."""
    rules = staging_rules()
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return arrivals.select(
        to_int("cicid", "bigint").alias("cicid"),
        to_int("i94yr").alias("i94yr"),
        to_int("i94mon").alias("i94mon"),
        sas_to_date("arrdate", positive_only=True).alias("arrival_date"),
        "delivered_at",
        F.array_sort(reasons).alias("reasons"),
    ).withColumn("is_bad", F.size("reasons") > 0)


def write_staging(spark: SparkSession, arrivals: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to ``staging_path`` and bad rows, with their reasons, to
    ``quarantine_path``; return both read back as one DataFrame with ``is_bad``.

    The input is staged once (kept while both tables are written) so the source is read once.
    """
    from pyspark import StorageLevel

    staged = stage_arrivals(arrivals).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(staged.where(~F.col("is_bad")).drop("reasons", "is_bad"), staging_path)
        write_table(staged.where(F.col("is_bad")).drop("is_bad"), quarantine_path)
    finally:
        staged.unpersist()
    cols = ["cicid", "i94yr", "i94mon", "arrival_date", "delivered_at"]
    good = spark.read.parquet(staging_path).select(*cols, F.lit(False).alias("is_bad"))
    bad = spark.read.parquet(quarantine_path).select(*cols, F.lit(True).alias("is_bad"))
    return good.unionByName(bad)
