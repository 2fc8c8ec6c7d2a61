"""Month-by-month loading of the arrivals fact into an existing warehouse.

The fact is partitioned by file year and month, so loading a month replaces exactly that
partition and leaves every other month's files alone. The visa and
calendar dimensions only ever gain members; their keys are functions of the member's value, so
a new member added by a month load gets the same key a full rebuild would give it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import to_int
from starmart.model import dimensions as dims
from starmart.model.cleaners import clean_arrivals
from starmart.model.fact import FACT_COLUMNS, arrival_facts
from starmart.model.pipelines import CALENDAR_PARTITIONS, FACT_PARTITIONS, FACT_TABLE
from starmart.sources.published import is_published, publish, read_published
from starmart.sources.tables import stage, table_path


def latest_file_month(arrivals: DataFrame) -> tuple[int, int]:
    """The latest (i94yr, i94mon) present in the register."""
    row = arrivals.select((to_int("i94yr") * 100 + to_int("i94mon")).alias("ym")).agg(F.max("ym")).first()
    if row[0] is None:
        raise ValueError("the register holds no file month")
    return divmod(int(row[0]), 100)


def file_month_rows(arrivals: DataFrame, year: int, month: int) -> DataFrame:
    """Register rows of one file month. The ranges are plain comparisons, so they reach the Parquet scan."""
    in_year = (F.col("i94yr") >= float(year)) & (F.col("i94yr") < float(year + 1))
    return arrivals.where(in_year & (F.col("i94mon") >= float(month)) & (F.col("i94mon") < float(month + 1)))


def _append_new_members(spark: SparkSession, members: DataFrame, root: str, name: str, key: str,
                        partition_by=()) -> None:
    path = table_path(root, name)
    if is_published(spark, path):
        members = members.join(read_published(spark, path).select(key), key, "left_anti")
    publish(members, path, partition_by, mode="append", cluster=bool(partition_by))


def load_arrivals_month(spark: SparkSession, arrivals: DataFrame, root: str,
                        year: int | None = None, month: int | None = None) -> DataFrame:
    """Add or replace one file month (default: the latest) of an arrivals warehouse at ``root``.

    Appends the month's new visa and calendar members, then replaces only that month's fact
    partition. Loading the same month again leaves the warehouse unchanged. Returns the whole
    fact read back.
    """
    if year is None or month is None:
        year, month = latest_file_month(arrivals)
    facts = stage(arrival_facts(clean_arrivals(file_month_rows(arrivals, year, month))), "month-facts")
    _append_new_members(spark, dims.dim_visa(facts), root, "dim_visa", "visa_type_key")
    calendar = dims.calendar_members(facts.select(F.col("arrival_date").alias("arrdate")))
    _append_new_members(spark, calendar, root, "dim_calendar", "id", CALENDAR_PARTITIONS)
    fact_path = table_path(root, FACT_TABLE)
    publish(facts.select(*FACT_COLUMNS), fact_path, FACT_PARTITIONS, mode="replace_parts")
    return read_published(spark, fact_path)
