"""Counts over intervals of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def present_per_day(stays: DataFrame, first_day: str, last_day: str, group: str) -> DataFrame:
    """``day, <group>, present, arrived, departed`` for every day on which anyone of the group is present.

    A stay lasts from ``first_day`` to ``last_day``, both included. Stays that lack a day or end before they begin are
    left out. NULL is a group of its own.

    Each stay gives two events and not one row per day. Events are counted per group and day before they are put in
    order, so a running sum sees one row per day however many stays a group has, and days without an event
    repeat the number that the last one left behind.
    """
    valid = stays.where(F.col(first_day) <= F.col(last_day))
    ends = F.explode(F.array(F.struct(F.col(first_day).alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
                             F.struct(F.col(last_day).alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed"))))
    days = valid.select(group, ends.alias("e")).groupBy(group, "e.day").agg(F.sum("e.arrived").alias("arrived"), F.sum("e.departed").alias("departed"))

    order = Window.partitionBy(group).orderBy("day")
    left = F.sum(F.col("arrived") - F.col("departed")).over(order)
    counted = days.withColumns({"left": left, "next": F.lead("day").over(order)}).withColumn("present", F.col("left") + F.col("departed"))
    event = counted.select("day", group, "present", "arrived", "departed")
    quiet = counted.where((F.col("left") > 0) & (F.datediff("next", "day") > 1))
    quiet = quiet.select(F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), group, F.col("left").alias("present"),
                         *[F.lit(0).cast("bigint").alias(c) for c in ("arrived", "departed")])
    return event.unionByName(quiet)
