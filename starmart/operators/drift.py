"""Changes in the mix of a column's values from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast
from starmart.sources.tables import stage


def mix_shift(rows: DataFrame, period: Column, columns: Sequence[str]) -> DataFrame:
    """``period, column_name, missing_pct, shift`` for every period with rows and each of ``columns``.

    ``period`` is a whole number; rows without one are left out. ``missing_pct`` is the percentage of rows in which
    the column is NULL or NaN. ``shift`` is the total variation distance between the shares of the values in this
    period and in the one before: 0 for equal mixes, 1 if they have no value in common, NULL if the period
    before has no rows. Missing counts as one value.

    All columns are counted in one pass. Each count then stands for its own period and, with the opposite sign, for
    the next one, so that values meet by grouping and periods are not joined.
    """
    kinds = {f.name: f.dataType.typeName() for f in rows.schema.fields}
    values = [F.struct(F.lit(c).alias("column_name"), (F.nanvl(c, F.lit(None)) if kinds[c] in ("double", "float") else F.col(c)).cast("string").alias("value")) for c in columns]
    stacked = rows.select(period.alias("period"), F.explode(F.array(*values)).alias("v")).where("period IS NOT NULL")
    counts = stage(stacked.groupBy("period", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n")), "value-counts")

    totals = stage(counts.groupBy("period", "column_name").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing")), "value-totals")
    shares = counts.join(checked_broadcast(totals, materialize=False), ["period", "column_name"]).withColumn("share", F.col("n") / F.col("total"))
    sides = F.explode(F.array(F.struct("period", "share"), F.struct((F.col("period") + 1).alias("period"), (-F.col("share")).alias("share"))))
    moved = shares.select("column_name", "value", sides.alias("s")).groupBy("s.period", "column_name", "value").agg(F.sum("s.share").alias("d"))
    shift = moved.groupBy("period", "column_name").agg((F.sum(F.abs("d")) / 2).alias("shift"))
    before = totals.select((F.col("period") + 1).alias("period"), "column_name", F.lit(True).alias("has_before"))
    found = totals.join(shift, ["period", "column_name"]).join(before, ["period", "column_name"], "left")
    return found.select("period", "column_name", (100.0 * F.col("missing") / F.col("total")).alias("missing_pct"), F.when(F.col("has_before"), F.col("shift")).alias("shift"))
