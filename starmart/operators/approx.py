"""Approximate aggregates backed by mergeable sketches.

``hll_sketch_agg`` (HyperLogLog) and ``percentile_approx`` (Greenwald-Khanna) keep a
fixed-size sketch per group, pre-aggregate on the map side and merge after the shuffle, so
memory does not grow with the rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import qcol
from starmart.sources.tables import stage

# The distinct-count sketch keeps 2^14 registers: a relative standard error of about 0.7%.
SKETCH_LOG_REGISTERS = 14
# Quantile sketch accuracy: rank error is at most rows / accuracy.
DEFAULT_ACCURACY = 10_000



def approx_distinct_by(df: DataFrame, groups: Sequence[str], col: str, alias: str,
                       log_registers: int = SKETCH_LOG_REGISTERS) -> DataFrame:
    """Estimated number of distinct ``col`` values per group, in one pre-aggregated pass.

    The HyperLogLog sketch lists the values of a small group one by one, so small counts are as
    good as exact; its error grows to that of its registers from there.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(qcol(col)), log_registers)
    return df.groupBy(*[qcol(g) for g in groups]).agg(F.hll_sketch_estimate(sketch).alias(alias))


def approx_quantiles_by(
    df: DataFrame,
    groups: Sequence[str],
    value: Column,
    quantiles: dict[str, float],
    rows_as: str = "rows",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: the exact row count and approximate quantiles of ``value``; each returned
    quantile is an actual value of the group."""
    probs = list(quantiles.values())
    agg = df.groupBy(*[qcol(g) for g in groups]).agg(
        F.count(F.lit(1)).alias(rows_as),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    cols = [qcol(g) for g in groups] + [F.col(rows_as)]
    cols += [F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    return agg.select(*cols)


def heavy_hitters(df: DataFrame, col: str, min_share: float, count_as: str = "count") -> DataFrame:
    """Values of ``col`` (NULLs excluded) that carry at least ``min_share`` of the non-NULL rows.

    Counts are exact: a grouped count is pre-aggregated per map task, so its shuffle holds one
    row per distinct value per task. The counts are staged (one row per value), so the total --
    a single number brought to the driver -- and the filter read them instead of the source.
    """
    counts = stage(df.where(qcol(col).isNotNull()).groupBy(qcol(col)).agg(F.count(F.lit(1)).alias(count_as)),
                   "value-counts")
    total = counts.agg(F.sum(count_as)).first()[0] or 0
    return counts.where(F.col(count_as) >= F.lit(float(min_share) * total))
