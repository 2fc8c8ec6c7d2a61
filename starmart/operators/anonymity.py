"""Counts that stand for a minimum number of records each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stage


def counts_of_at_least(records: DataFrame, attributes: Sequence[str], k: int, count_as: str = "records") -> DataFrame:
    """Count records by as many of ``attributes`` as leave at least ``k`` of them in each group.

    Records are grouped by all attributes first. Those in groups smaller than ``k`` are grouped again, among themselves,
    without the last attribute, and so on down to none; fewer than ``k`` records can be left then, and they are
    withheld. Returns ``detail``, the number of attributes used, the attributes, NULL where unused, and the count.
    NULL is a value like any other.

    Only the first grouping reads records; each further one adds up the counts of the small groups before it.
    """
    rest = records.groupBy(*attributes).agg(F.count(F.lit(1)).alias(count_as))
    levels = []
    for used in range(len(attributes), -1, -1):
        if used < len(attributes):
            rest = rest.groupBy(*attributes[:used]).agg(F.sum(count_as).alias(count_as))
        rest = stage(rest, "group-counts")
        shown = [F.col(c) if i < used else F.lit(None).cast(records.schema[c].dataType).alias(c) for i, c in enumerate(attributes)]
        levels.append(rest.where(F.col(count_as) >= k).select(F.lit(used).alias("detail"), *shown, count_as))
        rest = rest.where(F.col(count_as) < k)
    return reduce(DataFrame.unionByName, levels)
