"""Spreading amounts over the members of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.sources.tables import stage


def allocate(amounts: DataFrame, weights: DataFrame, on: Sequence[str], amount: str, weight: str, share_as: str) -> DataFrame:
    """Spread each amount over the matching rows of ``weights`` in proportion to their weight.

    ``amounts`` has one row per key; ``weights`` has positive weights and any number of rows per key. Every amount gives one
    row per weight with its part in ``share_as``, and one row with the whole amount if it has no weight. So the
    parts of an amount always sum to it.
    """
    weights = stage(weights, "weights")
    totals = weights.groupBy(*on).agg(F.sum(weight).alias("_total"))
    found = join_small(join_small(amounts, totals, list(on)), weights, list(on), materialize=False)
    part = F.col(amount) * F.col(weight) / F.col("_total")
    return found.withColumn(share_as, F.coalesce(part, F.col(amount).cast("double"))).drop("_total")
