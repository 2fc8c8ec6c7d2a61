"""Differences between two versions of a table, row by row and column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = ("added", "removed", "changed", "unchanged")


def compare_tables(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """``<key>, change, changed_columns, old, new`` for every key in either table.

    ``change`` is one of ``CHANGES``. ``old`` and ``new`` hold the other columns as they were and are; they are NULL
    where a side has no such row, and where nothing changed. NULL equals NULL and NaN equals NaN. Both tables
    must have the same columns, and in each of them a key stands on one row and is never NULL.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns of one table only: {sorted(set(old.columns) ^ set(new.columns))}")
    values = sorted(c for c in old.columns if c not in key)
    sides = [t.select(*key, F.struct(*values).alias(name)) for t, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], list(key), "full")
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_compact(F.array(*[F.when(in_both & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged"))
    found = both.withColumn("changed_columns", differing).withColumn("change", change)
    return found.select(*key, "change", "changed_columns", *[F.when(F.col("change") != "unchanged", F.col(side)).alias(side) for side in ("old", "new")])


def count_changes(compared: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows of each kind of change per group, and the names of the columns that changed in any of its rows, sorted.

    ``compared`` comes from :func:`compare_tables`; ``groups`` are key columns."""
    names = sorted(compared.schema["old"].dataType.fieldNames())
    changed = F.array_compact(F.array(*[F.when(F.bool_or(F.array_contains("changed_columns", c)), F.lit(c)) for c in names]))
    return compared.groupBy(*groups).agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGES], changed.alias("changed_columns"))
