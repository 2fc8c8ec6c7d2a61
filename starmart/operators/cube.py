"""Subtotals over every combination of some columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stage


def _every_subset(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every subset of ``columns``: ``grouped_by`` names the subset, the other columns are NULL."""
    subsets = [[c for i, c in enumerate(columns) if number >> i & 1] for number in range(2 ** len(columns))]
    views = [F.struct(F.lit(",".join(s)).alias("grouped_by"), *[(F.col(c) if c in s else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in columns]) for s in subsets]
    rest = [c for c in rows.columns if c not in columns]
    return rows.select(F.explode(F.array(*views)).alias("view"), *rest).select("view.*", *rest)


def cube_counts(rows: DataFrame, columns: Sequence[str], entity: Sequence[str], rows_as: str = "rows", entities_as: str = "entities") -> DataFrame:
    """Rows and distinct entities for each combination of values, within every subset of ``columns``.

    Returns ``grouped_by`` (the subset's columns, joined by commas; empty for the grand total), ``columns`` (NULL outside
    of the subset; NULL values count as values), and the two counts. Rows in which a column of ``entity`` is
    NULL count as rows only.

    Numbers of distinct entities do not add up if an entity has several combinations. Most have one: they are
    counted once and these counts summed like those of rows. Only the others are laid out for every subset.
    """
    named = rows.select(*columns, *[F.col(c).alias(f"entity{i}") for i, c in enumerate(entity)])
    key = [f"entity{i}" for i in range(len(entity))]
    held = stage(named.groupBy(*columns, *key).agg(F.count(F.lit(1)).alias("n")), "entity-combinations")
    whole = held.where(" AND ".join(f"{k} IS NOT NULL" for k in key))
    per_entity = whole.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*columns)).alias("only"))
    once = per_entity.where("n = 1").select("only.*").groupBy(*columns).agg(F.count(F.lit(1)).alias("e"))
    zero = F.lit(0).cast("bigint")
    base = held.groupBy(*columns).agg(F.sum("n").alias("r")).withColumn("e", zero).unionByName(once.withColumn("r", zero))
    base = stage(base.groupBy(*columns).agg(F.sum("r").alias("r"), F.sum("e").alias("e")), "combinations")

    several = whole.join(per_entity.where("n > 1").select(*key), key, "left_semi").select(*columns, *key)
    several = _every_subset(several, columns).distinct().groupBy("grouped_by", *columns).agg(F.count(F.lit(1)).alias("e"))
    parts = _every_subset(base, columns).unionByName(several.withColumn("r", zero))
    return parts.groupBy("grouped_by", *columns).agg(F.sum("r").alias(rows_as), F.sum("e").alias(entities_as))
