"""Data quality checks: completeness, primary keys and foreign keys.

Each check returns a small report DataFrame (one row per table or key) computed with
distributed aggregations; the gates then raise :class:`QualityCheckError` after reporting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.missing import qcol


class QualityCheckError(RuntimeError):
    """Raised when a quality gate fails; carries the failing report rows."""

    def __init__(self, message: str, failed: list[Row]):
        super().__init__(message)
        self.failed = failed


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_empty_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (every row) and ``passed`` (count > 0).
    An empty table reports 0, never a missing row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        for name, df in tables.items()
    ]
    return _union(parts)


def enforce(report: DataFrame, what: str) -> DataFrame:
    """Run a report, raise :class:`QualityCheckError` if any row has ``passed`` false, and
    return the report rebuilt from its collected rows (one row per checked table or key)."""
    rows = report.collect()
    failed = [r for r in rows if not r.passed]
    if failed:
        names = ", ".join(str(r[0]) for r in failed)
        raise QualityCheckError(f"{what} failed for: {names}", failed)
    return report.sparkSession.createDataFrame(rows, report.schema)


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Completeness gate: report, then raise when any table has no rows."""
    return enforce(not_empty_report(tables), "completeness check")


def primary_key_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per ``(table_name, df, key_column)``: ``rows``, ``null_keys``,
    ``repeated_keys = rows - null_keys - distinct non-NULL keys`` and ``passed``."""
    parts = []
    for name, df, key in tables:
        k = qcol(key)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(k.isNull()).alias("null_keys"),
            F.count_distinct(k).alias("_distinct"),
        )
        parts.append(agg.select(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            "rows",
            "null_keys",
            (F.col("rows") - F.col("null_keys") - F.col("_distinct")).alias("repeated_keys"),
        ).withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)))
    return _union(parts)


def foreign_key_report(fact: DataFrame, links: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per ``(fk_column, dimension, dimension_key)``: ``null_keys`` (fact rows with a
    NULL key), ``orphan_keys`` (fact rows whose non-NULL key is absent from the dimension) and
    ``passed`` (no orphans).

    The fact is read once: its key columns are stacked into ``(fk_column, key)`` pairs and
    pre-aggregated to one row per distinct key, which is then matched against the union of the
    dimensions' keys.
    """
    spark = fact.sparkSession
    pairs = []
    for fk, _, _ in links:
        pairs += [F.lit(fk), qcol(fk).cast("bigint")]
    stacked = fact.select(F.stack(F.lit(len(links)), *pairs).alias("fk_column", "key"))
    per_key = stacked.groupBy("fk_column", "key").agg(F.count(F.lit(1)).alias("n"))
    dim_keys = _union([
        dim.select(F.lit(fk).alias("fk_column"), qcol(key).cast("bigint").alias("key")).distinct()
        for fk, dim, key in links
    ]).withColumn("_found", F.lit(True))
    matched = per_key.join(dim_keys, ["fk_column", "key"], "left")
    report = matched.groupBy("fk_column").agg(
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("_found").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("orphan_keys"),
    )
    names = spark.createDataFrame([(fk,) for fk, _, _ in links], "fk_column string")
    out = names.join(report, "fk_column", "left").select(
        "fk_column",
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
    )
    return out.withColumn("passed", F.col("orphan_keys") == 0)
