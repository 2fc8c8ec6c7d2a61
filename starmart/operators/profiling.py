"""Profiling operators: counts, missing-value profiles, distinct values, previews and reshaping.

Each report is a lazy DataFrame computed in one pass over the input; the only action is in
:func:`sparse_columns`, which must know the column names to drop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import is_missing, is_present, qcol
from starmart.functions.numbers import ratio


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_counts(df: DataFrame) -> DataFrame:
    """One row; for each column a BIGINT column of the same name counting its missing values."""
    return df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``missing_count`` and unrounded ``missing_pct``.

    Works on every column type; an empty table gives counts of 0 and a NULL percentage.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = []
    for i, c in enumerate(df.columns):
        pairs += [F.lit(c), F.col(f"_m{i}")]
    long = wide.select("_rows", F.stack(F.lit(len(df.columns)), *pairs).alias("column_name", "missing_count"))
    return long.select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        ratio(F.col("missing_count"), F.col("_rows"), 100.0).alias("missing_pct"),
    )


def sparse_columns(df: DataFrame, threshold: float = 90.0) -> DataFrame:
    """One row per column: ``column_name``, ``missing_pct`` and ``dropped`` -- true when more
    than ``threshold`` percent of its values are missing (exactly at the threshold stays)."""
    prof = missing_profile(df)
    return prof.select(
        "column_name",
        "missing_pct",
        F.coalesce(F.col("missing_pct") > F.lit(float(threshold)), F.lit(False)).alias("dropped"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 90.0) -> tuple[DataFrame, DataFrame]:
    """Find and drop mostly-missing columns. Returns ``(report, cleaned)``; computing the report
    is one aggregation pass; one row per column comes back to the driver."""
    report = sparse_columns(df, threshold)
    rows = report.collect()
    names = [r.column_name for r in rows if r.dropped]
    return df.sparkSession.createDataFrame(rows, report.schema), df.drop(*names)


def distinct_values(df: DataFrame, cols: Sequence[str], count_as: str = "rows") -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a value, NaN equals NaN) with their row counts."""
    return df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_as))


def preview(df: DataFrame, n: int, order: Sequence, cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order; a top-k per partition, then a merge."""
    out = df.orderBy(*order).limit(int(n))
    return out.select(*[qcol(c) for c in cols]) if cols else out


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name_as: str = "measure",
    value_as: str = "value",
    value_type: str = "bigint",
) -> DataFrame:
    """Wide to long: one row per input row and measure; NULL values are kept."""
    typed = df.select(*[qcol(c) for c in ids], *[qcol(m).cast(value_type).alias(m) for m in measures])
    return typed.unpivot(list(ids), list(measures), name_as, value_as)


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: ``table_name, column_name, row_count, missing, distinct_values``. Missing values
    (NULL, or NaN on doubles) are no distinct value."""
    kept = df.select(*[F.when(is_present(df, c), qcol(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    total = F.count(F.lit(1))
    facts = [F.struct(F.lit(c).alias("column_name"), total.alias("row_count"), (total - F.count(f"c{i}")).alias("missing"), F.count_distinct(f"c{i}").alias("distinct_values"))
             for i, c in enumerate(df.columns)]
    return kept.agg(F.array(*facts).alias("facts")).select(F.lit(table_name).alias("table_name"), F.explode("facts").alias("f")).select("table_name", "f.*")
