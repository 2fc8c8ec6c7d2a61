"""Counting and numbering exact copies of rows without gathering a group into one task.

Tables that hold repeated rows need either a count of each row's copies (to flag repeats) or a
distinct number per copy (to give every copy its own key). A window partitioned by the whole
row would send every copy of a row to one task; if one row is repeated a third of the table
over, that task holds a third of the data. Instead, copies are counted with an aggregation that
Spark pre-aggregates on the map side, and regenerated from the count in chunks that a shuffle
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.missing import qcol
from starmart.sources.tables import stage

# Most copies of one row that a single task regenerates.
DEFAULT_CHUNK_ROWS = 1 << 20


def collapse_copies(df: DataFrame, count_as: str = "copies") -> DataFrame:
    """One row per distinct row (NULLs and NaNs equal), with the number of its copies."""
    return df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count_as))


def expand_copies(
    df: DataFrame,
    count_col: str = "copies",
    index_as: str = "copy_index",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inverse of :func:`collapse_copies`: emit ``count_col`` rows per input row, numbered
    ``0 .. count - 1`` in ``index_as``.

    Counts are cut into chunks of ``chunk_rows``; chunks are hash-partitioned on the row and the
    chunk number, so no task generates more than about one chunk of a hot row.
    """
    chunk = F.lit(int(chunk_rows))
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))))
    spread_keys = [F.col("_chunk")] + [qcol(c) for c in df.columns if c != count_col]
    chunks = chunks.repartition(num_partitions, *spread_keys) if num_partitions else chunks.repartition(*spread_keys)
    first = F.col("_chunk") * chunk
    last = F.least(first + chunk, n.cast("bigint")) - F.lit(1)
    rows = chunks.withColumn(index_as, F.explode(F.sequence(first, last)))
    return rows.drop("_chunk")


def number_copies(df: DataFrame, index_as: str = "copy_index", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The same rows, each copy of a repeated row numbered 0, 1, ... so copies can be told apart
    deterministically (the numbering depends only on the rows, not their order)."""
    counted = collapse_copies(df, "_copies")
    return expand_copies(counted, "_copies", index_as, chunk_rows).drop("_copies")


def number_rows(df: DataFrame, number_as: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The same rows, numbered from 1 in the order of their values.

    Numbers are distinct by construction and depend only on the rows, not on their order or
    partitioning. Distinct rows are sorted by range; each range is numbered on its own and shifted by
    the rows of the ranges before it, so no task holds more than one range.
    """
    cols = [qcol(c) for c in df.columns]
    ranges = collapse_copies(df, "_copies").repartitionByRange(*cols).withColumn("_range", F.spark_partition_id())
    ranges = stage(ranges, "row-ranges")
    # One row per range: their number is that of the shuffle partitions.
    sizes = ranges.groupBy("_range").agg(F.sum("_copies").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.join(F.broadcast(starts), "_range").withColumn(
        "_start", F.col("_start") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))).drop("_range")
    numbered = expand_copies(placed, "_copies", "_copy", chunk_rows)
    return numbered.withColumn(number_as, F.col("_start") + F.col("_copy") + 1).drop("_start", "_copies", "_copy")
