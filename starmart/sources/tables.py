"""The Parquet table sink of the warehouse.

A table is one folder of Parquet files. Spark's commit protocol writes the ``_SUCCESS`` marker
only after every task's output has been committed, so a folder without it is an unfinished
write and is never treated as published. Overwrites first remove the old folder, so a table
being rewritten is also not complete until its write commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
    cluster: bool = False,
) -> None:
    """Write ``df`` as Parquet, optionally partitioned into ``col=value`` folders.

    ``cluster`` shuffles rows so each partition folder is written by a single task (one file
    per folder); use it only for small tables such as dimensions, since a large partition would
    then be written by one task. Large partitioned tables are rebalanced on the partition
    columns instead: adaptive execution sizes the write tasks to the advisory partition size
    and splits a skewed partition (one month holding a large share of the rows) over several
    tasks, so every folder gets a few well-sized files rather than one small file from each
    input task. ``dynamic_partitions`` replaces only the partitions present in ``df``.
    """
    if partition_by and cluster:
        writer_df = df.repartition(*partition_by)
    elif partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    else:
        writer_df = df
    writer = writer_df.write.mode(mode)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a published table; with ``schema`` the columns come back in that order and type,
    partition columns included."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table folder holds the commit marker of a finished write."""
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/{SUCCESS_MARKER}").limit(1).collect()
        return True
    except AnalysisException:
        return False


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise an intermediate result as Parquet in a fresh folder below the session's
    checkpoint folder and return it read back.

    This cuts the lineage like ``DataFrame.checkpoint`` does, but computes the input once (a
    reliable RDD checkpoint of an unpersisted input computes it twice), stores it columnar, and
    lets later counts come from file footers. The folder is shared storage, so the staged table
    survives the loss of an executor.
    """
    from starmart.session import run_folder

    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
