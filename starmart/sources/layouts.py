"""One table from files whose columns differ in order, spelling and number."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import run_concurrently
from starmart.sources.published import publish, read_published


def _columns_by_name(found: StructType, path: str) -> dict[str, str]:
    names = {n.lower(): n for n in found.fieldNames()}
    if len(names) < len(found):
        raise ValueError(f"columns of {path} differ in case only: {found.fieldNames()}")
    return names


def read_varying_files(spark: SparkSession, paths: Sequence[str], schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of all Parquet files in the columns and types of ``schema``, and a report on the files.

    Columns are matched by name, whatever their order and case. Those that a file lacks are NULL in its rows, and those
    that ``schema`` lacks are left out. The report holds ``file, missing_columns, extra_columns``. A value that does not
    fit its declared type fails the read, and so do names in one file that differ in case only.

    Files of the same layout are read together, so the plan grows with the number of layouts and not with that of files.
    """
    layouts: dict[str, list[str]] = {}
    for path, found in zip(paths, run_concurrently([lambda p=p: spark.read.parquet(p).schema for p in paths]), strict=True):
        layouts.setdefault(found.json(), []).append(path)
    wanted = {f.name.lower(): f for f in schema.fields}
    tables, report = [spark.createDataFrame([], schema)], []
    for layout, files in layouts.items():
        found = StructType.fromJson(json.loads(layout))
        names = _columns_by_name(found, files[0])
        columns = [(F.col(f"`{names[n]}`") if n in names else F.lit(None)).cast(f.dataType).alias(f.name) for n, f in wanted.items()]
        tables.append(spark.read.schema(found).parquet(*files).select(*columns))
        missing, extra = [f.name for n, f in wanted.items() if n not in names], [name for n, name in names.items() if n not in wanted]
        report += [(f, missing, extra) for f in files]
    return reduce(DataFrame.unionAll, tables), spark.createDataFrame(report, "file string, missing_columns array<string>, extra_columns array<string>")


def load_varying_files(spark: SparkSession, paths: Sequence[str], schema: StructType, path: str) -> DataFrame:
    """Publish the combined table of all files at ``path`` and the report on them at ``<path>-files``; returns the table."""
    table, report = read_varying_files(spark, paths, schema)
    publish(report, f"{path}-files")
    publish(table, path)
    return read_published(spark, path)
