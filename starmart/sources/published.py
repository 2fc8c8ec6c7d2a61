"""Published tables whose content changes in a single step.

Every write goes into new folders, ``data/<partition folders>/build=<name>``, next to those already published. A one-line
file below ``versions`` then names the folders that make up the table, and only this file puts them in force. So readers
see the old version or the new one, a write that fails leaves the old one readable, and partitions that a
write does not touch keep their files.

Each version also names what it was made from, so that a repeated job can tell whether a table is up to date. One job
at a time may write a table. Folders of earlier versions stay, for readers still using them and for comparisons.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "version long, inputs string, columns string, parts array<string>"


def versions(spark: SparkSession, path: str) -> DataFrame | None:
    """All versions of the table at ``path``: number, inputs, schema as JSON and folders. None if there is none."""
    try:
        return spark.read.schema(_VERSION).json(f"{path}/versions")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, path: str, number: int | None = None) -> Row | None:
    """The version in force, or the one with this number."""
    found = versions(spark, path)
    if found is None:
        return None
    if number is not None:
        found = found.where(F.col("version") == number)
    return found.orderBy(F.desc("version")).first()


def _written(spark: SparkSession, path: str, levels: int, build: str) -> list[str]:
    """Folders below ``data`` that hold files of a build: at most one for each partition."""
    try:
        files = spark.read.parquet(f"{path}/data" + "/*" * levels + f"/build={build}")
    except AnalysisException:
        return []
    folder = F.regexp_extract("_metadata.file_path", rf"/data/((?:[^/]+/){{{levels}}}build=[^/]+)/[^/]+$", 1)
    return sorted(unquote(r[0]) for r in files.select(folder).distinct().collect())


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "replace", inputs: str | None = None,
            cluster: bool = False, spread: bool = True) -> None:
    """Write ``df`` as the next version of the table at ``path``.

    ``mode`` says what becomes of the rows already there: ``replace`` drops them all, ``replace_parts`` those in
    partitions that ``df`` has rows for, and ``append`` none. Rows are spread by their partition so that each folder gets a
    few well-sized files; with ``cluster``, for small tables, it gets one. Without ``spread`` rows are written where they are, for tables
    whose partitions already lie together.
    """
    spark = df.sparkSession
    before = current_version(spark, path)
    build = uuid.uuid4().hex[:12]
    if partition_by and spread:
        df_out = df.repartition(*partition_by) if cluster else df.hint("rebalance", *partition_by)
    else:
        df_out = df
    df_out.withColumn("build", F.lit(build)).write.mode("append").partitionBy(*partition_by, "build").parquet(f"{path}/data")
    parts = _written(spark, path, len(partition_by), build)
    if before is not None and mode != "replace":
        new = {p.rpartition("build=")[0] for p in parts}
        parts += [p for p in before.parts if mode == "append" or p.rpartition("build=")[0] not in new]
    row = (before.version + 1 if before else 1, inputs, df.schema.json(), sorted(parts))
    spark.createDataFrame([row], _VERSION).coalesce(1).write.mode("append").json(f"{path}/versions")


def read_published(spark: SparkSession, path: str, version: Row | None = None, parts: Sequence[str] | None = None) -> DataFrame:
    """The table at ``path`` as of ``version`` (default: the one in force), or only some of its folders."""
    version = version or current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table is published at {path}")
    schema = StructType.fromJson(json.loads(version.columns))
    parts = version.parts if parts is None else parts
    if not parts:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*[f"{path}/data/{p}" for p in parts])
    return files.select(*schema.fieldNames())


def is_published(spark: SparkSession, path: str, inputs: str | None = None) -> bool:
    """Whether there is a table at ``path``, made from these inputs if any are named."""
    version = current_version(spark, path)
    return version is not None and (inputs is None or version.inputs == inputs)


def fingerprint(spark: SparkSession, sources: Mapping[str, DataFrame]) -> str | None:
    """Names the files behind some tables by their paths, sizes and times of change. None if a table is not read from
    files, so that nothing can be said about its content."""
    names = []
    for name in sorted(sources):
        files = sources[name].inputFiles()
        if not files:
            return None
        # Only the listing is read, not the files.
        listed = spark.read.format("binaryFile").load(files)
        known = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        n, total = listed.agg(F.count(F.lit(1)), F.sum(known)).first()
        names.append(f"{name}:{n}:{total}")
    return " ".join(names)
