"""Readers for the raw sources: Parquet and CSV with declared schemas.

A declared schema avoids the extra pass that type inference costs and makes a wrong type fail
loudly (``FAILFAST`` for CSV; Parquet refuses a column that cannot be converted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.schemas import DEMOGRAPHICS_CSV_HEADERS, SOURCES


# How text is written in the delivered CSV files; nothing is lost between writing and reading.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Stands for quoted empty text while a file is read, since the reader takes an empty value for NULL.
_EMPTY_TEXT = "\x00"


def source_path(data_dir: str, name: str) -> str:
    """Location of a source table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one of the five raw sources (or any other table) from ``data_dir``.

    Known sources are read with their declared schema unless ``declared`` is false.
    """
    reader = spark.read
    if declared and name in SOURCES:
        reader = reader.schema(SOURCES[name])
    return reader.parquet(source_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Read a CSV file with a header row. With a schema, header names are checked against it and
    malformed values in columns that are used fail the read; without one, types are inferred (an extra pass).

    Quoted values may hold separators, doubled quotes and line breaks, and outer spaces count. An empty value is NULL, a
    quoted empty one is empty text. Since a line break need not end a row, each file is read by one task."""
    reader = spark.read.options(header=True, sep=sep, **CSV_FORMAT)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    rows = reader.schema(schema).options(enforceSchema=False, mode="FAILFAST", emptyValue=_EMPTY_TEXT).csv(path)
    texts = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") != _EMPTY_TEXT, F.col(f"`{c}`")).when(F.col(f"`{c}`").isNotNull(), "") for c in texts})


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated demographics file (headers with spaces and a hyphen) and
    give its columns the warehouse's snake-case names."""
    from starmart.sources.schemas import CITY_DEMOGRAPHICS

    headers = list(DEMOGRAPHICS_CSV_HEADERS)
    raw_schema = StructType([
        field.__class__(header, field.dataType, True)
        for header, field in zip(headers, CITY_DEMOGRAPHICS.fields)
    ])
    df = read_csv(spark, path, raw_schema, sep=";")
    return df.withColumnsRenamed(DEMOGRAPHICS_CSV_HEADERS)
