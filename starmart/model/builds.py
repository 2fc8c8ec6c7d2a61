"""Comparison of a rebuilt record table with the published one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.model.records import RECORD_KEY
from starmart.operators.compare import compare_tables, count_changes
from starmart.sources.tables import read_table, write_table


def compare_builds(published: DataFrame, rebuilt: DataFrame, path: str) -> DataFrame:
    """What would change if ``rebuilt`` replaced ``published``, per file month.

    Both hold one row per admission record. Every record is written to ``path`` by its kind of change, with its old and
    new values where it has changed, so that a reader of the changes skips the rest. Returns the numbers
    of records added, removed, changed and unchanged, and the columns that changed.
    """
    compared = compare_tables(published, rebuilt, RECORD_KEY)
    write_table(compared, path, ["change"], mode="errorifexists")
    return count_changes(read_table(compared.sparkSession, path, compared.schema), ["i94yr", "i94mon"])
