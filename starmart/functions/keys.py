"""Deterministic surrogate keys.

A key must depend only on the natural key's values -- never on row order, partitioning or the
run -- so that reruns, incremental loads and streams agree, and so that a fact can compute a
dimension key without joining to the dimension. Each natural-key part is written as
``<length>:<text>`` (or ``~`` for NULL), the parts are concatenated, and the key is the first
15 hex digits of the MD5 digest as a non-negative BIGINT. The length prefix keeps ``('a', NULL)``
and ``(NULL, 'a')`` apart, and ``''`` apart from NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(c: Column) -> Column:
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def key_text(*cols: Column | str) -> Column:
    """The encoded natural key that :func:`surrogate_key` hashes."""
    return F.concat(*[_part(F.col(c) if isinstance(c, str) else c) for c in cols])


def surrogate_key(*cols: Column | str) -> Column:
    """A stable 60-bit BIGINT key of the given natural-key columns (strings, integers or dates)."""
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")


# Largest record number that fits the arithmetic fact id.
_RECORD_SPAN = 10_000_000_000


def fact_record_id(year: Column, month: Column, record: Column) -> Column:
    """Collision-free id of an admission record within its file month.

    ``(year * 100 + month) * 10^10 + record`` when the three parts are whole numbers in range
    (year 1-9999, month 1-12, record 0 to 10^10 - 1); any other triple, NULL parts included,
    falls back to the negated hash key, which cannot meet the non-negative arithmetic ids.
    """
    whole = (
        (year == F.floor(year)) & year.between(1, 9999)
        & (month == F.floor(month)) & month.between(1, 12)
        & (record == F.floor(record)) & (record >= 0) & (record < F.lit(_RECORD_SPAN))
    )
    arithmetic = (
        (year.try_cast("bigint") * F.lit(100) + month.try_cast("bigint")) * F.lit(_RECORD_SPAN)
        + record.try_cast("bigint")
    )
    fallback = -surrogate_key(year, month, record) - F.lit(1)
    return F.when(F.coalesce(whole, F.lit(False)), arithmetic).otherwise(fallback)
