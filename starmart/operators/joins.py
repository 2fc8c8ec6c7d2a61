"""Joins of a large table to a small one, broadcasting only after the small side is measured.

A broadcast join ships the small side to every executor and never shuffles the large side, so
it is immune to skewed keys. It is only safe when the small side is known to be small; these
helpers count it first and fall back to a shuffled join above the limit, where adaptive query
execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stage

# Largest number of rows, and of estimated bytes, broadcast by default.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Bytes assumed per value of a variable-width column when estimating a row's size.
_VARIABLE_WIDTH_GUESS = 32


_FIXED_WIDTHS = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory width of one row: fixed-width types at their size, others at a guess."""
    total = sum(_FIXED_WIDTHS.get(f.dataType.typeName(), _VARIABLE_WIDTH_GUESS) for f in df.schema.fields)
    return max(total, 1)


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = True, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(small)`` when it holds at most ``max_rows`` rows and about ``max_bytes``
    bytes, else ``small`` unchanged (a shuffled join, with adaptive skew handling).

    With ``materialize`` (for a side computed by an aggregation) the side is staged as Parquet
    first, so counting it and joining it compute it only once; a side read from storage needs
    no staging, as Parquet counts come from file footers.
    """
    if materialize:
        small = stage(small, "join-side")
    n = small.count()
    fits = n <= max_rows and n * estimated_row_bytes(small) <= max_bytes
    return F.broadcast(small) if fits else small


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    materialize: bool = True,
) -> DataFrame:
    """``large.join(small, on, how)`` with a size-checked broadcast of ``small``."""
    return large.join(checked_broadcast(small, max_rows, materialize), on, how)
