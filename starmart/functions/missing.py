"""Missing-value predicates.

A value is missing when it is NULL, or NaN in a float or double column. Text is never missing,
whatever it reads ('NaN', '' and whitespace are values), and dates or timestamps are missing
only when NULL, so the predicate is safe on every column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, even with spaces, dots or hyphens."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when ``name`` is NULL, or NaN for float and double columns."""
    c = qcol(name)
    if _is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    """Negation of :func:`is_missing`, written so Parquet can push ``IS NOT NULL`` down."""
    c = qcol(name)
    if _is_floating(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()
