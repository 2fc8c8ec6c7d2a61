"""Numeric conversions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int(c: Column | str, type_name: str = "int") -> Column:
    """Whole-number cast of a double: fractions truncate toward zero; NULL, NaN and
    out-of-range values give NULL instead of an error."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c).try_cast(type_name)


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double") * F.lit(scale), denominator.cast("double"))
