"""Row and column cleaning operators.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from filters,
projections and aggregations, so Catalyst can merge and push them down.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import is_present, qcol


def _names(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def drop_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Drop columns by name; names the table does not have are ignored."""
    present = [c for c in _names(cols) if c in df.columns]
    return df.drop(*present)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``, keeping every other column's name and position.

    Raises ``ValueError`` naming any old column the table lacks, instead of passing silently.
    """
    unknown = [old for old in mapping if old not in df.columns]
    if unknown:
        raise ValueError(f"cannot rename missing column(s): {', '.join(unknown)}")
    return df.withColumnsRenamed(mapping)


def any_present(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when at least one of ``cols`` holds a value (see :mod:`starmart.functions.missing`)."""
    return reduce(or_, [is_present(df, c) for c in cols])


def present_count(df: DataFrame, cols: Sequence[str]) -> Column:
    """Number of ``cols`` that hold a value, per row."""
    return reduce(add, [F.when(is_present(df, c), F.lit(1)).otherwise(F.lit(0)) for c in cols])


def drop_empty_rows(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Remove rows in which every column (other than ``ignore``) is NULL, or NaN on doubles."""
    skip = set(ignore)
    cols = [c for c in df.columns if c not in skip]
    return df.where(any_present(df, cols))


def require_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Keep rows where every named column holds a value (neither NULL nor NaN)."""
    names = _names(cols)
    cond = reduce(lambda a, b: a & b, [is_present(df, c) for c in names])
    return df.where(cond)


def drop_missing_rows(
    df: DataFrame,
    how: str = "all",
    thresh: int | None = None,
    subset: str | Iterable[str] | None = None,
) -> DataFrame:
    """General missing-row removal.

    ``how='all'`` drops rows missing every considered column, ``how='any'`` rows missing at
    least one; ``thresh`` keeps rows with at least that many present values and overrides
    ``how``; ``subset`` limits the considered columns (default: all).
    """
    cols = df.columns if subset is None else _names(subset)
    if thresh is not None:
        return df.where(present_count(df, cols) >= F.lit(int(thresh)))
    if how == "any":
        return require_columns(df, cols)
    if how == "all":
        return df.where(any_present(df, cols))
    raise ValueError(f"how must be 'any' or 'all', not {how!r}")


def _order_struct(order: Sequence[str], nulls_last: bool) -> list[Column]:
    fields = []
    for i, name in enumerate(order):
        if nulls_last:
            fields.append(qcol(name).isNull().alias(f"n{i}"))
        fields.append(qcol(name).alias(f"v{i}"))
    return fields


def pick_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    *,
    largest: bool = False,
    nulls_last: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the row whose ``order`` columns sort first (or last with
    ``largest``), ties broken by the remaining columns in table order.

    NULL key parts equal each other. With ``nulls_last`` a NULL sorts after every value when
    picking the smallest; with ``largest=True`` and ``nulls_last=False`` NULL counts as the
    lowest value. The survivor is chosen by a ``min``/``max`` over a struct, an aggregate that
    Spark pre-aggregates on the map side, so a key holding a large share of the rows costs one
    row per map task in the shuffle instead of a sort of the whole group. ``count_as`` adds the
    number of input rows of each key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(rest if order is None else order)
    payload = [c for c in rest if c not in order]
    fields = _order_struct(order, nulls_last)
    fields += [qcol(c).alias(f"p{i}") for i, c in enumerate(payload)]
    agg = (F.max if largest else F.min)(F.struct(*fields)).alias("_pick")
    aggs = [agg] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    picked = df.groupBy(*[qcol(k) for k in keys]).agg(*aggs)
    out = []
    for c in df.columns:
        if c in keys:
            out.append(qcol(c))
        elif c in order:
            out.append(F.col(f"_pick.v{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_pick.p{payload.index(c)}").alias(c))
    if count_as:
        out.append(F.col(count_as))
    return picked.select(*out)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key; the survivor is the first by ``order`` (default: the non-key
    columns in table order), ascending with NULLs last. Exact repeats collapse, and the result
    does not depend on input order or partitioning."""
    return pick_one_per_key(df, keys, order)
