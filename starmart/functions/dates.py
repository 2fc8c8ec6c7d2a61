"""Date expressions for the arrivals register, traffic report and temperature series.

SAS statistical files store dates as days since 1960-01-01, possibly with a fraction; day 0 is
treated as "not recorded". All functions here are time-zone independent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS date values.
SAS_EPOCH = _dt.date(1960, 1, 1)

# Text layouts of the traffic report's month column: US month/day/year with optional leading
# zeros, and ISO dates.
MONTH_TEXT_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_to_date(c: Column | str, positive_only: bool = False) -> Column:
    """Decode a SAS day number: 1960-01-01 plus ``floor(c)`` days.

    NULL, NaN and exactly 0 give NULL (with ``positive_only`` every value <= 0 does);
    fractions round down, so -0.5 is 1959-12-31 and 1.9 is 1960-01-02.
    """
    c = _col(c)
    valid = ~F.isnan(c) & ((c > 0) if positive_only else (c != 0))
    return F.when(valid, F.date_add(F.lit(SAS_EPOCH), F.floor(c).try_cast("int")))


def iso_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def calendar_parts(d: Column | str, prefix: str = "") -> dict[str, Column]:
    """Day of month, ISO week (1-53), month, calendar year (not the ISO week-year) and
    weekday (1 = Sunday), keyed by ``prefix + part``."""
    d = _col(d)
    return {
        f"{prefix}day": F.dayofmonth(d),
        f"{prefix}week": F.weekofyear(d),
        f"{prefix}month": F.month(d),
        f"{prefix}year": F.year(d),
        f"{prefix}weekday": F.dayofweek(d),
    }


def epoch_seconds(d: Column | str, as_float32: bool = False) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the date's midnight UTC, as an exact BIGINT.

    ``as_float32`` returns a 32-bit float instead, for consumers that store it that way; it
    keeps only 24 bits of precision, so dates centuries back move by minutes (1743-11-01 by
    256 seconds).
    """
    seconds = F.unix_date(_col(d)).cast("bigint") * F.lit(86400)
    return seconds.cast("float") if as_float32 else seconds


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def parse_month_text(c: Column | str) -> Column:
    """Read text such as ``10/01/2016``, ``1/1/2016`` or ``2016-10-01`` as a date; other text
    and NULL give NULL without an error."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in MONTH_TEXT_FORMATS]).cast("date")


def parse_mmddyyyy(c: Column | str) -> Column:
    """Read ``MMddyyyy`` text (the register's admitted-until date); ``D/S`` and junk give NULL."""
    return F.try_to_timestamp(_col(c), F.lit("MMddyyyy")).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date, so ISO weeks that span new year stay whole."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
