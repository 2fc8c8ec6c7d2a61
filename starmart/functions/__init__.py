"""Column expressions: every function returns a ``pyspark.sql.Column`` built from built-in functions."""

from starmart.functions.dates import (
    SAS_EPOCH,
    calendar_parts,
    epoch_seconds,
    iso_text,
    month_start,
    parse_mmddyyyy,
    parse_month_text,
    sas_to_date,
    utc_date,
    week_start,
)
from starmart.functions.keys import fact_record_id, surrogate_key
from starmart.functions.missing import is_missing, is_present, qcol
from starmart.functions.numbers import ratio, to_int

__all__ = [
    "SAS_EPOCH",
    "calendar_parts",
    "epoch_seconds",
    "fact_record_id",
    "is_missing",
    "is_present",
    "iso_text",
    "month_start",
    "parse_mmddyyyy",
    "parse_month_text",
    "qcol",
    "ratio",
    "sas_to_date",
    "surrogate_key",
    "to_int",
    "utc_date",
    "week_start",
]
