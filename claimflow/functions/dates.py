"""Calendar days of moments in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_date(moment: Column | str) -> Column:
    """The day in UTC on which a timestamp lies."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(DAY_MICROS)).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """The first day of that day's month."""
    return F.trunc(utc_date(moment), "month").cast("date")
