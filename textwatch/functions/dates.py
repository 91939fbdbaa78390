"""Calendar days and weeks in UTC, whatever time zone the session shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(instant: str) -> Column:
    """The UTC day of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_week(instant: str) -> Column:
    """The Monday that starts the UTC week of a timestamp column."""
    return F.trunc(utc_day(instant), "week").cast("date")
