"""UTC calendar fields of timestamps, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_format(ts: Column, fmt: str) -> Column:
    """An instant formatted in UTC (for instance 'yyyyMMddHHmmss' for run ids)."""
    return F.date_format(utc_wall_clock(ts), fmt)
