"""Date helpers: UTC day of a timestamp and a calendar spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "ds_utc") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Its size is the number of days, known before anything runs, so joining it
    to a per-day aggregate never grows with the data.
    """
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(first).alias(name))
    return spark.range(0, days, numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def in_range(day: Column, start: str | dt.date | None, end: str | dt.date | None) -> Column:
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (day <= F.lit(as_date(end)))
    return cond
