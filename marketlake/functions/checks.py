"""Quality-check result rows.

A check yields one row ``(check_name, table_name, level, status, actual,
threshold, details)``. It passes when ``actual <= threshold``; a NULL metric
fails. The status is decided on the exact metric before it becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ("check_name", "table_name", "level", "status", "actual", "threshold", "details")


def status_of(actual: Column, threshold: float) -> Column:
    return F.when(actual <= F.lit(threshold), F.lit("pass")).otherwise(F.lit("fail"))


def check_columns(actual: Column, check_name: str, table_name: str, level: str,
                  threshold: float, details: str | None) -> list[Column]:
    return [
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        F.lit(level).alias("level"),
        status_of(actual, threshold).alias("status"),
        actual.cast("double").alias("actual"),
        F.lit(float(threshold)).alias("threshold"),
        F.lit(details).cast("string").alias("details"),
    ]


def check_row(metric: DataFrame, actual: Column, check_name: str, table_name: str, level: str,
              threshold: float, details: str | None) -> DataFrame:
    """One result row from a one-row ``metric`` DataFrame."""
    return metric.select(*check_columns(actual, check_name, table_name, level, threshold, details))


def percent(num: Column, den: Column) -> Column:
    """100 x num / den as a double; NULL when den is 0."""
    return F.when(den > 0, F.lit(100.0) * num.cast("double") / den.cast("double"))
