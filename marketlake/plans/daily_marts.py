"""The five daily marts together: building them, and replacing chosen days of the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import in_range
from marketlake.operators import marts
from marketlake.plans.context import Context
from marketlake.session import side_by_side

Days = tuple[dt.date, dt.date]  # first and last

#: Key columns after the day, by mart.
GROUPS = {"kpi_daily": None, "funnel_daily": None, "payment_approval_daily": None,
          "payment_mix_daily": "payment_type", "delay_top_seller_daily": "seller_id"}
#: Days reported by the marts that have a row for every day, orders or not.
KPI_DAYS = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
FUNNEL_DAYS = (dt.date(2023, 1, 1), dt.date(2025, 3, 31))
REPORTED = {"kpi_daily": KPI_DAYS, "funnel_daily": FUNNEL_DAYS, "payment_approval_daily": KPI_DAYS}


def spanning(days: Collection[dt.date]) -> dict[str, Days]:
    """Reported days of the marts if they are to cover exactly these."""
    return dict.fromkeys(REPORTED, (min(days), max(days)))


def build(ctx: Context, fact: DataFrame, orders: DataFrame, payments: DataFrame,
          reported: Mapping[str, Days] = REPORTED) -> dict[str, DataFrame]:
    """All days of every daily mart, by name."""
    return {
        "kpi_daily": marts.kpi_daily(ctx.spark, fact, orders, *reported["kpi_daily"]),
        "funnel_daily": marts.funnel_daily(ctx.spark, orders, *reported["funnel_daily"]),
        "payment_approval_daily": marts.payment_approval_daily(ctx.spark, orders, *reported["payment_approval_daily"]),
        "payment_mix_daily": marts.payment_mix_daily(payments, orders),
        "delay_top_seller_daily": marts.delay_top_seller_daily(fact),
    }


def replace_range(ctx: Context, name: str, mart: DataFrame, days: Days) -> DataFrame:
    """Replace a range of days in one stored mart; days outside stay. Returns the stored rows of the range."""
    inside, rows = in_range(F.col("ds_utc"), *days), mart
    if ctx.store.exists(f"gold/{name}"):
        rows = ctx.store.read(f"gold/{name}").where(~inside).select(mart.columns).unionByName(mart)
    return ctx.store.replace(f"gold/{name}", rows).where(inside)


def replace_days(ctx: Context, built: dict[str, DataFrame], days: Collection[dt.date],
                 reported: Mapping[str, Days] = REPORTED) -> dict[str, DataFrame]:
    """Replace these days in the stored marts and return their stored rows.

    Groups that no longer exist go; other days stay as they were, also those that a mart
    doesn't report. The filter on the day reaches the inputs of the marts, so only these
    days are computed.
    """
    def replace(name: str, mart: DataFrame) -> DataFrame:
        first, last = reported.get(name, (dt.date.min, dt.date.max))
        chosen = F.col("ds_utc").isin(*(day for day in days if first <= day <= last))
        table, rows = f"gold/{name}", mart.where(chosen)
        if ctx.store.exists(table):
            rows = ctx.store.read(table).where(~chosen).select(rows.columns).unionByName(rows)
        return ctx.store.replace(table, rows).where(chosen)

    return side_by_side({name: partial(replace, name, mart) for name, mart in built.items()})
