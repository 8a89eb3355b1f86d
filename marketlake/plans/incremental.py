"""Incremental maintenance: one purchase date of the fact, a range of mart days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.casts import MONEY_TYPE
from marketlake.functions.dates import as_date, utc_day
from marketlake.operators import changes, fact, marts
from marketlake.plans import daily_marts, jobs
from marketlake.plans.context import PURCHASED, QUARANTINE, Context
from marketlake.session import stored

FACT_DS = dt.date(2024, 11, 29)
BACKFILL_START, BACKFILL_END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)


def refresh_fact_date(ctx: Context, ds) -> DataFrame:
    """Rebuild the stored fact for purchase date ``ds``; returns the stored rows of ``ds``.

    Affected orders are those purchased on ``ds`` now and those stored under
    ``ds`` before. Their rows are recomputed and every partition that held or
    now holds one of them is rewritten: its other rows stay, its rows of
    affected orders are replaced. So an order whose purchase date changed
    leaves its old date and lands on its new one; orders without a purchase
    time have a partition of their own. Only touched dates are rewritten; the
    list of touched dates is one row per date. Of the raw rows, only those of
    orders that some version places on ``ds`` are conformed.
    """
    day = as_date(ds)
    if not ctx.store.exists(jobs.FACT):
        jobs.write_fact(ctx, jobs.fact_frame(ctx))
    was_on_day = ctx.store.read(jobs.FACT).where(F.col("ds_utc") == F.lit(day)).select("order_id")
    candidates = ctx.of_orders(stored(ctx.orders_on([day], [PURCHASED]).union(was_on_day).distinct()))
    orders = stored(candidates.conformed("orders"))
    now_on_day = orders.where(utc_day(F.col("order_purchase_ts")) == F.lit(day)).select("order_id")
    affected = stored(now_on_day.unionByName(was_on_day).distinct())
    replace_orders(ctx, affected, orders, *(candidates.conformed(name) for name in ("order_items", "reviews", "payments")))
    return ctx.store.read(jobs.FACT).where(F.col("ds_utc") == F.lit(day)).drop("ds_utc")


def replace_orders(ctx: Context, affected: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> None:
    """Recompute the stored fact rows of these order ids; only dates that hold or held one of them are rewritten."""
    sold = ctx.store.read(jobs.FACT)
    parts = fact.fact_parts(*(t.join(affected, "order_id", "left_semi") for t in (items, orders, reviews, payments))).stored()
    new_rows = parts.fact.withColumn("ds_utc", utc_day(F.col("order_purchase_ts")))
    old_dates = sold.join(affected, "order_id", "left_semi").select("ds_utc")
    touched = {r["ds_utc"] for r in old_dates.unionByName(new_rows.select("ds_utc")).distinct().collect()}  # one row per date
    in_touched = F.col("ds_utc").isin(*(touched - {None}))
    if None in touched:
        in_touched |= F.col("ds_utc").isNull()
    kept = sold.where(in_touched).join(affected, "order_id", "left_anti")
    _replace_quarantined(ctx, affected, jobs.fact_quarantine(parts.quarantined))
    ctx.store.replace_partitions(jobs.FACT, jobs.with_fact_partition(kept.unionByName(new_rows)), "ds_utc", touched)


def _replace_quarantined(ctx: Context, affected: DataFrame, rows: DataFrame) -> None:
    """Replace the fact's quarantined rows of the affected orders; those of other orders stay."""
    if ctx.store.exists(QUARANTINE):
        known = ctx.store.read(QUARANTINE).where(F.col("src_table") == jobs.FACT_SOURCE)
        order_id = F.get_json_object("payload", "$.order_id")
        others = known.withColumn("order_id", order_id).join(affected, "order_id", "left_anti").select(rows.columns)
        rows = others.unionByName(rows)
    ctx.write_quarantine(jobs.FACT_SOURCE, rows)


def backfill_kpi(ctx: Context, start, end) -> DataFrame:
    """Recompute the KPI mart for ``[start, end]`` in one job and replace exactly those days.

    Every day in the range gets a row (empty days included), so the range is
    replaced as a whole; stored days outside it are untouched.
    """
    recomputed = marts.kpi_daily(ctx.spark, jobs.fact_frame(ctx, ("order_status",)).fact, None, start, end)
    return daily_marts.replace_range(ctx, "kpi_daily", recomputed, (as_date(start), as_date(end)))


def fact_incremental(spark, data_dir: str) -> DataFrame:
    return refresh_fact_date(Context(spark, data_dir), FACT_DS)


def mart_backfill(spark, data_dir: str) -> DataFrame:
    return backfill_kpi(Context(spark, data_dir), BACKFILL_START, BACKFILL_END)


def _measures(name: str, mart: DataFrame) -> DataFrame:
    """One row per measure of a mart's rows."""
    group = daily_marts.GROUPS[name]
    measures = [c for c in mart.columns if c not in ("ds_utc", group)]
    rows = mart.select(F.lit(name).alias("mart"), "ds_utc", F.col(group).alias("group_key") if group else F.lit("").alias("group_key"),
                       *(F.col(c).cast("double").alias(c) for c in measures))
    return rows.unpivot(["mart", "ds_utc", "group_key"], measures, "measure", "value")


def daily_marts_backfill(spark, data_dir: str, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Replace a range of days in all five daily marts; returns their stored measures, one per row."""
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    tables = jobs.rebuild_marts(Context(spark, data_dir), days, daily_marts.REPORTED)
    return reduce(DataFrame.unionByName, (_measures(name, mart) for name, mart in tables.items()))


def rebuild_late_days(ctx: Context, days: Collection[dt.date]) -> dict[str, DataFrame]:
    """Replace these days, and the rows without a purchase time, in the stored fact and the marts.

    Every stored table is then compared with a full build over all rows;
    RuntimeError if one differs. Returns the stored tables by name.
    """
    orders, payments = stored(ctx.conformed("orders")), stored(ctx.conformed("payments"))
    parts = fact.fact_parts(ctx.conformed("order_items"), orders, ctx.conformed("reviews"), payments).stored()
    whole = parts.fact.withColumn("ds_utc", utc_day(F.col("order_purchase_ts")))
    ctx.write_quarantine(jobs.FACT_SOURCE, jobs.fact_quarantine(parts.quarantined))
    late = F.col("ds_utc").isNull() | F.col("ds_utc").isin(*days)
    ctx.store.replace_partitions(jobs.FACT, jobs.with_fact_partition(whole.where(late)), "ds_utc", [*days, None])
    built = {name: stored(mart) for name, mart in daily_marts.build(ctx, whole.drop("ds_utc"), orders, payments).items()}
    daily_marts.replace_days(ctx, built, days)
    tables = {"fact": ctx.store.read(jobs.FACT)} | {name: ctx.store.read(f"gold/{name}") for name in built}
    for name, full in ({"fact": whole} | built).items():
        if not changes.differing(full, tables[name]).isEmpty():
            raise RuntimeError(f"{name}: the rebuilt days don't add up to a full build")
    return tables


def fact_rebuild_days(spark, data_dir: str, cutoff=jobs.MERGE_CUTOFF) -> DataFrame:
    """Bring a fact and marts built before ``cutoff`` up to date; returns each rebuilt day's main figures.

    The tables have a warehouse folder of their own, so those of the daily run stay as they are.
    """
    ctx = Context(spark, data_dir, f"{Context(spark, data_dir).store.root}/rebuilt")
    early = ctx.before(cutoff)
    orders, payments = stored(early.conformed("orders")), stored(early.conformed("payments"))
    parts = fact.fact_parts(early.conformed("order_items"), orders, early.conformed("reviews"), payments)
    known = jobs.write_fact(early, parts).drop("ds_utc")
    for name, mart in daily_marts.build(early, known, orders, payments).items():
        ctx.store.replace(f"gold/{name}", mart)
    days = jobs.late_days(ctx, cutoff)
    tables = rebuild_late_days(ctx, days)
    figures = [
        tables["fact"].groupBy("ds_utc").agg(F.count(F.lit(1)).alias("fact_rows")),
        tables["kpi_daily"].select("ds_utc", F.col("orders").alias("kpi_orders"), "gmv", "avg_review"),
        tables["funnel_daily"],
        tables["payment_approval_daily"],
        tables["payment_mix_daily"].groupBy("ds_utc").agg(F.sum("amount").cast(MONEY_TYPE).alias("paid")),
        tables["delay_top_seller_daily"].groupBy("ds_utc").agg(F.count(F.lit(1)).alias("seller_groups")),
    ]
    out = spark.createDataFrame([(day,) for day in days], "ds_utc date")
    for figure in figures:
        out = out.join(figure, "ds_utc", "left")
    return out.fillna(0, ["fact_rows", "seller_groups"])
