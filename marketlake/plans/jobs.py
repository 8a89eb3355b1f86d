"""One job per query: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw tables in ``data_dir`` (``<table>_raw.parquet``), runs
the operators, persists what the query owns (conformed tables, quarantine,
fact, marts, ledgers) into the warehouse under the session's checkpoint
folder, and returns its result. Parameters that the queries fix (dates,
cutoffs, thresholds) are module constants here and keyword arguments of the
operators, so a caller can run the same job for another day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.dates import utc_day
from marketlake.operators import (audit, changes, constraints, conform, customers, dimensions, fact, history,
                                  marts, merge, models, monitoring, quality)
from marketlake.plans import daily_marts
from marketlake.plans.context import Context
from marketlake.session import stored
from marketlake.sources.raw import raw_path

UTC = dt.timezone.utc
COHORT_DS = dt.date(2025, 1, 1)
SUITE_AS_OF = dt.datetime(2025, 4, 1, tzinfo=UTC)
MERGE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=UTC)
SLICE_DATE = dt.date(2024, 11, 30)
LINEAGE_DS = dt.date(2025, 4, 1)
FAILURE_RATE_AS_OF = dt.datetime(2024, 12, 1, tzinfo=UTC)
DQ_RESULTS = "ops/dq_results"
DQ_HISTORY = "ops/dq_check_history"
KEY_SKETCHES = "ops/key_sketches"


# -- conformed tables -----------------------------------------------------------

def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("orders")


def conform_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("order_items")


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("customers")


def conform_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("payments")


def conform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("reviews")


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("products")


def conform_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("sellers")


def conform_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("geolocation")


def conform_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).publish_conformed("category_translation")


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.normalize_status(Context(spark, data_dir).conformed("orders"))


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw order row per order id, as text, before any cast."""
    raw = Context(spark, data_dir).raw["orders"]
    return merge.dedupe_latest(raw, "order_id", ["_ingested_at", *schemas.ORDERS.columns])


def upsert_merge(spark: SparkSession, data_dir: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    """Store orders conformed from loads before ``cutoff``, then upsert the later loads."""
    ctx = Context(spark, data_dir)
    name = "ods/orders_merged"
    ctx.store.replace(name, ctx.before(cutoff).conformed("orders"))
    return ctx.store.upsert(name, ctx.since(cutoff).conformed("orders"), "order_id")


def insert_ignore(spark: SparkSession, data_dir: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    """Store orders conformed before ``cutoff``, then add only order ids first seen later."""
    ctx = Context(spark, data_dir)
    name = "ods/orders_first_seen"
    ctx.store.replace(name, ctx.before(cutoff).conformed("orders"))
    return ctx.store.insert_new(name, ctx.since(cutoff).conformed("orders"), "order_id")


# -- history and dimensions -------------------------------------------------------

ADDRESS = {
    "customers": ("customer_zip_code_prefix", "customer_city", "customer_state"),
    "sellers": ("seller_zip_code_prefix", "seller_city", "seller_state"),
}


def _address_rows(ctx: Context, name: str) -> DataFrame:
    e = schemas.BY_NAME[name]
    return ctx.raw[name].select(*e.columns, "_ingested_at").where(F.col(e.key[0]).isNotNull())


def address_versions(ctx: Context, name: str) -> DataFrame:
    """Type-2 address history of customers or sellers over all loads."""
    e = schemas.BY_NAME[name]
    return dimensions.scd2_versions(_address_rows(ctx, name), e.key[0], e.columns, ADDRESS[name])


def merge_address_history(ctx: Context, name: str) -> DataFrame:
    """Merge the loads since the stored history's last version into it.

    Loads after that version changed no address, so merging them again
    changes nothing and a lost or repeated run needs no repair.
    """
    e = schemas.BY_NAME[name]
    table = f"dim/{name}_history"
    last = ctx.store.read(table).agg(F.max("valid_from")).first()[0] if ctx.store.exists(table) else None
    if last is None:
        return ctx.store.replace(table, address_versions(ctx, name))
    new_rows = _address_rows(ctx, name).where(F.col("_ingested_at") > F.lit(last))
    return ctx.store.replace(table, dimensions.scd2_merge(ctx.store.read(table), new_rows, e.key[0], e.columns, ADDRESS[name]))


def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_address_history(Context(spark, data_dir), "customers")


def scd2_seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_address_history(Context(spark, data_dir), "sellers")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return dimensions.dim_customer(ctx.conformed("customers"), ctx.conformed("geolocation"))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return dimensions.dim_seller(ctx.conformed("sellers"), ctx.conformed("geolocation"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return dimensions.dim_product(ctx.conformed("products"), ctx.conformed("category_translation"))


# -- business measures ------------------------------------------------------------

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_totals(Context(spark, data_dir).conformed("order_items"))


def delivery_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.delivery_duration(Context(spark, data_dir).conformed("orders"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return customers.customer_segments(ctx.conformed("orders"), ctx.conformed("customers"),
                                       ctx.conformed("order_items"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return customers.customer_features(ctx.conformed("orders"), ctx.conformed("customers"),
                                       ctx.conformed("order_items"), ctx.conformed("payments"))


def order_payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return customers.order_payment_mismatch(ctx.conformed("orders"), ctx.conformed("order_items"),
                                            ctx.conformed("payments"))


# -- fact and marts -----------------------------------------------------------------

FACT = "fact/order_item"
FACT_SOURCE = "fact.order_item"  # name of the fact in the quarantine table


def fact_frame(ctx: Context, extra_order_columns: tuple[str, ...] = ()) -> fact.FactParts:
    return fact.fact_parts(ctx.conformed("order_items"), ctx.conformed("orders"),
                           ctx.conformed("reviews"), ctx.conformed("payments"), extra_order_columns)


def fact_quarantine(rows: DataFrame) -> DataFrame:
    reason = F.concat_ws(",", F.when(F.col("product_id").isNull(), F.lit("not_null:product_id")),
                         F.when(F.col("seller_id").isNull(), F.lit("not_null:seller_id")))
    return rows.select(
        F.lit(FACT_SOURCE).alias("src_table"), utc_day(F.col("order_purchase_ts")).alias("ds_utc"),
        F.lit(None).cast("string").alias("_batch_id"), reason.alias("reason"),
        F.to_json(F.struct(*fact.FACT_COLUMNS), {"ignoreNullFields": "false"}).alias("payload"))


def with_fact_partition(df: DataFrame) -> DataFrame:
    """Add the purchase-date partition column and lay rows out by date.

    Range partitioning on (date, order) keeps each task to a few dates, so the
    write produces about one file per task and date instead of one per task
    for every date. Within a file rows stand by order, so that a lookup of an
    order skips most of it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.withColumn("ds_utc", utc_day(F.col("order_purchase_ts")))
            .repartitionByRange(n, "ds_utc", "order_id").sortWithinPartitions("ds_utc", "order_id"))


def write_fact(ctx: Context, parts: fact.FactParts) -> DataFrame:
    parts = parts.stored()
    ctx.write_quarantine(FACT_SOURCE, fact_quarantine(parts.quarantined))
    return ctx.store.replace(FACT, with_fact_partition(parts.fact), partition_by="ds_utc")


def latest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.latest_payment(Context(spark, data_dir).conformed("payments"))


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return write_fact(ctx, fact_frame(ctx)).drop("ds_utc")


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    df = marts.kpi_daily(spark, fact_frame(ctx, ("order_status",)).fact, None, *daily_marts.KPI_DAYS)
    return daily_marts.replace_range(ctx, "kpi_daily", df, daily_marts.KPI_DAYS)


def kpi_daily_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return marts.kpi_daily_per_order(spark, fact_frame(ctx, ("order_status",)).fact, None, *daily_marts.KPI_DAYS)


def add_cohorts(ctx: Context, cohorts: DataFrame, ds: dt.date) -> DataFrame:
    """Keep the cohorts as the snapshot of ``ds`` unless there is one; returns the stored snapshot."""
    stored = ctx.store.insert_new("gold/cohort_monthly_retention", cohorts, ["ds_utc", "cohort_month", "active_month"])
    return stored.where(F.col("ds_utc") == F.lit(ds))


def cohort_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    df = marts.cohort_monthly_retention(ctx.conformed("orders"), ctx.conformed("customers"), COHORT_DS)
    return add_cohorts(ctx, df, COHORT_DS)


def cohort_retention_sized(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return marts.cohort_monthly_retention(ctx.conformed("orders"), ctx.conformed("customers"), COHORT_DS,
                                          mode="cohort_size")


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    df = marts.funnel_daily(spark, ctx.conformed("orders"), *daily_marts.FUNNEL_DAYS)
    return daily_marts.replace_range(ctx, "funnel_daily", df, daily_marts.FUNNEL_DAYS)


def payment_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    pays = ctx.conformed("payments")
    untyped = pays.where(F.col("payment_type").isNull()).select(
        F.lit("gold.payment_mix_daily").alias("src_table"), F.lit(None).cast("date").alias("ds_utc"),
        F.lit(None).cast("string").alias("_batch_id"), F.lit("not_null:payment_type").alias("reason"),
        F.to_json(F.struct(*pays.columns), {"ignoreNullFields": "false"}).alias("payload"))
    ctx.write_quarantine("gold.payment_mix_daily", untyped)
    df = marts.payment_mix_daily(pays, ctx.conformed("orders"))
    return ctx.store.replace("gold/payment_mix_daily", df)


def payment_approval_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    df = marts.payment_approval_daily(spark, ctx.conformed("orders"), *daily_marts.KPI_DAYS)
    return daily_marts.replace_range(ctx, "payment_approval_daily", df, daily_marts.KPI_DAYS)


def delay_top_seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    df = marts.delay_top_seller_daily(fact_frame(ctx).fact)
    return ctx.store.replace("gold/delay_top_seller_daily", df)


# -- constraints and audit ------------------------------------------------------------

def row_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.row_constraint_violations(Context(spark, data_dir).raw_map())


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.unique_violations(Context(spark, data_dir).conformed("reviews"))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.foreign_key_orphans(Context(spark, data_dir).conformed_map())


def _all_quarantine(ctx: Context) -> DataFrame:
    out = None
    for e in schemas.ALL:
        q = ctx.quarantine_of(e.name)
        out = q if out is None else out.unionByName(q)
    return out


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw table's bad rows; returns the stored rows."""
    ctx = Context(spark, data_dir)
    touched = [e.raw_table for e in schemas.ALL]
    ctx.store.replace_partitions("quarantine", _all_quarantine(ctx), "src_table", touched)
    stored = ctx.store.read("quarantine").where(F.col("src_table").isin(*touched))
    return stored.select(*audit.QUARANTINE_COLUMNS)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.quarantine_summary(_all_quarantine(Context(spark, data_dir)))


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    kept = {e.name: ctx.parts(e.name).latest_raw for e in schemas.ALL}
    df = audit.load_watermarks(ctx.raw_map(), kept)
    return ctx.store.replace("meta/watermarks", df)  # a row sent again leaves its old date


def lineage_edges(spark: SparkSession, data_dir: str, ds=LINEAGE_DS) -> DataFrame:
    """Edges of the daily run over the raw tables that exist in ``data_dir``."""
    ctx = Context(spark, data_dir)
    present = []
    for e in schemas.ALL:
        try:
            ctx.raw[e.name].schema
            present.append(e.raw_table)
        except Exception:  # a raw table that is not there feeds nothing
            continue
    edges = [(t, s) for t, s in audit.DAILY_RUN_EDGES if s[0][0] != "raw" or s[0][1] in present]
    df = audit.lineage_edges(spark, ds, edges)
    stored = ctx.store.replace_partitions("meta/lineage", df.withColumn("run", F.lit(str(ds))), "run", [str(ds)])
    return stored.where(F.col("run") == str(ds)).drop("run")


def batch_slice(spark: SparkSession, data_dir: str, ingest_date=SLICE_DATE) -> DataFrame:
    return monitoring.batch_slice(Context(spark, data_dir).raw["orders"], ingest_date=ingest_date)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.table_row_counts(Context(spark, data_dir).raw_map())


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.key_cardinality(Context(spark, data_dir).raw_map())


def current_key_sketches(ctx: Context) -> DataFrame:
    """The stored key sketches of all loads; only loads that are new or changed in size are read for it.

    Sketches of loads that left the raw tables stay stored but are not returned.
    """
    load, sizes = ["table_name", "_ingested_at"], monitoring.load_sizes(ctx.raw_map()).checkpoint()
    new = sizes
    if ctx.store.exists(KEY_SKETCHES):
        new = sizes.join(ctx.store.read(KEY_SKETCHES).select(*load, "row_count"), [*load, "row_count"], "left_anti")
    since = new.agg(F.min("_ingested_at")).first()[0]
    if since is not None or not ctx.store.exists(KEY_SKETCHES):
        late = monitoring.key_sketches(ctx.raw.where(F.col("_ingested_at") >= F.lit(since)))
        ctx.store.upsert(KEY_SKETCHES, late.join(new, load, "left_semi").coalesce(1), load)
    return ctx.store.read(KEY_SKETCHES).join(sizes.select(*load), load, "left_semi")


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.key_cardinality_approx(current_key_sketches(Context(spark, data_dir)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return monitoring.layer_reconciliation(ctx.raw_map(), ctx.conformed_map())


def replayed_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.replayed_rows_report(Context(spark, data_dir).raw_map())


def late_days(ctx: Context, cutoff) -> list[dt.date]:
    """Days that rows ingested since ``cutoff`` changed; a list no longer than the calendar.

    Only orders with such rows are conformed and compared.
    """
    after = ctx.of_orders(stored(ctx.orders_since(cutoff)))
    before = after.before(cutoff)
    names = ("orders", "order_items", "payments", "reviews")
    old, new = ({n: c.conformed(n) for n in names} | {"orders": stored(c.conformed("orders"))} for c in (before, after))
    days = changes.late_update_rebuild(old, new)
    return [r["ds_utc"] for r in days.collect()]


def rebuild_marts(ctx: Context, days: Collection[dt.date], reported: Mapping[str, daily_marts.Days] | None = None) -> dict[str, DataFrame]:
    """Recompute these days of the five daily marts; returns their stored rows.

    Only orders with an event on one of the days are conformed. ``reported`` limits the
    days of marts that report every day; without it they cover all of ``days``.
    """
    reported = reported or daily_marts.spanning(days)
    on_days = ctx.of_orders(stored(ctx.orders_on(days)))
    orders, payments = stored(on_days.conformed("orders")), stored(on_days.conformed("payments"))
    bought = fact.fact_parts(on_days.conformed("order_items"), orders, on_days.conformed("reviews"), payments).fact
    bought = stored(bought.where(utc_day(F.col("order_purchase_ts")).isin(*days)))
    return daily_marts.replace_days(ctx, daily_marts.build(ctx, bought, orders, payments, reported), days, reported)


def late_update_rebuild(spark: SparkSession, data_dir: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    """Rebuild the daily marts for the days that late rows changed; returns the days."""
    ctx = Context(spark, data_dir)
    days = late_days(ctx, cutoff)
    rebuild_marts(ctx, days, daily_marts.REPORTED)
    return spark.createDataFrame([(day,) for day in days], "ds_utc date")


# -- quality checks ----------------------------------------------------------------------

def suite_results(ctx: Context, as_of=SUITE_AS_OF) -> DataFrame:
    return quality.dq_suite(ctx.conformed("orders"), ctx.conformed("order_items"), ctx.conformed("payments"),
                            ctx.conformed("reviews"), ctx.raw["orders"], as_of)


def save_results(ctx: Context, results: DataFrame, run: str) -> DataFrame:
    """Append one run's results (a rerun of the same run replaces them); return them as stored."""
    stored = ctx.store.replace_partitions(DQ_RESULTS, results.withColumn("run", F.lit(run)), "run", [run])
    return stored.where(F.col("run") == run).drop("run")


def run_id(as_of: dt.datetime) -> str:
    return as_of.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return save_results(ctx, suite_results(ctx), run_id(SUITE_AS_OF))


def dq_hard_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's blocking results (saved first); empty when fact and marts may be written."""
    ctx = Context(spark, data_dir)
    saved = save_results(ctx, suite_results(ctx), run_id(SUITE_AS_OF))
    return quality.hard_failures(saved)


def dq_required_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_required_table(spark, raw_path(data_dir, schemas.ORDERS))


def dq_pk_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_pk_unique(Context(spark, data_dir).conformed("orders"))


def dq_fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return quality.dq_fk_orphans(ctx.conformed("order_items"), ctx.conformed("orders"))


def dq_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_value_range(Context(spark, data_dir).conformed("reviews"))


def dq_negative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_negative_rate(Context(spark, data_dir).conformed("order_items"))


def dq_timestamp_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_timestamp_order(Context(spark, data_dir).conformed("orders"))


def dq_payment_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return quality.dq_payment_recon(ctx.conformed("orders"), ctx.conformed("payments"),
                                    ctx.conformed("order_items"), "literal")


def dq_payment_recon_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return quality.dq_payment_recon(ctx.conformed("orders"), ctx.conformed("payments"),
                                    ctx.conformed("order_items"), "per_order")


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_freshness(Context(spark, data_dir).raw["orders"], SUITE_AS_OF)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_not_null(Context(spark, data_dir).raw_map())


def dq_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_castable(Context(spark, data_dir).raw_map())


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_accepted_values(Context(spark, data_dir).conformed("orders"))


def dq_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_pattern(Context(spark, data_dir).conformed("customers"))


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_outliers(Context(spark, data_dir).conformed("order_items"))


def dq_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_outliers_approx(Context(spark, data_dir).conformed("order_items"))


def check_history_frame(ctx: Context) -> DataFrame:
    return history.dq_check_history(ctx.spark, ctx.conformed("orders"), ctx.conformed("order_items"),
                                     ctx.conformed("payments"), ctx.conformed("reviews"), *daily_marts.KPI_DAYS)


def dq_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return ctx.store.upsert(DQ_HISTORY, check_history_frame(ctx), ["check_name", "checked_at"])


def dq_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.dq_recent(check_history_frame(Context(spark, data_dir)), "hard", 10)


def dq_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.dq_failures(check_history_frame(Context(spark, data_dir)))


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.dq_trend(check_history_frame(Context(spark, data_dir)))


def dq_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.dq_failure_rate(check_history_frame(Context(spark, data_dir)), FAILURE_RATE_AS_OF, 720)


# -- models ---------------------------------------------------------------------------------

def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out orders with their review score, the model's prediction and the mean baseline."""
    ctx = Context(spark, data_dir)
    return models.review_score_model(ctx.conformed("orders"), ctx.conformed("order_items"),
                                     ctx.conformed("payments"), ctx.conformed("reviews"))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's churn probability as of 2025-01-01 from a model trained on 2024-07-01."""
    ctx = Context(spark, data_dir)
    return models.churn_model(ctx.conformed("orders"), ctx.conformed("customers"), ctx.conformed("order_items"),
                              ctx.conformed("payments"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar over the span of purchase dates of the conformed orders."""
    ctx = Context(spark, data_dir)
    day = utc_day(F.col("order_purchase_ts"))
    span = ctx.conformed("orders").agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if span["lo"] is None:
        return dimensions.dim_date(spark, "2000-01-01", "1999-12-31")
    return dimensions.dim_date(spark, span["lo"], span["hi"])
