"""Dated daily runs that build on one another, for catching up missed days in order.

A run sees what had arrived by its date. Only rows that came since the run before are
conformed: a later load always wins over an earlier one, so their latest rows are
merged into the stored conformed tables. The orders that this changed decide which
rows of the fact and which days of the marts are computed again.

Tables of their own keep what a run must remember:

* ``held/order_items`` and ``held/reviews``: conformed rows that wait for their order
  or for a score, and move to the conformed table when it comes;
* ``runs/changes``: the changed orders and the days they touch, by run;
* ``runs/order_sums``: rows and sums of each order, from which the quality checks are made;
* ``runs/log``: one row per finished run.

The changes are stored before the tables are merged, and the fact and marts follow all
changes since the last finished run. So a run that was lost, or stopped by its quality
gate, is made good by repeating it or by the next one.

What a run works on is small beside the tables, and is written down first: its size is
then known, so that it is sent to the tables and they stay where they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.dates import utc_day
from marketlake.operators import fact, marts, quality
from marketlake.plans import daily_marts, incremental, jobs
from marketlake.plans.context import Context
from marketlake.session import checkpoint_root, side_by_side, stored
from marketlake.sources.store import TableStore

START, END = dt.date(2024, 11, 25), dt.date(2024, 12, 1)
CHANGES, SUMS, LOG = "runs/changes", "runs/order_sums", "runs/log"
LOG_SCHEMA = "ds_utc date, since date, rows_loaded long, orders_changed long, days_rebuilt long, items_held long, fact_rows long"
ORDER_TABLES = ("orders", "order_items", "payments", "reviews")
ORDER_TIMES = ("order_purchase_ts", "order_approved_ts", "delivered_customer_ts")


def _known(store: TableStore, name: str, ids: DataFrame, columns: list[str]) -> DataFrame | None:
    """Conformed rows so far that have one of these ids, with those held back; None before the first run."""
    tables = [store.read(t).join(ids, ids.columns, "left_semi").select(columns) for t in (f"ods/{name}", f"held/{name}") if store.exists(t)]
    return reduce(DataFrame.unionByName, tables) if tables else None


def find_changes(store: TableStore, arrived: dict[str, DataFrame]) -> DataFrame:
    """Orders that the arrived conformed rows change, each with the days it touches: order_id, day (NULL if none).

    An order changes if one of its rows is new or different, or now belongs to another order.
    """
    ids = []
    for name in ORDER_TABLES:
        new = arrived[name]
        old = _known(store, name, new.select(*schemas.BY_NAME[name].out_key), new.columns)
        ids += [new.select("order_id")] if old is None else [new.exceptAll(old).select("order_id"), old.exceptAll(new).select("order_id")]
    changed = stored(reduce(DataFrame.union, ids).where("order_id is not null").distinct())
    versions = arrived["orders"]
    if (old := _known(store, "orders", changed, versions.columns)) is not None:
        versions = versions.unionByName(old)
    days = F.array_compact(F.array(*(utc_day(F.col(c)) for c in ORDER_TIMES)))
    by_order = versions.groupBy("order_id").agg(F.array_distinct(F.flatten(F.collect_list(days))).alias("days"))
    return changed.join(by_order, "order_id", "left").select("order_id", F.explode_outer("days").alias("day"))


def _merge_ready(store: TableStore, name: str, arrived: DataFrame, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Merge arrived rows into the conformed table, but hold those that aren't ready; held ones that are ready now move on.

    ``split`` parts rows into those that are ready and those to hold.
    """
    key, pool, gone = list(schemas.BY_NAME[name].out_key), arrived, None
    if store.exists(f"held/{name}"):
        pool = stored(store.read(f"held/{name}").join(arrived.select(*key), key, "left_anti").select(arrived.columns).unionByName(arrived))
    ready, held = split(pool)
    if store.exists(f"ods/{name}"):
        gone = stored(held.join(arrived.select(*key), key, "left_semi").select(*key))
    store.upsert(f"ods/{name}", ready, key, gone)
    store.replace(f"held/{name}", held)


def _split_by_order(store: TableStore, arrived: dict[str, DataFrame], items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items with and without a conformed order.

    Items that were held before can only have got their order now, so stored orders are looked up for arrived items alone.
    """
    known = store.read("ods/orders").select("order_id")
    if store.exists("held/order_items"):
        known = stored(known.join(arrived["order_items"].select("order_id"), "order_id", "left_semi").union(arrived["orders"].select("order_id")))
    unknown = stored(items.select("order_id").distinct().join(known, "order_id", "left_anti"))
    return items.join(unknown, "order_id", "left_anti").select(items.columns), items.join(unknown, "order_id", "left_semi").select(items.columns)


def _merge(store: TableStore, new: Context, arrived: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bring the stored conformed tables up to date; returns them."""
    def merge(e: schemas.Entity) -> None:
        store.upsert(f"ods/{e.name}", arrived.get(e.name) or new.conformed(e.name), e.out_key)
        if e.name == "orders":
            _merge_ready(store, "order_items", arrived["order_items"], partial(_split_by_order, store, arrived))

    side_by_side({e.name: partial(merge, e) for e in schemas.ALL if e.name not in ("order_items", "reviews")} | {
        "reviews": lambda: _merge_ready(store, "reviews", arrived["reviews"], lambda rows: (rows.where("review_score is not null"), rows.where("review_score is null")))})
    return {e.name: store.read(f"ods/{e.name}") for e in schemas.ALL}


def _order_sums(store: TableStore, t: dict[str, DataFrame], changed: DataFrame) -> DataFrame:
    """Each order's rows and sums, counted again for these order ids only; returns the stored sums of all orders."""
    tables = [t[name] for name in ("orders", "order_items", "payments")]
    if store.exists(SUMS):
        tables = [table.join(changed, "order_id", "left_semi") for table in tables]
    return store.upsert(SUMS, quality.order_sums(*tables), "order_id", gone=changed)


def _update_fact_and_marts(ctx: Context, t: dict[str, DataFrame], changes: DataFrame, changed: DataFrame, reported: Mapping[str, daily_marts.Days]) -> None:
    """Compute the ``changed`` orders' fact rows and the days they touch again; build everything if there is no fact yet."""
    if not ctx.store.exists(jobs.FACT):
        sold = jobs.write_fact(ctx, fact.fact_parts(t["order_items"], t["orders"], t["reviews"], t["payments"])).drop("ds_utc")
        built = daily_marts.build(ctx, sold, t["orders"], t["payments"], reported)
        side_by_side({name: partial(ctx.store.replace, f"gold/{name}", mart) for name, mart in built.items()})
        return
    days = [r["day"] for r in changes.select("day").where("day is not null").distinct().collect()]  # no longer than the calendar
    incremental.replace_orders(ctx, changed, t["orders"], t["order_items"], t["reviews"], t["payments"])
    sold = ctx.store.read(jobs.FACT).where(F.col("ds_utc").isin(*days)).drop("ds_utc")
    orders = t["orders"].where(reduce(Column.__or__, (utc_day(F.col(c)).isin(*days) for c in ORDER_TIMES)))
    daily_marts.replace_days(ctx, daily_marts.build(ctx, sold, orders, t["payments"], reported), days, reported)


def run_date(ctx: Context, ds: dt.date, reported: Mapping[str, daily_marts.Days] = daily_marts.REPORTED) -> tuple:
    """The daily run of one date, on the raw rows ingested by then; returns its row of the log.

    The first run takes all earlier rows too. Dates go in order; the latest may be repeated,
    which changes nothing unless the run was cut short. If a hard quality check fails, its
    result is stored, but the fact and marts stay as they were until a later run passes.
    """
    store = ctx.store
    log = {r["ds_utc"]: r for r in store.read(LOG).collect()} if store.exists(LOG) else {}  # one row per date
    if any(day > ds for day in log):
        raise ValueError(f"{ds} comes before {max(log)}, which was run already")
    since = log[ds]["since"] if ds in log else max(log, default=None)
    new = ctx.arrived(since, ds)
    arrived = side_by_side({name: partial(stored, new.conformed(name)) for name in ORDER_TABLES})

    def store_changes() -> DataFrame:
        found = find_changes(store, arrived).withColumn("run", F.lit(ds))
        if store.exists(CHANGES):
            found = found.unionByName(store.read(CHANGES).where(F.col("run") == F.lit(ds))).distinct()
        return store.replace_partitions(CHANGES, found, "run", [ds])

    def store_quarantine() -> DataFrame:
        bad = reduce(DataFrame.unionByName, [new.quarantine_of(e.name) for e in schemas.ALL])
        return store.replace_partitions("runs/quarantine", bad.withColumn("run", F.lit(ds)), "run", [ds])

    changes = side_by_side({"changes": store_changes, "quarantine": store_quarantine})["changes"]
    t = _merge(store, new, arrived)
    midnight = dt.datetime.combine(ds + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    pending = changes if since is None else stored(changes.where(F.col("run") > F.lit(since)))
    changed = stored(pending.select("order_id").distinct())
    checks = quality.dq_suite(t["orders"], t["order_items"], t["payments"], t["reviews"], ctx.before(midnight).raw["orders"], midnight, _order_sums(store, t, changed))
    passed = quality.hard_failures(jobs.save_results(ctx, checks, jobs.run_id(midnight))).isEmpty()
    if passed:
        side_by_side({
            "marts": lambda: _update_fact_and_marts(ctx, t, pending, changed, reported),
            "cohorts": lambda: jobs.add_cohorts(ctx, marts.cohort_monthly_retention(t["orders"], t["customers"], ds), ds)})
    own = changes.where(F.col("run") == F.lit(ds)).agg(F.count_distinct("order_id"), F.count_distinct("day"))
    n = side_by_side({
        "changed": own.first, "held": store.read("held/order_items").count,
        "loaded": reduce(DataFrame.union, [new.raw[e.name].select(F.lit(1)) for e in schemas.ALL]).count,
        "sold": store.read(jobs.FACT).count if store.exists(jobs.FACT) else int})
    row = (ds, since, n["loaded"], *n["changed"], n["held"], n["sold"])
    if passed:
        store.upsert(LOG, ctx.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1), "ds_utc")
    return row


def daily_catch_up(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Build all tables as of the day before ``start``, then run every date up to ``end``; one row per date.

    The tables have a warehouse folder of their own, so those of other runs stay as they are.
    """
    ctx = Context(spark, data_dir, f"{checkpoint_root(spark)}/marketlake/catch-up-{uuid.uuid4().hex[:12]}")
    days = [start + dt.timedelta(days=n) for n in range(-1, (end - start).days + 1)]
    rows = [run_date(ctx, day) for day in days][1:]
    return spark.createDataFrame(rows, LOG_SCHEMA).drop("since")
