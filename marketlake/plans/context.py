"""Shared state of one job: raw tables, lazily conformed frames and the table store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.dates import utc_day
from marketlake.operators import audit, conform
from marketlake.session import checkpoint_root, ensure_utc, list_in_driver, warehouse_for
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore

QUARANTINE = "quarantine"
PURCHASED = "order_purchase_timestamp"
ORDER_EVENTS = (PURCHASED, "order_approved_at", "order_delivered_customer_date")


class Context:
    """Raw tables of ``data_dir`` and a warehouse for what jobs derive from them.

    Conformed frames are built lazily inside the caller's plan, so a job that
    needs only orders never touches the other tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str | None = None):
        ensure_utc(spark)
        list_in_driver(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)
        self.store = TableStore(spark, warehouse or warehouse_for(spark, data_dir))
        self._parts: dict[str, conform.ConformParts] = {}

    def parts(self, name: str) -> conform.ConformParts:
        if name not in self._parts:
            e = schemas.BY_NAME[name]
            self._parts[name] = conform.conform_parts(self.raw[name], e)
        return self._parts[name]

    def conformed(self, name: str) -> DataFrame:
        return self.parts(name).conformed

    def raw_map(self) -> dict[str, DataFrame]:
        return {e.name: self.raw[e.name] for e in schemas.ALL}

    def conformed_map(self) -> dict[str, DataFrame]:
        return {e.name: self.conformed(e.name) for e in schemas.ALL}

    def quarantine_of(self, name: str) -> DataFrame:
        e = schemas.BY_NAME[name]
        return audit.quarantine_rows(self.parts(name).checked, e)

    def write_quarantine(self, src_table: str, rows: DataFrame) -> None:
        """Replace one source table's quarantined rows (a rerun never duplicates them)."""
        self.store.replace_partitions(QUARANTINE, rows, "src_table", [src_table])

    def publish_conformed(self, name: str) -> DataFrame:
        """Write one entity's quarantine and conformed table; return the stored table."""
        e = schemas.BY_NAME[name]
        self.write_quarantine(e.raw_table, self.quarantine_of(name))
        return self.store.replace(f"ods/{name}", self.parts(name).conformed)

    def before(self, cutoff) -> "Context":
        """The same landing folder restricted to rows ingested before ``cutoff``."""
        ctx = Context(self.spark, self.data_dir, self.store.root)
        ctx.raw = self.raw.where(F.col("_ingested_at") < F.lit(cutoff).cast("timestamp"))
        return ctx

    def since(self, cutoff) -> "Context":
        """The same landing folder restricted to rows ingested at or after ``cutoff``."""
        ctx = Context(self.spark, self.data_dir, self.store.root)
        ctx.raw = self.raw.where(F.col("_ingested_at") >= F.lit(cutoff).cast("timestamp"))
        return ctx

    def arrived(self, since: dt.date | None, last: dt.date) -> "Context":
        """The same landing folder restricted to rows ingested after the day ``since`` and up to ``last``."""
        def midnight_after(day: dt.date) -> Column:
            return F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)).cast("timestamp")

        ctx = self.before(midnight_after(last))
        if since is not None:
            ctx.raw = ctx.raw.where(F.col("_ingested_at") >= midnight_after(since))
        return ctx

    def orders_on(self, days: Collection[dt.date], events: Collection[str] = ORDER_EVENTS) -> DataFrame:
        """Ids of orders that any raw version places on one of ``days`` by one of these times.

        The conformed orders of those days are among them, so ``of_orders`` need not conform the rest.
        """
        on_day = reduce(Column.__or__, (utc_day(conform.typed_value(schemas.ORDERS, c)).isin(*days) for c in events))
        return self.raw["orders"].where(on_day).select("order_id").distinct()

    def of_orders(self, ids: DataFrame) -> "Context":
        """The same landing folder with only those raw rows that decide the conformed rows of these orders.

        A review may have named another order before, so all versions of a review that ever named
        one of the orders are kept.
        """
        rows = {name: self.raw[name].join(ids, "order_id", "left_semi") for name in ("orders", "order_items", "payments")}
        reviews = self.raw["reviews"]
        rows["reviews"] = reviews.join(reviews.join(ids, "order_id", "left_semi").select("review_id"), "review_id", "left_semi")
        ctx = Context(self.spark, self.data_dir, self.store.root)
        ctx.raw = self.raw.with_rows(rows)
        return ctx

    def orders_since(self, cutoff) -> DataFrame:
        """Ids of orders with a raw row ingested at or after ``cutoff``, and those that a review ingested since named before."""
        new = self.since(cutoff)
        reviews = self.raw["reviews"].join(new.raw["reviews"].select("review_id"), "review_id", "left_semi")
        ids = [t.select("order_id") for t in (new.raw["orders"], new.raw["order_items"], new.raw["payments"], reviews)]
        return reduce(DataFrame.union, ids).distinct()
