"""The ordered daily run: raw -> conformed -> checks and gate -> fact -> marts.

Conformed tables are staged (written, not yet visible), checked, then
published. The quality results are saved before the gate acts, so a blocked
run still leaves its failure record. A failed hard check stops the fact and
the marts; the conformed tables, which report their orphans rather than
remove them, are still published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import conform, marts, quality
from marketlake.operators.quality import orphan_count
from marketlake.plans import daily_marts, jobs
from marketlake.plans.context import QUARANTINE, Context
from marketlake.schemas import Entity
from marketlake.session import side_by_side, stored

LOAD_STATS = ("entity", "rows_in", "rows_dropped", "rows_quarantined", "rows_superseded", "rows_kept", "orphans")


@dataclass
class LoadResult:
    stats: DataFrame
    tables: dict[str, DataFrame]  # published conformed tables
    blocked: bool = False  # a hard quality check failed (core load only)


def _row_flow(ctx: Context, e: Entity) -> DataFrame:
    """rows_in, rows_dropped and rows_quarantined of one entity in a single scan."""
    checked_reasons = F.when(~conform.drop_condition(e), conform.reason_column(e))
    return ctx.raw[e.name].agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(conform.drop_condition(e)).alias("rows_dropped"),
        F.count_if(checked_reasons != "").alias("rows_quarantined"))


def _stats(ctx: Context, e: Entity, table: DataFrame, orphans: DataFrame | None) -> DataFrame:
    kept = table.agg(F.count(F.lit(1)).alias("rows_kept"))
    orph = orphans if orphans is not None else ctx.spark.range(1).select(F.lit(0).cast("long").alias("orphans"))
    flow = _row_flow(ctx, e)
    return (flow.crossJoin(kept).crossJoin(orph)  # three one-row aggregates side by side
            .select(F.lit(e.name).alias("entity"), "rows_in", "rows_dropped", "rows_quarantined",
                    (F.col("rows_in") - F.col("rows_dropped") - F.col("rows_quarantined") - F.col("rows_kept"))
                    .alias("rows_superseded"),
                    "rows_kept", F.col("orphans").cast("long")))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def core_load(ctx: Context, as_of=jobs.SUITE_AS_OF) -> LoadResult:
    """Customers, orders, items, payments and reviews, parents first.

    Each entity's quarantine is replaced and its conformed table staged; the
    seven pipeline checks run on the staged tables and are saved; then the
    tables are published. ``blocked`` tells callers that a hard check failed, so
    that no fact or mart may be built on these tables as they are.
    """
    ctx.store.replace_partitions(QUARANTINE, _union([ctx.quarantine_of(e.name) for e in schemas.CORE]), "src_table", [e.raw_table for e in schemas.CORE])
    staged = side_by_side({e.name: partial(ctx.store.stage, f"ods/{e.name}", ctx.conformed(e.name)) for e in schemas.CORE})
    frames = {n: ctx.store.read_version(f"ods/{n}", m) for n, m in staged.items()}
    checks = quality.dq_suite(frames["orders"], frames["order_items"], frames["payments"], frames["reviews"],
                              ctx.raw["orders"], as_of)
    blocked = not quality.hard_failures(jobs.save_results(ctx, checks, jobs.run_id(as_of))).isEmpty()
    tables = {n: ctx.store.publish(f"ods/{n}", m) for n, m in staged.items()}
    orphans = {
        "orders": orphan_count(tables["orders"], tables["customers"], "customer_id"),
        "order_items": orphan_count(tables["order_items"], tables["orders"], "order_id"),
        "payments": orphan_count(tables["payments"], tables["orders"], "order_id"),
        "reviews": orphan_count(tables["reviews"], tables["orders"], "order_id"),
    }
    stats = _union([_stats(ctx, e, tables[e.name], orphans.get(e.name)) for e in schemas.CORE])
    return LoadResult(stats, tables, blocked)


def dimension_load(ctx: Context, items: DataFrame | None = None) -> LoadResult:
    """Products, sellers, geolocation and category names, then item references to them."""
    ctx.store.replace_partitions(QUARANTINE, _union([ctx.quarantine_of(e.name) for e in schemas.DIMENSIONS]), "src_table", [e.raw_table for e in schemas.DIMENSIONS])
    tables = side_by_side({e.name: partial(ctx.store.replace, f"ods/{e.name}", ctx.conformed(e.name)) for e in schemas.DIMENSIONS})
    items = items if items is not None else ctx.conformed("order_items")
    orphans = {
        "products": orphan_count(items, tables["products"], "product_id"),
        "sellers": orphan_count(items, tables["sellers"], "seller_id"),
    }
    stats = _union([_stats(ctx, e, tables[e.name], orphans.get(e.name)) for e in schemas.DIMENSIONS])
    return LoadResult(stats, tables)


def _hold_back(ctx: Context, name: str, held: DataFrame, rest: DataFrame, reason: str) -> DataFrame:
    """Move conformed rows to quarantine; returns the table without them."""
    rows = held.select(F.lit(f"ods.{name}").alias("src_table"), F.lit(None).cast("date").alias("ds_utc"),
                       F.lit(None).cast("string").alias("_batch_id"), F.lit(reason).alias("reason"),
                       F.to_json(F.struct(*held.columns), {"ignoreNullFields": "false"}).alias("payload"))
    ctx.write_quarantine(f"ods.{name}", rows)
    return ctx.store.replace(f"ods/{name}", rest.select(held.columns))


def daily_run(ctx: Context, as_of=jobs.SUITE_AS_OF, cohort_ds=jobs.COHORT_DS,
              reported: Mapping[str, daily_marts.Days] = daily_marts.REPORTED) -> DataFrame:
    """Run every stage in order; returns ``(table_name, rows)`` per table written.

    Items whose order isn't conformed and reviews without a score wait in
    quarantine; the checks then judge the rest. A failed hard check stops the
    run after the results of ``as_of`` are saved, and the fact and marts keep
    their previous versions. Each run conforms all raw rows again, so a held
    item returns once its order has arrived. Stored days that a mart isn't asked
    to report stay as they were.
    """
    t = core_load(ctx, as_of).tables
    t |= dimension_load(ctx, t["order_items"]).tables
    items, reviews = t["order_items"], t["reviews"]
    # Stored, their size is known: few ids are sent to the items, which then stay where they are.
    unknown = stored(items.select("order_id").distinct().join(t["orders"], "order_id", "left_anti"))
    t["order_items"] = _hold_back(ctx, "order_items", items.join(unknown, "order_id", "left_semi").select(items.columns),
                                  items.join(unknown, "order_id", "left_anti"), "orphan:order_id")
    t["reviews"] = _hold_back(ctx, "reviews", reviews.where("review_score is null"),
                              reviews.where("review_score is not null"), "not_null:review_score")
    written = {f"conform_{name}": table for name, table in t.items()}
    checks = quality.dq_suite(t["orders"], t["order_items"], t["payments"], t["reviews"], ctx.raw["orders"], as_of)
    if quality.hard_failures(jobs.save_results(ctx, checks, jobs.run_id(as_of))).isEmpty():
        parts = jobs.fact.fact_parts(t["order_items"], t["orders"], t["reviews"], t["payments"])
        sold = jobs.write_fact(ctx, parts).drop("ds_utc")
        written["fact_order_item"] = sold
        written["cohort_monthly_retention"] = jobs.add_cohorts(ctx, marts.cohort_monthly_retention(t["orders"], t["customers"], cohort_ds), cohort_ds)
        built = daily_marts.build(ctx, sold, t["orders"], t["payments"], reported)
        written |= side_by_side({name: partial(daily_marts.replace_range, ctx, name, mart, reported[name]) if name in reported
                                 else partial(ctx.store.replace, f"gold/{name}", mart) for name, mart in built.items()})
    return _union([df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in written.items()])


def conform_core_load(spark, data_dir: str) -> DataFrame:
    return core_load(Context(spark, data_dir)).stats


def conform_dimension_load(spark, data_dir: str) -> DataFrame:
    return dimension_load(Context(spark, data_dir)).stats


def daily_batch_run(spark, data_dir: str) -> DataFrame:
    return daily_run(Context(spark, data_dir))
