"""Audit ledgers: quarantine rows, load watermarks and lineage edges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.conform import REASONS
from marketlake.schemas import Entity

QUARANTINE_COLUMNS = ("src_table", "ds_utc", "_batch_id", "reason", "payload")


def quarantine_rows(checked: DataFrame, entity: Entity) -> DataFrame:
    """Rows with failed rules as ``(src_table, ds_utc, _batch_id, reason, payload)``.

    ``checked`` is the output of ``conform.with_reasons``. The payload keeps
    every source column, NULL as JSON null.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in entity.columns]), {"ignoreNullFields": "false"})
    return checked.where(F.col(REASONS) != "").select(
        F.lit(entity.raw_table).alias("src_table"), F.to_date("_ingested_at").alias("ds_utc"), "_batch_id",
        F.col(REASONS).alias("reason"), payload.alias("payload"))


def row_text(columns) -> Column:
    """Row text for checksums: each value as ``length:value``, NULL as '-', joined by '|'."""
    return F.concat_ws("|", *[
        F.when(F.col(c).isNull(), F.lit("-")).otherwise(F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)))
        for c in columns])


def row_checksum(columns) -> Column:
    """Integer value of the first 15 hex digits of md5 of the row text."""
    return F.conv(F.substring(F.md5(row_text(columns)), 1, 15), 16, 10).cast("decimal(38,0)")


def _ledger(df: DataFrame, entity: Entity, layer: str) -> DataFrame:
    return (df.select(F.to_date("_ingested_at").alias("ds_utc"), row_checksum(entity.columns).alias("h"))
            .groupBy("ds_utc").agg(F.count(F.lit(1)).alias("row_count"), F.sum("h").cast("decimal(38,0)").alias("checksum"))
            .select(F.lit(layer).alias("layer"), F.lit(entity.name).alias("entity"), "ds_utc", "row_count", "checksum"))


def load_watermarks(raw: Mapping[str, DataFrame], kept_raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts and order-independent checksums per layer, entity and load date.

    ``kept_raw`` holds, per entity, the raw rows the conform step keeps (one
    per key), dated by their own ``_ingested_at``.
    """
    frames = []
    for e in schemas.ALL:
        frames.append(_ledger(raw[e.name], e, "raw"))
        frames.append(_ledger(kept_raw[e.name], e, "ods"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Declared inputs of each table the daily run writes: (target, [sources]).
DAILY_RUN_EDGES = (
    *[(("ods", e.name), [("raw", e.raw_table)]) for e in schemas.ALL],
    (("fact", "order_item"), [("ods", "order_items"), ("ods", "orders"), ("ods", "reviews"), ("ods", "payments")]),
    (("gold", "kpi_daily"), [("fact", "order_item"), ("ods", "orders")]),
    (("gold", "cohort_monthly_retention"), [("ods", "orders"), ("ods", "customers")]),
    (("gold", "funnel_daily"), [("ods", "orders")]),
    (("gold", "payment_mix_daily"), [("ods", "payments"), ("ods", "orders")]),
    (("gold", "payment_approval_daily"), [("ods", "orders")]),
    (("gold", "delay_top_seller_daily"), [("fact", "order_item")]),
)


def lineage_edges(spark: SparkSession, ds, edges=DAILY_RUN_EDGES) -> DataFrame:
    """One row per source-to-target edge of a run on ``ds``."""
    rows = [(ts, tt, ss, st) for (ts, tt), sources in edges for ss, st in sources]
    df = spark.createDataFrame(rows, "target_schema string, target_table string, source_schema string, source_table string")
    return df.withColumn("ds_utc", F.lit(ds).cast("date"))
