"""Keeping the conformed orders table current from the raw order stream.

The stored table is the stream's state: it keeps the winning raw row of each
order. Valid rows of a micro-batch are put beside the stored rows, and per order
the greatest ``(ingest time, source columns)`` struct stays. That maximum does not
depend on arrival order, so late loads, replayed loads and a micro-batch that is
repeated after a restart converge to the same winner. The table is partitioned by
a hash bucket of the order id, so a micro-batch rewrites only the buckets it
touches, each in one task. Invalid rows go to quarantine per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake import schemas
from marketlake.operators import audit, conform
from marketlake.sources.store import TableStore

ENTITY = schemas.ORDERS
BUCKETS = 64
TABLE = "ods/orders_stream"


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")


def merge_latest(store: TableStore, valid: DataFrame) -> None:
    """Replace stored orders by the valid rows that come after them, rewriting only the touched buckets."""
    rows = valid.select(*ENTITY.columns, "_batch_id", "_ingested_at").withColumn("_bucket", _bucket()).persist()
    touched = [r["_bucket"] for r in rows.select("_bucket").distinct().collect()]  # at most BUCKETS values
    if touched:
        content = rows
        if store.exists(TABLE):
            content = rows.unionByName(store.read(TABLE).where(F.col("_bucket").isin(*touched)))
        order_fields = ["_ingested_at", *ENTITY.columns, "_batch_id"]
        latest = content.repartition(BUCKETS, "_bucket").groupBy("_bucket", "order_id").agg(F.max(F.struct(*order_fields)).alias("_w"))
        store.replace_partitions(TABLE, latest.select(*[F.col(f"_w.{c}") for c in (*ENTITY.columns, "_batch_id", "_ingested_at")], "_bucket"),
                                 "_bucket", touched)
    rows.unpersist()


def start_order_upsert(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str,
                       quarantine: str = "quarantine_stream") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the upsert and quarantine streams over a streaming raw-orders DataFrame.

    ``source`` has the raw orders columns plus ``_batch_id`` and ``_ingested_at``.
    """
    checked = conform.with_reasons(source, ENTITY)
    valid = checked.where(F.col(conform.REASONS) == "").drop(conform.REASONS)
    upsert = (valid.writeStream.foreachBatch(lambda batch, _: merge_latest(store, batch))
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/upsert")
              .trigger(availableNow=True).start())

    def write_quarantine(batch: DataFrame, epoch_id: int) -> None:
        rows = audit.quarantine_rows(batch, ENTITY)
        store.replace_partitions(quarantine, rows.withColumn("_epoch", F.lit(epoch_id)), "_epoch", [str(epoch_id)])

    bad = (checked.where(F.col(conform.REASONS) != "").writeStream.foreachBatch(write_quarantine)
           .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
           .trigger(availableNow=True).start())
    return upsert, bad


def stored_orders(store: TableStore) -> DataFrame:
    """The conformed orders table as the stream has built it."""
    return conform.typed(store.read(TABLE), ENTITY)
