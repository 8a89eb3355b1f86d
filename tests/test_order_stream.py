"""The continuously kept orders table; all orders in it are invented."""

from marketlake import schemas
from marketlake.sources.store import TableStore
from marketlake.streaming import order_upsert
from tests.builders import at, raw


def test_late_and_replayed_loads_keep_the_latest_row_and_each_bucket_is_one_file(spark, warehouse, tmp_path):
    def load(day, status):
        rows = [dict(order_id=f"o{n}", customer_id="c", order_status=status, order_purchase_timestamp="2024-01-01 08:00:00", _ingested_at=at(day)) for n in range(300)]
        raw(spark, schemas.ORDERS, rows).repartition(6).write.mode("append").parquet(f"{tmp_path}/orders")

    store = TableStore(spark, warehouse)
    for day, status in ((2, "shipped"), (1, "created"), (2, "shipped"), (3, "delivered")):
        load(day, status)
        source = spark.readStream.schema(schemas.ORDERS.raw_schema()).parquet(f"{tmp_path}/orders")
        for stream in order_upsert.start_order_upsert(spark, source, store, f"{tmp_path}/checkpoint"):
            stream.awaitTermination()
        found = {tuple(r) for r in order_upsert.stored_orders(store).select("order_id", "order_status").collect()}
        assert found == {(f"o{n}", "delivered" if day == 3 else "shipped") for n in range(300)}
    stored = store.read(order_upsert.TABLE)
    assert len(stored.inputFiles()) == stored.select("_bucket").distinct().count()
