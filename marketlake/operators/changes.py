"""Change detection between two versions of the conformed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import utc_day

ORDER_CHILDREN = ("order_items", "payments", "reviews")


def differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other (NULL equals NULL), each once; both are shuffled once."""
    side = "_more_before"
    both = before.withColumn(side, F.lit(1)).unionByName(after.select(before.columns).withColumn(side, F.lit(-1)))
    return both.groupBy(before.columns).agg(F.sum(side).alias(side)).where(F.col(side) != 0).drop(side)


def _changed_ids(before: DataFrame, after: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys of rows that are new, gone or different (set difference; NULL equals NULL)."""
    return differing(before, after).select(key).where(F.col(key).isNotNull())


def changed_orders(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Order ids whose order row, or any item, payment or review row, differs."""
    ids = _changed_ids(before["orders"], after["orders"])
    for child in ORDER_CHILDREN:
        ids = ids.unionByName(_changed_ids(before[child], after[child]))
    return ids.distinct()


def late_update_rebuild(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Days whose marts must be rebuilt: purchase, approval and delivery dates of changed orders.

    Dates come from both the old and the new version of each changed order.
    """
    ids = changed_orders(before, after)
    cols = ("order_purchase_ts", "order_approved_ts", "delivered_customer_ts")
    versions = before["orders"].select("order_id", *cols).unionByName(after["orders"].select("order_id", *cols))
    touched = versions.join(ids, "order_id", "left_semi")
    days = touched.select(F.explode(F.array(*[utc_day(F.col(c)) for c in cols])).alias("ds_utc"))
    return days.where(F.col("ds_utc").isNotNull()).distinct()
