"""Constraint reports: row rules, uniqueness and foreign keys of the conformed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.conform import _rule_violated, kept_by_drop_filter, typed_value
from marketlake.operators.quality import orphan_count

# Row rules in report order: (entity, rule) pairs as the conformed tables declare them.
RULE_ORDER = (
    (schemas.ORDERS, schemas.ORDERS.rules),
    (schemas.PAYMENTS, schemas.PAYMENTS.rules),
    (schemas.REVIEWS, schemas.REVIEWS.rules),
    (schemas.PRODUCTS, schemas.PRODUCTS.rules),
    (schemas.SELLERS, schemas.SELLERS.rules),
    (schemas.GEOLOCATION, schemas.GEOLOCATION.rules),
)


def row_constraint_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows breaking each NOT NULL, CHECK and length rule, zeros included.

    Over rows that pass the drop filter; a failed cast counts as NULL. One
    aggregation per table evaluates all of its rules.
    """
    frames = []
    for entity, rules in RULE_ORDER:
        rows = kept_by_drop_filter(raw[entity.name], entity)
        aggs = [F.count_if(_rule_violated(r, typed_value(entity, r.column))).alias(f"r{i}")
                for i, r in enumerate(rules)]
        m = rows.agg(*aggs)
        frames.append(m.select(F.inline(F.array(*[
            F.struct(F.lit(entity.raw_table).alias("table_name"), F.lit(r.name).alias("rule"),
                     F.col(f"r{i}").cast("long").alias("violations"))
            for i, r in enumerate(rules)]))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unique_violations(reviews: DataFrame, column: str = "order_id", key: str = "review_id") -> DataFrame:
    """Rows whose non-NULL ``column`` value is shared with another row; NULLs never collide."""
    shared = (reviews.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("reviews_on_order")).where(F.col("reviews_on_order") > 1))
    return reviews.select(key, column).join(shared, column, "inner").select(key, column, "reviews_on_order")


# Foreign keys of the conformed tables: (child, column, parent, parent key).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def foreign_key_orphans(conformed: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent, per relation (zeros included)."""
    frames = [orphan_count(conformed[child], conformed[parent], col, pkey)
              .select(F.lit(f"{child}.{col}->{parent}").alias("relation"), "orphans")
              for child, col, parent, pkey in FOREIGN_KEYS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
