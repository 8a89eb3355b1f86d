"""Order- and person-level business measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.casts import MONEY_TYPE
from marketlake.functions.dates import utc_day

FEATURES_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")


def order_totals(items: DataFrame, quantity: str | None = None) -> DataFrame:
    """Billed total per order: sum of (price + freight) x quantity, quantity 1 when absent.

    An item with either part NULL adds nothing; NULL when no item has both.
    """
    qty = F.col(quantity) if quantity else F.lit(1)
    line = (F.col("price") + F.col("freight_value")) * qty
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum(line).cast(MONEY_TYPE).alias("total")))


def delivery_duration(orders: DataFrame) -> DataFrame:
    """Whole elapsed days (floor of seconds / 86400, not a date difference) and hours."""
    secs = F.unix_seconds(F.col("delivered_customer_ts")) - F.unix_seconds(F.col("order_purchase_ts"))
    return (orders.where(F.col("order_purchase_ts").isNotNull() & F.col("delivered_customer_ts").isNotNull())
            .select("order_id", F.floor(secs / F.lit(86400)).cast("long").alias("days"),
                    (secs.cast("double") / 3600.0).alias("hours")))


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their person (customer_unique_id); NULL persons left out."""
    return (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
            .where(F.col("customer_unique_id").isNotNull()))


def _order_spend(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("spend"))


# Segment bounds, inclusive: VIP at 10 orders or 1000 spent, Regular at 3 or 200.
VIP_ORDERS, VIP_SPEND = 10, 1000
REGULAR_ORDERS, REGULAR_SPEND = 3, 200


def segment_of(orders: F.Column, spend: F.Column) -> F.Column:
    return (F.when((orders >= VIP_ORDERS) | (spend >= VIP_SPEND), F.lit("VIP"))
            .when((orders >= REGULAR_ORDERS) | (spend >= REGULAR_SPEND), F.lit("Regular"))
            .otherwise(F.lit("New")))


def customer_segments(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Label each person New, Regular or VIP by distinct orders and spend (all statuses)."""
    po = person_orders(orders.select("order_id", "customer_id"), customers)
    per_order = po.join(_order_spend(items), "order_id", "left")
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_TYPE).alias("spend"))
    return per_person.select("customer_unique_id", F.col("orders").cast("long"), "spend",
                             segment_of(F.col("orders"), F.col("spend")).alias("segment"))


def customer_features(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                      as_of=FEATURES_AS_OF) -> DataFrame:
    """Per person, over purchases before ``as_of``: recency, frequency, spend, lateness, payment mix.

    Reduced to one row per order first (orders are unique per order_id and
    items and payments are pre-aggregated per order), then to one per person.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    po = (person_orders(orders, customers)
          .where(F.col("order_purchase_ts").isNotNull() & (F.col("order_purchase_ts") < as_of_ts)))
    pay_cols = [F.sum(F.when(F.col("payment_type") == t, F.col("payment_value"))).alias(f"pay_{t}")
                for t in PAYMENT_TYPES]
    pay = payments.groupBy("order_id").agg(F.sum("payment_value").alias("pay_total"), *pay_cols)
    both = F.col("delivered_customer_ts").isNotNull() & F.col("estimated_delivery_ts").isNotNull()
    per_order = (po.select("order_id", "customer_unique_id", "order_purchase_ts",
                           F.when(both, F.col("delivered_customer_ts") > F.col("estimated_delivery_ts")).alias("late"))
                 .join(_order_spend(items), "order_id", "left")
                 .join(pay, "order_id", "left"))
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.max("order_purchase_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_TYPE).alias("monetary"),
        F.count_if(F.col("late")).alias("n_late"), F.count("late").alias("n_late_base"),
        F.sum("pay_total").alias("pay_total"),
        *[F.sum(f"pay_{t}").alias(f"pay_{t}") for t in PAYMENT_TYPES])
    total = F.col("pay_total")
    shares = [F.when(total != 0, F.coalesce(F.col(f"pay_{t}"), F.lit(0)).cast("double") / total.cast("double"))
              .alias(f"{t}_share") for t in PAYMENT_TYPES]
    return per_person.select(
        "customer_unique_id",
        F.datediff(F.lit(as_of).cast("timestamp").cast("date"), utc_day(F.col("last_ts"))).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"), "monetary",
        F.when(F.col("n_late_base") > 0, F.col("n_late").cast("double") / F.col("n_late_base").cast("double")).alias("late_share"),
        *shares)


def order_payment_mismatch(orders: DataFrame, items: DataFrame, payments: DataFrame, pct: float = 10.0) -> DataFrame:
    """Orders whose payments differ from their billed item total by more than ``pct`` percent."""
    billed = order_totals(items).where(F.col("total").isNotNull()).select("order_id", F.col("total").alias("billed"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    j = (orders.select("order_id").join(billed, "order_id", "inner").join(paid, "order_id", "left")
         .withColumn("paid", F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY_TYPE))
         .where(F.col("billed") > 0))
    err = F.lit(100.0) * F.abs(F.col("paid") - F.col("billed")).cast("double") / F.col("billed").cast("double")
    # Decide on exact decimals: 100 x |paid - billed| > pct x billed.
    over = F.abs(F.col("paid") - F.col("billed")) * F.lit(100) > F.col("billed") * F.lit(pct)
    return j.where(over).select("order_id", "billed", "paid", err.alias("error_pct"))
