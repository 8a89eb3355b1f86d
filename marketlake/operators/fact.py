"""The item-level sales fact and its per-order lookups.

All joins are on ``order_id``; the per-order lookups (latest payment, chosen
review) are aggregated first, so each join meets at most one row per order and
the plan shuffles the big inputs once, on ``order_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored

FACT_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                "order_purchase_ts", "delivered_customer_ts", "estimated_delivery_ts",
                "review_score", "payment_value", "payment_type")


def latest_payment(payments: DataFrame) -> DataFrame:
    """Per order, the payment with the highest sequence number (10 beats 2)."""
    return (payments.groupBy("order_id")
            .agg(F.max(F.struct("payment_sequential", "payment_value", "payment_type")).alias("p"))
            .select("order_id", "p.payment_sequential", "p.payment_value", "p.payment_type"))


def order_review(reviews: DataFrame) -> DataFrame:
    """Per order, the review with the latest answer, then creation, then greatest id.

    NULL times rank lowest. Reviews without an order id are left out.
    """
    return (reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max(F.struct("review_answer_ts", "review_creation_ts", "review_id", "review_score")).alias("r"))
            .select("order_id", "r.review_score"))


@dataclass
class FactParts:
    joined: DataFrame  # items with what belongs to their order

    @property
    def fact(self) -> DataFrame:
        """The fact rows."""
        return self.joined.where(self._complete())

    @property
    def quarantined(self) -> DataFrame:
        """Joined items lacking a product or seller id."""
        return self.joined.where(~self._complete())

    @staticmethod
    def _complete() -> Column:
        return F.col("product_id").isNotNull() & F.col("seller_id").isNotNull()

    def stored(self) -> FactParts:
        """The same parts from rows written once, for jobs that use them several times."""
        return FactParts(stored(self.joined))


def fact_parts(items: DataFrame, orders: DataFrame, reviews: DataFrame, payments: DataFrame,
               extra_order_columns: tuple[str, ...] = ()) -> FactParts:
    """Items of conformed orders with order times, chosen review and last payment.

    No status filter. The last payment repeats on every item of its order, so
    it must never be summed over items. ``extra_order_columns`` (such as
    ``order_status``) ride along from the same join, so a mart that filters
    on them needs no second pass over the orders.
    """
    order_cols = orders.select("order_id", "order_purchase_ts", "delivered_customer_ts", "estimated_delivery_ts",
                               *extra_order_columns)
    joined = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
              .join(order_cols, "order_id", "inner")
              .join(order_review(reviews), "order_id", "left")
              .join(latest_payment(payments).drop("payment_sequential"), "order_id", "left")
              .select(*FACT_COLUMNS, *extra_order_columns))
    return FactParts(joined)


def fact_order_item(items: DataFrame, orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    return fact_parts(items, orders, reviews, payments).fact
