"""Small raw tables for tests; all orders, persons and sellers in them are invented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas

T0 = dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def at(days: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def raw(spark: SparkSession, entity: schemas.Entity, rows: list[dict]) -> DataFrame:
    """Rows as dicts of source columns, plus optional ``_batch_id`` and ``_ingested_at``."""
    data = []
    for r in rows:
        ingested = r.get("_ingested_at", T0)
        data.append(tuple(r.get(c) for c in entity.columns) + (r.get("_batch_id", f"b{ingested:%Y%m%d}"), ingested))
    return spark.createDataFrame(data, entity.raw_schema())


def sample(spark: SparkSession) -> dict[str, DataFrame]:
    """Three invented orders.

    "early" arrives in time, is paid in two parts and reviewed twice; one of
    its items, from another seller, has no freight. "late" comes after its
    estimated date. "void" was canceled before it was approved.
    """
    def order(name, status, purchase, approved="", delivered="", estimated=""):
        return dict(order_id=name, customer_id=f"of-{name}", order_status=status, order_purchase_timestamp=purchase,
                    order_approved_at=approved, order_delivered_customer_date=delivered,
                    order_estimated_delivery_date=estimated)

    def item(order_id, line, seller, price, freight):
        return dict(order_id=order_id, order_item_id=line, product_id=f"goods-{line}", seller_id=seller, price=price,
                    freight_value=freight)

    def payment(order_id, part, kind, value):
        return dict(order_id=order_id, payment_sequential=part, payment_type=kind, payment_installments="1",
                    payment_value=value)

    def review(name, order_id, score, answered):
        return dict(review_id=name, order_id=order_id, review_score=score, review_creation_date="2024-05-17",
                    review_answer_timestamp=answered)

    rows = dict(
        orders=[order("early", "delivered", "2024-05-06 08:00:00", "2024-05-06 08:20:00", "2024-05-09 20:00:00", "2024-05-15"),
                order("late", "delivered", "2024-05-06 18:00:00", "2024-05-07 01:00:00", "2024-05-16 18:00:00", "2024-05-14"),
                order("void", "canceled", "2024-05-08 12:00:00")],
        order_items=[item("early", "1", "north", "40.00", "5.10"), item("early", "2", "south", "15.90", None),
                     item("late", "1", "north", "40.00", "7.25"), item("void", "1", "south", "99.00", "12.00")],
        payments=[payment("early", "1", "voucher", "20.00"), payment("early", "2", "credit_card", "41.00"),
                  payment("late", "1", "boleto", "47.25"), payment("void", "1", "credit_card", "111.00")],
        reviews=[review("first", "early", "2", "2024-05-18 09:00:00"), review("second", "early", "5", "2024-05-19 09:00:00"),
                 review("only", "late", "1", "2024-05-18 10:00:00")])
    return {name: raw(spark, schemas.BY_NAME[name], r) for name, r in rows.items()}
