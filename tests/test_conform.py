"""Conform rules on small made-up rows: drops, casts, quarantine reasons and the latest-row pick."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import audit, conform

from .builders import at, raw


def test_item_ids_drop_cast_and_collide(spark):
    rows = [
        dict(order_id="o", order_item_id="007", price="1.005", freight_value="1e3", _ingested_at=at(0)),
        dict(order_id="o", order_item_id="7", price="2.00", freight_value="0", _ingested_at=at(1)),
        dict(order_id="o", order_item_id=" 2", price="1.00"),
        dict(order_id="o", order_item_id="3\n", price="1.00"),
        dict(order_id="o", order_item_id="-1", price="1.00"),
        dict(order_id="o", order_item_id="1.0", price="1.00"),
        dict(order_id="o", order_item_id="99999999999", price="1.00"),
        dict(order_id="o", order_item_id="4", price="12,90"),
        dict(order_id=None, order_item_id="5", price="1.00"),
    ]
    df = raw(spark, schemas.ORDER_ITEMS, rows)
    parts = conform.conform_parts(df, schemas.ORDER_ITEMS)
    kept = {r["order_item_id"]: r for r in parts.conformed.collect()}
    assert set(kept) == {7}
    assert kept[7]["price"] == Decimal("2.00")  # '7' is ingested later than '007'; both are item 7
    reasons = sorted(r[conform.REASONS] for r in parts.quarantined.collect())
    assert reasons == ["cast:order_item_id", "cast:price"]
    assert parts.checked.count() == 4  # ' 2', '3\n', '-1', '1.0' and the NULL order are dropped


def test_money_rounds_half_away_from_zero(spark):
    rows = [dict(order_id=f"o{i}", order_item_id="1", price=p) for i, p in enumerate(["1.005", "-1.005", "1e3", " 5.5 "])]
    got = [r["price"] for r in conform.conform_order_items(raw(spark, schemas.ORDER_ITEMS, rows)).orderBy("order_id").collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1000.00"), Decimal("5.50")]


def test_timestamps_must_be_real_instants(spark):
    vals = ["2024-02-30 10:00:00", "31/12/2023 18:20", "NaT", "2024-01-05", "2024-01-05 10:00:00", ""]
    rows = [dict(order_id=str(i), customer_id="c", order_status="delivered", order_purchase_timestamp=v)
            for i, v in enumerate(vals)]
    parts = conform.conform_parts(raw(spark, schemas.ORDERS, rows), schemas.ORDERS)
    bad = sorted(r["order_id"] for r in parts.quarantined.collect())
    assert bad == ["0", "1", "2"]
    ok = {r["order_id"]: r["order_purchase_ts"] for r in parts.conformed.collect()}
    assert ok["3"] == dt.datetime(2024, 1, 5, 0, 0)
    assert ok["4"] == dt.datetime(2024, 1, 5, 10, 0)
    assert ok["5"] is None


def test_latest_row_rule_ties_and_quarantine(spark):
    rows = [
        dict(order_id="a", customer_id="c1", order_status="shipped", _ingested_at=at(0)),
        dict(order_id="a", customer_id="c1", order_status="delivered", _ingested_at=at(1)),
        dict(order_id="a", customer_id="c1", order_status="Delivered", _ingested_at=at(1)),  # same load: greater text wins
        dict(order_id="a", customer_id="c1", order_status=None, _ingested_at=at(2)),  # quarantined, so never the latest
        dict(order_id="b", customer_id=None, order_status="x", _ingested_at=at(0)),
        dict(order_id="b", customer_id="c2", order_status="x", _ingested_at=at(0)),
        dict(order_id="", customer_id="c3", order_status="x", _ingested_at=at(0)),  # an empty key is a key
    ]
    got = {r["order_id"]: r for r in conform.conform_orders(raw(spark, schemas.ORDERS, rows)).collect()}
    assert got["a"]["order_status"] == "delivered"  # 'd' (0x64) sorts after 'D' (0x44)
    assert got["b"]["customer_id"] == "c2"
    assert "" in got


def test_payment_reasons_in_column_order(spark):
    rows = [
        dict(order_id="o1", payment_sequential="1", payment_value=""),
        dict(order_id="o2", payment_sequential="1", payment_value="abc"),
        dict(order_id="o3", payment_sequential="1", payment_value="-10.00"),
        dict(order_id="o4", payment_sequential="1", payment_installments="x", payment_value="-1"),
        dict(order_id="o5", payment_sequential="a", payment_value="1"),
    ]
    checked = conform.with_reasons(raw(spark, schemas.PAYMENTS, rows), schemas.PAYMENTS)
    got = {r["order_id"]: r[conform.REASONS] for r in checked.collect()}
    assert got == {"o1": "not_null:payment_value", "o2": "cast:payment_value", "o3": "check:payment_value",
                   "o4": "cast:payment_installments,check:payment_value"}


def test_quarantine_payload_keeps_nulls(spark):
    rows = [dict(seller_id="s", seller_zip_code_prefix=None, seller_city='a "quoted", city', seller_state="ZZZ")]
    checked = conform.with_reasons(raw(spark, schemas.SELLERS, rows), schemas.SELLERS)
    q = audit.quarantine_rows(checked, schemas.SELLERS).first()
    assert q["reason"] == "length:seller_state"
    import json
    assert json.loads(q["payload"]) == {"seller_id": "s", "seller_zip_code_prefix": None,
                                        "seller_city": 'a "quoted", city', "seller_state": "ZZZ"}


def test_geolocation_rounds_then_collapses(spark):
    rows = [
        dict(geolocation_zip_code_prefix="01000", geolocation_lat="-23.5000001", geolocation_lng="-46.1", _ingested_at=at(0)),
        dict(geolocation_zip_code_prefix="01000", geolocation_lat="-23.5000004", geolocation_lng="-46.1",
             geolocation_city="late", _ingested_at=at(1)),
        dict(geolocation_zip_code_prefix="01000", geolocation_lat=None, geolocation_lng="-46.1"),
    ]
    parts = conform.conform_parts(raw(spark, schemas.GEOLOCATION, rows), schemas.GEOLOCATION)
    got = parts.conformed.collect()
    assert len(got) == 1 and got[0]["city"] == "late" and got[0]["lat"] == Decimal("-23.500000")
    assert [r[conform.REASONS] for r in parts.quarantined.collect()] == ["not_null:geolocation_lat"]


def test_normalize_status_is_exact(spark):
    rows = [dict(order_id=str(i), customer_id="c", order_status=s)
            for i, s in enumerate(["delivered", "Delivered", "delivered ", "cancelled", "canceled", "shipped"])]
    got = {r["order_id"]: r["status_group"] for r in
           conform.normalize_status(conform.conform_orders(raw(spark, schemas.ORDERS, rows))).collect()}
    assert got == {"0": "delivered", "1": "other", "2": "other", "3": "other", "4": "canceled", "5": "shipped"}
