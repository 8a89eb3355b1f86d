"""Fact, marts and checks over a sample of three invented orders, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import conform, fact, marts, quality

from .builders import at, raw, sample


@pytest.fixture()
def tables(spark):
    s = sample(spark)
    return {k: conform.conform(v, schemas.BY_NAME[k]) for k, v in s.items()} | {"raw_orders": s["orders"]}


def test_fact_repeats_last_payment_and_latest_review(tables):
    rows = fact.fact_order_item(tables["order_items"], tables["orders"], tables["reviews"], tables["payments"]).collect()
    got = {(r["order_id"], r["order_item_id"]): (r["payment_value"], r["review_score"]) for r in rows}
    assert got == {("early", 1): (Decimal("41.00"), 5), ("early", 2): (Decimal("41.00"), 5),
                   ("late", 1): (Decimal("47.25"), 1), ("void", 1): (Decimal("111.00"), None)}


def test_kpi_daily_weighs_items_of_delivered_orders(spark, tables):
    f = fact.fact_order_item(tables["order_items"], tables["orders"], tables["reviews"], tables["payments"])
    got = {r["ds_utc"].day: r for r in marts.kpi_daily(spark, f, tables["orders"], "2024-05-06", "2024-05-08").collect()}
    # Three items; the one without freight counts in everything but the money.
    assert (got[6]["orders"], got[6]["gmv"], got[6]["aov"]) == (2, Decimal("92.35"), Decimal("46.18"))
    assert got[6]["avg_delivery_days"] == pytest.approx((3.5 + 3.5 + 10) / 3)
    assert got[6]["avg_review"] == pytest.approx((5 + 5 + 1) / 3)
    assert got[6]["delay_rate"] == got[6]["negative_review_ratio"] == pytest.approx(1 / 3)
    for day in (7, 8):
        assert got[day]["orders"] == 0 and got[day]["gmv"] is None and got[day]["aov"] is None


def test_aov_rounds_half_up_exactly(spark):
    orders = conform.conform_orders(raw(spark, schemas.ORDERS, [
        dict(order_id="o", customer_id="c", order_status="delivered", order_purchase_timestamp="2024-01-01 10:00:00")]))
    items = conform.conform_order_items(raw(spark, schemas.ORDER_ITEMS, [
        dict(order_id="o", order_item_id="1", product_id="p", seller_id="s", price="1.00", freight_value="0"),
        dict(order_id="o", order_item_id="2", product_id="p", seller_id="s", price="1.01", freight_value="0"),
        dict(order_id="o", order_item_id="3", product_id="p", seller_id="s", price="5.00", freight_value=None)]))
    empty_rev = conform.conform_reviews(raw(spark, schemas.REVIEWS, []))
    empty_pay = conform.conform_payments(raw(spark, schemas.PAYMENTS, []))
    f = fact.fact_order_item(items, orders, empty_rev, empty_pay)
    row = marts.kpi_daily(spark, f, orders, "2024-01-01", "2024-01-01").first()
    assert row["aov"] == Decimal("1.01") and row["gmv"] == Decimal("2.01")


def test_funnel_and_approval_count_each_event_on_its_day(spark, tables):
    funnel = {r["ds_utc"].day: tuple(r)[1:] for r in marts.funnel_daily(spark, tables["orders"], "2024-05-06", "2024-05-09").collect()}
    assert funnel == {6: (2, 1, 0), 7: (0, 1, 0), 8: (1, 0, 0), 9: (0, 0, 1)}
    rates = marts.payment_approval_daily(spark, tables["orders"], "2024-05-06", "2024-05-08")
    assert {r["ds_utc"].day: r["approval_rate"] for r in rates.collect()} == {6: 1.0, 7: None, 8: 0.0}


def test_payment_mix_counts_each_part_of_a_split_payment(tables):
    mix = marts.payment_mix_daily(tables["payments"], tables["orders"]).collect()
    assert {(r["ds_utc"].day, r["payment_type"]): (r["orders"], r["amount"]) for r in mix} == {
        (6, "voucher"): (1, Decimal("20.00")), (6, "credit_card"): (1, Decimal("41.00")),
        (6, "boleto"): (1, Decimal("47.25")), (8, "credit_card"): (1, Decimal("111.00"))}


def test_payment_recon_literal_and_per_order(tables):
    lit = quality.dq_payment_recon(tables["orders"], tables["payments"], tables["order_items"], "literal").first()
    per = quality.dq_payment_recon(tables["orders"], tables["payments"], tables["order_items"], "per_order").first()
    # "early" has two payments and two items, so each of its sums counts twice in the joined form.
    paid, billed = 2 * 61.00 + 47.25 + 111.00, 2 * 45.10 + 47.25 + 111.00
    assert lit["actual"] == pytest.approx(100 * (paid - billed) / billed) and lit["status"] == "fail"
    assert per["actual"] == pytest.approx(100 * (219.25 - 203.35) / 203.35) and per["status"] == "pass"


def test_cohort_literal_and_sized(spark):
    orders = conform.conform_orders(raw(spark, schemas.ORDERS, [
        dict(order_id="1", customer_id="c1", order_status="delivered", order_purchase_timestamp="2024-01-05 10:00:00"),
        dict(order_id="2", customer_id="c2", order_status="delivered", order_purchase_timestamp="2024-01-06 10:00:00"),
        dict(order_id="3", customer_id="c3", order_status="delivered", order_purchase_timestamp="2024-02-06 10:00:00")]))
    customers = conform.conform_customers(raw(spark, schemas.CUSTOMERS, [
        dict(customer_id="c1", customer_unique_id="p1"), dict(customer_id="c2", customer_unique_id="p2"),
        dict(customer_id="c3", customer_unique_id="p1")]))
    lit = {(r["cohort_month"], r["active_month"]): r["retention"]
           for r in marts.cohort_monthly_retention(orders, customers, "2025-01-01").collect()}
    sized = {(r["cohort_month"], r["active_month"]): r["retention"]
             for r in marts.cohort_monthly_retention(orders, customers, "2025-01-01", "cohort_size").collect()}
    assert lit == {("2024-01", "2024-01"): 1.0, ("2024-01", "2024-02"): 1.0}
    assert sized == {("2024-01", "2024-01"): 1.0, ("2024-01", "2024-02"): 0.5}


def test_seller_delay_threshold(spark):
    def items(seller, n):
        return [dict(order_id=f"{seller}{i}", order_item_id="1", product_id="p", seller_id=seller, price="1", freight_value="1")
                for i in range(n)]
    orders = conform.conform_orders(raw(spark, schemas.ORDERS, [
        dict(order_id=f"{s}{i}", customer_id="c", order_status="delivered", order_purchase_timestamp="2024-01-01 10:00:00",
             order_delivered_customer_date="2024-01-09 00:00:00" if i % 2 else "",
             order_estimated_delivery_date="2024-01-08 00:00:00") for s, n in (("a", 9), ("b", 10)) for i in range(n)]))
    it = conform.conform_order_items(raw(spark, schemas.ORDER_ITEMS, items("a", 9) + items("b", 10)))
    f = fact.fact_order_item(it, orders, conform.conform_reviews(raw(spark, schemas.REVIEWS, [])),
                             conform.conform_payments(raw(spark, schemas.PAYMENTS, [])))
    rows = marts.delay_top_seller_daily(f).collect()
    assert [(r["seller_id"], r["orders"], r["delay_rate"]) for r in rows] == [("b", 10, 1.0)]


def test_freshness_boundary(spark):
    as_of = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    for hours, status in ((24, "pass"), (25, "fail")):
        df = raw(spark, schemas.ORDERS, [dict(order_id="o", _ingested_at=as_of - dt.timedelta(hours=hours))])
        assert quality.dq_freshness(df, as_of).first()["status"] == status
    empty = raw(spark, schemas.ORDERS, [])
    assert quality.dq_freshness(empty, as_of).first()["status"] == "fail"


def test_pk_unique_counts_keys_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "order_id string")
    assert quality.dq_pk_unique(df).first()["actual"] == 1.0


def test_checks_by_order_share_one_pass(spark):
    # Invented rows: an order that stands twice, items and payments without an order, and NULL ids.
    orders = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,), (None,)], "order_id string")
    items = spark.createDataFrame([("a", "3.00", "1.00"), ("a", "2.00", None), ("b", "5.50", "0.50"), ("x", "7.00", "1.00"), ("x", "1.00", "1.00"), (None, "9.00", "1.00")],
                                  "order_id string, price string, freight_value string")
    items = items.withColumns({c: F.col(c).cast("decimal(12,2)") for c in ("price", "freight_value")})
    payments = spark.createDataFrame([("a", "4.00"), ("a", "2.00"), ("c", "8.00"), ("x", "50.00"), (None, "60.00")], "order_id string, payment_value string")
    payments = payments.withColumn("payment_value", F.col("payment_value").cast("decimal(12,2)"))
    got = quality.order_checks(orders, items, payments)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 3  # orders, items and payments once each
    assert {r["check_name"]: r["actual"] for r in got.collect()} == {"pk_unique_orders": 2, "fk_items_orders": 3, "payments_items_recon": pytest.approx(100 * (32 - 22) / 22)}
    each = quality.dq_pk_unique(orders).union(quality.dq_fk_orphans(items, orders)).union(quality.dq_payment_recon(orders, payments, items))
    assert sorted(got.collect()) == sorted(each.collect())
