"""Dated runs that build on one another against full builds over the same rows."""

import datetime as dt
import hashlib

import pytest

from marketlake import schemas
from marketlake.operators import changes, quality
from marketlake.plans import catch_up, daily_marts, jobs, pipeline
from marketlake.plans.context import Context

from .builders import at, raw

TABLES = (jobs.FACT, *(f"gold/{name}" for name in daily_marts.GROUPS))


def write_raw(spark, folder, tables):
    for e in schemas.ALL:
        raw(spark, e, tables.get(e.name, [])).write.parquet(f"{folder}/{e.raw_table}.parquet")


def content(store, names=TABLES):
    return {name: sorted(str(tuple(r)) for r in store.read(name).select(sorted(store.read(name).columns)).collect()) for name in names}


def test_runs_follow_late_orders_corrections_and_reviews(spark, tmp_path):
    def order(name, day, purchase, status="delivered", delivered=""):
        return dict(order_id=name, customer_id=f"of-{name}", order_status=status, order_purchase_timestamp=purchase,
                    order_approved_at=purchase, order_delivered_customer_date=delivered, _ingested_at=at(day))

    def item(order_id, line, day, price="5.00", product="p"):
        return dict(order_id=order_id, order_item_id=line, product_id=product, seller_id="s", price=price, freight_value="1.00", _ingested_at=at(day))

    def review(name, order_id, score, day):
        return dict(review_id=name, order_id=order_id, review_score=score, review_creation_date="2024-01-03", review_answer_timestamp="2024-01-04 10:00:00", _ingested_at=at(day))

    write_raw(spark, tmp_path / "raw", {
        "orders": [order("a", 0, "2023-12-30 10:00:00", "created"), order("a", 2, "2023-12-31 10:00:00", delivered="2024-01-02 10:00:00"),
                   order("late", 3, "2024-01-01 08:00:00"), order("undated", 1, ""), order("bad", 1, "31/12/2023")],
        "order_items": [item("a", "1", 0), item("a", "2", 1, product=None), item("late", "1", 0), item("late", "1", 2, "7.00"), item("undated", "1", 1), item("never", "1", 1), item("a", "1", 3, "6.00")],
        "payments": [dict(order_id="a", payment_sequential="1", payment_type="voucher", payment_installments="1", payment_value="6.00", _ingested_at=at(2))],
        "reviews": [review("r", "a", "4", 1), review("r", "a", "", 2), review("q", "late", "", 0), review("q", "a", "2", 3)],
        "customers": [dict(customer_id="of-a", customer_unique_id="u", customer_state="SP", _ingested_at=at(0))],
    })
    ctx = Context(spark, str(tmp_path / "raw"), str(tmp_path / "runs"))
    days, reported = [dt.date(2024, 1, n) for n in (1, 2, 3, 4)], dict.fromkeys(daily_marts.REPORTED, (dt.date(2023, 12, 30), dt.date(2024, 1, 5)))
    held = []
    for n, day in enumerate(days):
        ds, since, loaded, changed, touched, waiting, sold = catch_up.run_date(ctx, day, reported)
        held.append(waiting)
        if n in (2, 3):
            full = Context(spark, ctx.data_dir, f"{tmp_path}/full-{n}")
            full.raw = ctx.before(at(n + 0.9)).raw
            pipeline.daily_run(full, at(n), day, reported)
            assert content(ctx.store) == content(full.store)
            assert sold == full.store.read(jobs.FACT).count()
            before, after = ctx.before(at(n - 0.1)), ctx.before(at(n + 0.9))
            states = [{name: c.conformed(name) for name in catch_up.ORDER_TABLES} for c in (before, after)]
            assert changed == changes.changed_orders(*states).count() and touched == changes.late_update_rebuild(*states).count()
    assert held == [1, 2, 2, 1]
    known = content(ctx.store, [*TABLES, catch_up.LOG, catch_up.CHANGES, "gold/cohort_monthly_retention", jobs.DQ_RESULTS])
    catch_up.run_date(ctx, days[-1], reported)
    assert content(ctx.store, known) == known
    assert ctx.store.read(jobs.DQ_RESULTS).select("checked_at").distinct().count() == 4
    with pytest.raises(ValueError, match="comes before"):
        catch_up.run_date(ctx, days[0], reported)


def test_a_run_that_was_cut_short_is_made_good(spark, tmp_path, monkeypatch):
    order = dict(order_id="a", customer_id="c", order_status="delivered", order_purchase_timestamp="2024-01-01 10:00:00")
    item = dict(order_id="a", order_item_id="1", product_id="p", seller_id="s", price="1", freight_value="1")
    write_raw(spark, tmp_path / "raw", {"orders": [order | {"_ingested_at": at(0)}, order | {"order_purchase_timestamp": "2024-01-02 10:00:00", "_ingested_at": at(1)}], "order_items": [item]})
    ctx = Context(spark, str(tmp_path / "raw"), str(tmp_path / "runs"))
    catch_up.run_date(ctx, dt.date(2024, 1, 1))
    with monkeypatch.context() as broken:
        broken.setattr(catch_up, "_update_fact_and_marts", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catch_up.run_date(ctx, dt.date(2024, 1, 2))
    assert catch_up.run_date(ctx, dt.date(2024, 1, 3))[3] == 0
    assert [r["ds_utc"] for r in ctx.store.read(jobs.FACT).collect()] == [dt.date(2024, 1, 2)]
    placed = {r["ds_utc"].day for r in ctx.store.read("gold/funnel_daily").where("placed = 1").collect()}
    assert placed == {2}


def test_mart_days_outside_a_run_stay(spark, tmp_path):
    def order(name, day, purchase):
        return dict(order_id=name, customer_id="c", order_status="delivered", order_purchase_timestamp=purchase, order_approved_at=purchase, _ingested_at=at(day))

    write_raw(spark, tmp_path / "raw", {
        "orders": [order("a", 0, "2025-01-02 10:00:00"), order("b", 1, "2025-01-03 10:00:00")],
        "order_items": [dict(order_id=o, order_item_id="1", product_id="p", seller_id="s", price="1", freight_value="1") for o in "ab"]})
    ctx = Context(spark, str(tmp_path / "raw"), str(tmp_path / "stored"))
    for day in (dt.date(2025, 1, 2), dt.date(2025, 1, 3)):
        pipeline.daily_run(ctx, at(1), day, daily_marts.spanning([day]))
    for _ in range(2):
        kpis = {r["ds_utc"].day: r["orders"] for r in ctx.store.read("gold/kpi_daily").collect()}
        funnel = {r["ds_utc"].day: r["placed"] for r in ctx.store.read("gold/funnel_daily").collect()}
        assert kpis == funnel == {2: 1, 3: 1}
        jobs.rebuild_marts(ctx, [dt.date(2025, 1, 2)])


def test_stored_tables_stay_in_place_when_few_rows_arrive(spark, tmp_path, monkeypatch):
    def orders(day, numbers):
        return [dict(order_id=hashlib.md5(str(n).encode()).hexdigest(), customer_id="c", order_status="delivered", order_purchase_timestamp="2024-01-01 10:00:00", _ingested_at=at(day)) for n in numbers]

    write_raw(spark, tmp_path / "raw", {"orders": orders(0, range(5000)) + orders(1, [5000])})
    ctx, plans, find_changes = Context(spark, str(tmp_path / "raw"), str(tmp_path / "runs")), [], catch_up.find_changes

    def spy(store, arrived):
        known = store.read("ods/orders").join(arrived["orders"].select("order_id"), "order_id", "left_semi")
        plans.append(known._jdf.queryExecution().executedPlan().toString())
        return find_changes(store, arrived)

    catch_up.run_date(ctx, dt.date(2024, 1, 1))
    monkeypatch.setattr(catch_up, "find_changes", spy)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        assert catch_up.run_date(ctx, dt.date(2024, 1, 2))[3] == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plans[0]
    tables = [ctx.store.read(f"ods/{name}") for name in ("orders", "order_items", "payments")]
    assert changes.differing(quality.order_sums(*tables), ctx.store.read(catch_up.SUMS)).isEmpty()
