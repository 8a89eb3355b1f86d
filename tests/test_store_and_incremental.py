"""Versioned store, exact quartiles, type-2 merge and the incremental fact (small made-up rows)."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import changes, dimensions, merge, quality
from marketlake.plans.context import Context
from marketlake.plans import daily_marts, incremental, jobs, pipeline
from marketlake.sources.store import TableStore

from .builders import at, raw


def test_exact_quartiles_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.randint(-500, 500), rng.randint(0, 10**9), 42]) for _ in range(2001)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "c long")
    got = quality.exact_quartiles(df, "c")
    arr = np.array([v for v in values if v is not None], dtype=float)
    assert got == (np.quantile(arr, 0.25, method="linear"), np.quantile(arr, 0.75, method="linear"))
    assert quality.exact_quartiles(spark.createDataFrame([(None,)], "c long"), "c") is None


def test_store_replace_partitions_drops_empty_touched(spark, warehouse):
    store = TableStore(spark, warehouse)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, day string")
    store.replace("t", df, partition_by="day")
    store.replace_partitions("t", df.where("day = 'a'").withColumn("id", F.lit(10)), "day", ["a", "b"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(3, "c"), (10, "a")]


def test_store_refuses_rows_outside_the_replaced_partitions(spark, warehouse):
    store = TableStore(spark, warehouse)
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, day string")
    store.replace("t", df, partition_by="day")
    with pytest.raises(ValueError, match="not to be replaced"):
        store.replace_partitions("t", df, "day", ["a"])
    store.replace_partitions("t", df.where("day is null").withColumn("id", F.lit(20)), "day", [None])
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 20]


def test_upsert_is_idempotent_and_insert_ignore_keeps_first(spark, warehouse):
    store = TableStore(spark, warehouse)
    target = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    source = spark.createDataFrame([("k2", None), ("k3", 3)], "k string, v int")
    once = merge.upsert(target, source, "k")
    twice = merge.upsert(once, source, "k")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str) == \
        sorted([("k1", 1), ("k2", None), ("k3", 3)], key=str)
    assert sorted(map(tuple, merge.insert_ignore(target, source, "k").collect())) == [("k1", 1), ("k2", 2), ("k3", 3)]
    store.replace("m", target)
    store.upsert("m", source, "k")
    assert sorted(map(tuple, store.upsert("m", source, "k").collect()), key=str) == \
        sorted([("k1", 1), ("k2", None), ("k3", 3)], key=str)


def test_scd2_merge_equals_full_build(spark):
    e = schemas.SELLERS
    rows = [
        dict(seller_id="s1", seller_zip_code_prefix="1", seller_city="a", seller_state="SP", _ingested_at=at(0)),
        dict(seller_id="s1", seller_zip_code_prefix="1", seller_city="a", seller_state="SP", _ingested_at=at(1)),
        dict(seller_id="s1", seller_zip_code_prefix="2", seller_city="b", seller_state="SP", _ingested_at=at(2)),
        dict(seller_id="s1", seller_zip_code_prefix="2", seller_city="b", seller_state=None, _ingested_at=at(3)),
        dict(seller_id="s2", seller_zip_code_prefix="9", seller_city="z", seller_state="RJ", _ingested_at=at(1)),
        dict(seller_id="s1", seller_zip_code_prefix="1", seller_city="a", seller_state="SP", _ingested_at=at(4)),
    ]
    df = raw(spark, e, rows).select(*e.columns, "_ingested_at")
    tracked = ("seller_zip_code_prefix", "seller_city", "seller_state")
    full = dimensions.scd2_versions(df, "seller_id", e.columns, tracked)
    cut = at(2)
    early = dimensions.scd2_versions(df.where(F.col("_ingested_at") < cut), "seller_id", e.columns, tracked)
    merged = dimensions.scd2_merge(early, df.where(F.col("_ingested_at") >= cut), "seller_id", e.columns, tracked)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    s1 = full.where("seller_id = 's1'").orderBy("valid_from").collect()
    assert [r["seller_zip_code_prefix"] for r in s1] == ["1", "2", "2", "1"]
    assert [r["is_current"] for r in s1] == [False, False, False, True]


def _write_raw(spark, folder, tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{schemas.BY_NAME[name].raw_table}.parquet")


def test_fact_date_refresh_moves_changed_orders(spark, tmp_path):
    base = dict(customer_id="c", order_status="delivered")
    o1 = [dict(order_id="x", order_purchase_timestamp="2024-11-28 10:00:00", _ingested_at=at(0), **base),
          dict(order_id="y", order_purchase_timestamp="2024-11-29 10:00:00", _ingested_at=at(0), **base)]
    items = [dict(order_id=o, order_item_id="1", product_id="p", seller_id="s", price="1", freight_value="1")
             for o in ("x", "y")]
    empty = {n: raw(spark, schemas.BY_NAME[n], []) for n in schemas.BY_NAME}
    folder = str(tmp_path / "raw1")
    _write_raw(spark, folder, empty | {"orders": raw(spark, schemas.ORDERS, o1),
                                       "order_items": raw(spark, schemas.ORDER_ITEMS, items)})
    ctx = Context(spark, folder, str(tmp_path / "wh"))
    jobs.write_fact(ctx, jobs.fact_frame(ctx))
    # y's purchase date moves to 2024-11-30 in a later load; rebuilding 2024-11-29 moves it.
    o2 = o1 + [dict(order_id="y", order_purchase_timestamp="2024-11-30 09:00:00", _ingested_at=at(5), **base)]
    folder2 = str(tmp_path / "raw2")
    _write_raw(spark, folder2, empty | {"orders": raw(spark, schemas.ORDERS, o2),
                                        "order_items": raw(spark, schemas.ORDER_ITEMS, items)})
    ctx2 = Context(spark, folder2, str(tmp_path / "wh"))
    day_rows = incremental.refresh_fact_date(ctx2, dt.date(2024, 11, 29))
    assert day_rows.count() == 0
    stored = {r["order_id"]: r["ds_utc"] for r in ctx2.store.read(jobs.FACT).collect()}
    assert stored == {"x": dt.date(2024, 11, 28), "y": dt.date(2024, 11, 30)}


def test_fact_date_refresh_keeps_orders_without_purchase_time(spark, tmp_path):
    def order(name, purchase, day):
        return dict(order_id=name, customer_id="c", order_status="delivered", order_purchase_timestamp=purchase, _ingested_at=at(day))

    def item(name, line, seller="s"):
        return dict(order_id=name, order_item_id=line, product_id="p", seller_id=seller, price="1", freight_value="1")

    first = [order("gains", "", 0), order("loses", "2024-11-29 10:00:00", 0), order("undated", "", 0), order("other", "2024-11-28 10:00:00", 0)]
    later = [order("gains", "2024-11-29 12:00:00", 3), order("loses", "", 3)]
    items = [item(o["order_id"], "1") for o in first] + [item("gains", "2", None), item("other", "2", None)]
    empty = {n: raw(spark, schemas.BY_NAME[n], []) for n in schemas.BY_NAME}
    contexts = []
    for load, orders in enumerate((first, first + later)):
        _write_raw(spark, f"{tmp_path}/{load}", empty | {"orders": raw(spark, schemas.ORDERS, orders), "order_items": raw(spark, schemas.ORDER_ITEMS, items)})
        contexts.append(Context(spark, f"{tmp_path}/{load}", f"{tmp_path}/stored"))
    jobs.write_fact(contexts[0], jobs.fact_frame(contexts[0]))
    for _ in range(2):
        incremental.refresh_fact_date(contexts[1], dt.date(2024, 11, 29))
    rebuilt = Context(spark, f"{tmp_path}/1", f"{tmp_path}/fresh")
    jobs.write_fact(rebuilt, jobs.fact_frame(rebuilt))
    for table in (jobs.FACT, "quarantine"):
        stored, full = (sorted(map(str, c.store.read(table).select(*rebuilt.store.read(table).columns).collect())) for c in (contexts[1], rebuilt))
        assert stored == full
    assert rebuilt.store.read("quarantine").count() == 2


def test_address_history_is_merged_again_without_change(spark, tmp_path):
    def seller(name, city, day):
        return dict(seller_id=name, seller_zip_code_prefix="1", seller_city=city, seller_state="SP", _ingested_at=at(day))

    first = [seller("moves", "a", 0), seller("stays", "a", 0), seller("stays", "a", 2)]
    later = [seller("moves", "b", 4), seller("new", "c", 5), seller("stays", "a", 6)]
    for load, rows in enumerate((first, first + later)):
        _write_raw(spark, f"{tmp_path}/{load}", {"sellers": raw(spark, schemas.SELLERS, rows)})
        ctx = Context(spark, f"{tmp_path}/{load}", f"{tmp_path}/stored")
        for _ in range(2):
            merged = jobs.merge_address_history(ctx, "sellers")
        assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.address_versions(ctx, "sellers").select(merged.columns).collect()))
    assert merged.count() == 4


def test_late_days_are_rebuilt_in_fact_and_marts(spark, tmp_path):
    def order(name, purchase, day, delivered=""):
        return dict(order_id=name, customer_id="c", order_status="delivered", order_purchase_timestamp=purchase,
                    order_delivered_customer_date=delivered, _ingested_at=at(day))

    def payment(name, kind, day):
        return dict(order_id=name, payment_sequential="1", payment_type=kind, payment_installments="1", payment_value="2", _ingested_at=at(day))

    orders = [order("same", "2024-05-01 10:00:00", 0), order("moves", "2024-05-02 10:00:00", 0), order("undated", "", 0),
              order("moves", "2024-05-04 10:00:00", 9, "2024-05-06 10:00:00"), order("undated", "2024-05-05 10:00:00", 9)]
    names = ("same", "moves", "undated")
    items = [dict(order_id=name, order_item_id="1", product_id="p", seller_id="s", price="1", freight_value="1") for name in names]
    payments = [payment(name, "voucher", 0) for name in names] + [payment("same", "boleto", 9)]
    empty = {n: raw(spark, schemas.BY_NAME[n], []) for n in schemas.BY_NAME}
    _write_raw(spark, str(tmp_path / "raw"), empty | {
        "orders": raw(spark, schemas.ORDERS, orders), "order_items": raw(spark, schemas.ORDER_ITEMS, items),
        "payments": raw(spark, schemas.PAYMENTS, payments)})
    rows = {r["ds_utc"].day: r for r in incremental.fact_rebuild_days(spark, str(tmp_path / "raw"), at(5)).collect()}
    assert {day: r["fact_rows"] for day, r in rows.items()} == {1: 1, 2: 0, 4: 1, 5: 1, 6: 0}
    assert [rows[day]["placed"] for day in (1, 2, 4, 5)] == [1, 0, 1, 1] and rows[6]["delivered"] == 1
    assert rows[2]["paid"] is None and rows[4]["paid"] == 2


def test_orders_with_late_rows_decide_the_late_days(spark, tmp_path):
    def review(name, order_id, score, day):
        return dict(review_id=name, order_id=order_id, review_score=score, _ingested_at=at(day))

    orders = [dict(order_id=name, customer_id="c", order_status="delivered", order_purchase_timestamp=f"2024-05-0{n} 10:00:00", _ingested_at=at(0))
              for n, name in enumerate(("quiet", "left", "joined", "repeated"), 1)]
    reviews = [review("moves", "left", "5", 0), review("moves", "joined", "5", 9), review("stays", "quiet", "4", 0),
               review("again", "repeated", "3", 0), review("again", "repeated", "3", 9)]
    empty = {n: raw(spark, schemas.BY_NAME[n], []) for n in schemas.BY_NAME}
    _write_raw(spark, str(tmp_path / "raw"), empty | {"orders": raw(spark, schemas.ORDERS, orders), "reviews": raw(spark, schemas.REVIEWS, reviews)})
    ctx = Context(spark, str(tmp_path / "raw"), str(tmp_path / "wh"))
    late = ctx.orders_since(at(5))
    assert {r["order_id"] for r in late.collect()} == {"left", "joined", "repeated"}
    assert ctx.of_orders(late).conformed("orders").count() == 3
    assert sorted(d.day for d in jobs.late_days(ctx, at(5))) == [2, 3]
    assert {r["order_id"] for r in ctx.orders_on([dt.date(2024, 5, 1)]).collect()} == {"quiet"}


def test_daily_run_holds_items_until_their_order_arrives(spark, tmp_path):
    def order(name, day):
        return dict(order_id=name, customer_id="c", order_status="delivered", order_purchase_timestamp="2025-01-02 10:00:00", _ingested_at=at(day))

    items = [dict(order_id=name, order_item_id="1", product_id="p", seller_id="s", price="1", freight_value="1") for name in ("known", "late")]
    empty = {n: raw(spark, schemas.BY_NAME[n], []) for n in schemas.BY_NAME}
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 3)]
    for load, orders in enumerate(([order("known", 0)], [order("known", 0), order("late", 1)])):
        _write_raw(spark, f"{tmp_path}/{load}", empty | {"orders": raw(spark, schemas.ORDERS, orders), "order_items": raw(spark, schemas.ORDER_ITEMS, items)})
        ctx = Context(spark, f"{tmp_path}/{load}", f"{tmp_path}/stored")
        written = {r["table_name"]: r["rows"] for r in pipeline.daily_run(ctx, at(load), days[0], daily_marts.spanning(days)).collect()}
        assert len(written) == 16 and written["fact_order_item"] == written["conform_order_items"] == load + 1
        assert ctx.store.read("quarantine").where("src_table = 'ods.order_items'").count() == 1 - load
    assert ctx.store.read("gold/kpi_daily").where("orders = 2").count() == 1
    assert ctx.store.read(jobs.DQ_RESULTS).select("checked_at").distinct().count() == 2


def _files(store, name):
    return {f"{token}/{piece}" for token, part in store.manifest(name)["parts"].items() for piece in part["live"]}


def test_a_small_merge_leaves_most_files_as_they_are(spark, warehouse):
    store = TableStore(spark, warehouse)
    target = spark.range(2000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    store.replace("t", target.repartition(20, "k"))
    before = _files(store, "t")
    source = spark.createDataFrame([(7, "new"), (5000, "new")], "k long, v string")
    merged = store.upsert("t", source, "k", gone=spark.createDataFrame([(8,)], "k long"))
    expected = merge.upsert(target.where("k != 8"), source, "k")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))
    assert len(before & _files(store, "t")) >= 18
    kept = _files(store, "t")
    assert store.insert_new("t", source.union(spark.createDataFrame([(6000, "new")], "k long, v string")), "k").count() == 2001
    assert kept < _files(store, "t")


def test_a_table_gains_columns_and_replaces_pieces_of_a_partition(spark, warehouse):
    store = TableStore(spark, warehouse)
    rows = spark.createDataFrame([("a/1", "x{1}", 1), ("a/1", None, 2), ("b=%", "y", 3)], "day string, file string, n int")
    store.replace_partitions("t", rows, ["day", "file"], [("a/1", "x{1}"), ("a/1", None), ("b=%", "y")])
    wider = spark.createDataFrame([("a/1", None, 20, "web")], "day string, file string, n int, channel string")
    stored = store.replace_partitions("t", wider, ["day", "file"], [("a/1", None)])
    assert stored.columns == ["day", "file", "n", "channel"]
    assert sorted((r["n"], r["day"], r["channel"]) for r in stored.collect()) == [(1, "a/1", None), (3, "b=%", None), (20, "a/1", "web")]


def test_differing_rows_count_copies_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (3, "b")], "id int, v string")
    after = spark.createDataFrame([("a", 2), (None, 1), ("c", 3)], "v string, id int")
    found = changes.differing(before, after).collect()
    assert sorted(map(tuple, found)) == [(2, "a"), (3, "b"), (3, "c")]


def test_written_tables_take_little_space(spark, warehouse):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))  # 32 hexadecimal digits hold 16 bytes
    files = TableStore(spark, warehouse).replace("ids", ids.coalesce(1)).inputFiles()
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in files) < 20_000 * 20
