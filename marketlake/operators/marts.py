"""Daily marts over the fact and the conformed tables.

Every mart takes a ``(start, end)`` range of purchase days; a single day is
``start == end``. Marts that report every calendar day (kpi, funnel, approval)
left-join their per-day aggregate to a date spine, so an empty day still has
a row. Aggregations run in two levels where a distinct count is needed: first
per order (the input is already partitioned by ``order_id`` after the fact's
joins), then per day, which Spark combines map-side before a tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.casts import MONEY_TYPE
from marketlake.functions.dates import date_spine, in_range, utc_day
from marketlake.functions.money import mean_cents_half_up, to_cents

KPI_COLUMNS = ("ds_utc", "orders", "gmv", "aov", "avg_delivery_days", "delay_rate", "avg_review",
               "negative_review_ratio")


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def _delivered_items(fact: DataFrame, orders: DataFrame | None, start, end) -> DataFrame:
    """Fact items of orders whose status is exactly 'delivered'.

    With ``orders`` None the fact must carry ``order_status`` from its own
    join; otherwise the fact is semi-joined to the delivered orders.
    """
    if orders is None:
        rows = fact.where(F.col("order_status") == F.lit("delivered"))
    else:
        delivered = orders.where(F.col("order_status") == F.lit("delivered")).select("order_id")
        rows = fact.join(delivered, "order_id", "left_semi")
    return (rows
            .withColumn("ds_utc", utc_day(F.col("order_purchase_ts")))
            .where(in_range(F.col("ds_utc"), start, end)))


def _item_measures(df: DataFrame) -> DataFrame:
    line = F.col("price") + F.col("freight_value")
    secs = F.unix_seconds(F.col("delivered_customer_ts")) - F.unix_seconds(F.col("order_purchase_ts"))
    late = F.col("delivered_customer_ts") > F.col("estimated_delivery_ts")
    score = F.col("review_score")
    return df.select(
        "ds_utc", "order_id",
        line.alias("line"), to_cents(line).alias("line_cents"), secs.alias("secs"), late.alias("late"),
        F.when(score.isNotNull() & (score != 0), score).alias("rated"),
        (F.coalesce(score, F.lit(5)) <= 2).alias("negative"),
    )


def _finish_kpi(spark: SparkSession, per_day: DataFrame, start, end) -> DataFrame:
    spine = date_spine(spark, start, end)
    return (spine.join(per_day, "ds_utc", "left")
            .select(
                "ds_utc",
                F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
                F.col("gmv").cast(MONEY_TYPE).alias("gmv"),
                mean_cents_half_up(F.col("cents_sum"), F.col("n_line")).alias("aov"),
                F.when(F.col("n_secs") > 0,
                       F.col("secs_sum").cast("double") / (F.col("n_secs").cast("double") * 86400.0))
                .alias("avg_delivery_days"),
                _ratio(F.col("n_late"), F.col("n_late_base")).alias("delay_rate"),
                _ratio(F.col("rated_sum"), F.col("n_rated")).alias("avg_review"),
                _ratio(F.col("n_negative"), F.col("n_units")).alias("negative_review_ratio"),
            ))


def kpi_daily(spark: SparkSession, fact: DataFrame, orders: DataFrame | None,
              start, end) -> DataFrame:
    """Sales, delivery, lateness and review measures by purchase day, per item.

    Over items of orders whose status is exactly 'delivered'. Means and rates
    weigh every item once (an order with three items counts three times).
    """
    m = _item_measures(_delivered_items(fact, orders, start, end))
    per_order = m.groupBy("ds_utc", "order_id").agg(
        F.sum("line").alias("gmv"),
        F.sum("line_cents").alias("cents_sum"), F.count("line").alias("n_line"),
        F.sum("secs").alias("secs_sum"), F.count("secs").alias("n_secs"),
        F.count_if(F.col("late")).alias("n_late"), F.count("late").alias("n_late_base"),
        F.sum("rated").alias("rated_sum"), F.count("rated").alias("n_rated"),
        F.count_if(F.col("negative")).alias("n_negative"), F.count(F.lit(1)).alias("n_units"),
    )
    per_day = per_order.groupBy("ds_utc").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).alias(c) for c in ("gmv", "cents_sum", "n_line", "secs_sum", "n_secs", "n_late",
                                      "n_late_base", "rated_sum", "n_rated", "n_negative", "n_units")],
    )
    return _finish_kpi(spark, per_day, start, end)


def kpi_daily_per_order(spark: SparkSession, fact: DataFrame, orders: DataFrame | None,
                        start, end) -> DataFrame:
    """The KPI mart with every delivered order weighing once.

    An order's total is the sum of its items with both price and freight; its
    times and review score are its own (the same on each of its items).
    """
    m = _item_measures(_delivered_items(fact, orders, start, end))
    per_order = m.groupBy("ds_utc", "order_id").agg(
        F.sum("line").alias("total"), F.sum("line_cents").alias("total_cents"),
        F.max("secs").alias("secs"), F.max("late").alias("late"),
        F.max("rated").alias("rated"), F.max("negative").alias("negative"),
    )
    per_day = per_order.groupBy("ds_utc").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("gmv"),
        F.sum("total_cents").alias("cents_sum"), F.count("total").alias("n_line"),
        F.sum("secs").alias("secs_sum"), F.count("secs").alias("n_secs"),
        F.count_if(F.col("late")).alias("n_late"), F.count("late").alias("n_late_base"),
        F.sum("rated").alias("rated_sum"), F.count("rated").alias("n_rated"),
        F.count_if(F.col("negative")).alias("n_negative"), F.count(F.lit(1)).alias("n_units"),
    )
    return _finish_kpi(spark, per_day, start, end)


def cohort_monthly_retention(orders: DataFrame, customers: DataFrame, ds, mode: str = "literal") -> DataFrame:
    """Monthly cohorts by a person's first purchase month.

    ``mode="literal"`` keeps the historical definition: persons in the row
    divided by the same count, always 1.0. ``mode="cohort_size"`` divides by
    the number of persons whose first purchase month is the cohort.

    A person's months are bounded by the calendar span, so collecting them per
    person stays small however many orders the person has; the set is built
    with partial aggregation before the shuffle.
    """
    person = F.col("customer_unique_id")
    joined = (orders.select("customer_id", "order_purchase_ts")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
              .where(person.isNotNull() & F.col("order_purchase_ts").isNotNull())
              .select(person.alias("person"),
                      F.date_format(utc_day(F.col("order_purchase_ts")), "yyyy-MM").alias("month")))
    per_person = joined.groupBy("person").agg(F.min("month").alias("cohort_month"),
                                              F.collect_set("month").alias("months"))
    cells = (per_person.select("cohort_month", F.explode("months").alias("active_month"))
             .groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("persons")))
    if mode == "literal":
        retention = (F.col("persons") / F.col("persons")).cast("double")
    elif mode == "cohort_size":
        sizes = cells.where(F.col("cohort_month") == F.col("active_month")).select(
            "cohort_month", F.col("persons").alias("cohort_size"))
        cells = cells.join(sizes, "cohort_month", "left")
        retention = F.col("persons").cast("double") / F.col("cohort_size").cast("double")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return cells.select(F.lit(ds).cast("date").alias("ds_utc"), "cohort_month", "active_month",
                        retention.alias("retention"))


def funnel_daily(spark: SparkSession, orders: DataFrame, start, end) -> DataFrame:
    """Orders placed, approved and delivered per day, each on its own date."""
    events = orders.select(F.explode(F.array(
        F.struct(utc_day(F.col("order_purchase_ts")).alias("d"), F.lit(0).alias("k")),
        F.struct(utc_day(F.col("order_approved_ts")).alias("d"), F.lit(1).alias("k")),
        F.struct(utc_day(F.col("delivered_customer_ts")).alias("d"), F.lit(2).alias("k")),
    )).alias("e")).select(F.col("e.d").alias("ds_utc"), F.col("e.k").alias("k"))
    per_day = (events.where(in_range(F.col("ds_utc"), start, end))
               .groupBy("ds_utc").agg(
                   F.count_if(F.col("k") == 0).alias("placed"),
                   F.count_if(F.col("k") == 1).alias("approved"),
                   F.count_if(F.col("k") == 2).alias("delivered")))
    return (date_spine(spark, start, end).join(per_day, "ds_utc", "left")
            .select("ds_utc", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("placed", "approved", "delivered")]))


def payment_mix_daily(payments: DataFrame, orders: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct orders and amount paid per purchase day and payment type.

    A split-tender order counts once under each of its types. Payments with a
    NULL type are left out (the job quarantines them).
    """
    per_order = (payments.where(F.col("payment_type").isNotNull())
                 .join(orders.select("order_id", utc_day(F.col("order_purchase_ts")).alias("ds_utc")),
                       "order_id", "inner")
                 .where(in_range(F.col("ds_utc"), start, end))
                 .groupBy("order_id", "ds_utc", "payment_type")
                 .agg(F.sum("payment_value").alias("amount")))
    return (per_order.groupBy("ds_utc", "payment_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY_TYPE).alias("amount")))


def payment_approval_daily(spark: SparkSession, orders: DataFrame, start, end) -> DataFrame:
    """Share of a day's orders with any approval time; NULL on a day without orders."""
    day = utc_day(F.col("order_purchase_ts"))
    per_day = (orders.select(day.alias("ds_utc"), "order_approved_ts")
               .where(in_range(F.col("ds_utc"), start, end))
               .groupBy("ds_utc")
               .agg(F.count("order_approved_ts").alias("approved"), F.count(F.lit(1)).alias("placed")))
    return (date_spine(spark, start, end).join(per_day, "ds_utc", "left")
            .select("ds_utc", _ratio(F.col("approved"), F.col("placed")).alias("approval_rate")))


def delay_top_seller_daily(fact: DataFrame, start=None, end=None, min_items: int = 10) -> DataFrame:
    """Late share and item count per purchase day and seller, for groups of at least ``min_items``.

    ``orders`` counts items (the historical column name). Items without both times
    count toward the size but not toward the rate. No ranking or limit.
    """
    late = F.col("delivered_customer_ts") > F.col("estimated_delivery_ts")
    return (fact.select(utc_day(F.col("order_purchase_ts")).alias("ds_utc"), "seller_id", late.alias("late"))
            .where(in_range(F.col("ds_utc"), start, end))
            .groupBy("ds_utc", "seller_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("late")).alias("n_late"),
                 F.count("late").alias("n_base"))
            .where(F.col("orders") >= min_items)
            .select("ds_utc", "seller_id", _ratio(F.col("n_late"), F.col("n_base")).alias("delay_rate"),
                    F.col("orders").cast("long").alias("orders")))
