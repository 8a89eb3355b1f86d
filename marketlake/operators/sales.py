"""Reports over the item fact: sellers, categories, delivery lanes, and the star-schema fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.casts import MONEY_TYPE
from marketlake.functions.dates import utc_day


def _month() -> Column:
    return F.date_format(utc_day(F.col("order_purchase_ts")), "yyyy-MM").alias("month")


def _share(condition: Column) -> Column:
    """Share of the rows where the condition holds among those where it isn't NULL."""
    return F.avg(condition.cast("int"))


def _late() -> Column:
    return F.col("delivered_customer_ts") > F.col("estimated_delivery_ts")


def _revenue() -> Column:
    """Items that lack their price or freight add nothing."""
    return F.sum(F.col("price") + F.col("freight_value")).cast(MONEY_TYPE)


def seller_scorecard(fact: DataFrame) -> DataFrame:
    """Items, revenue, late share and mean review per seller and purchase month; every item weighs once."""
    return (fact.where(F.col("order_purchase_ts").isNotNull()).groupBy("seller_id", _month())
            .agg(F.count(F.lit(1)).alias("items"), _revenue().alias("revenue"), _share(_late()).alias("late_share"),
                 F.avg("review_score").alias("avg_review")))


def category_sales_monthly(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per purchase month and English category; ``products`` is the product dimension.

    Items of unknown products and of products without a category share the
    NULL category. The items are reduced to orders before the distinct count,
    so no set of order ids is held for a category.
    """
    sold = (fact.where(F.col("order_purchase_ts").isNotNull())
            .join(products.select("product_id", F.col("category_english").alias("category")), "product_id", "left"))
    per_order = sold.groupBy(_month(), "category", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
        F.sum("review_score").alias("score"), F.count("review_score").alias("rated"))
    cells = per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.try_divide(F.sum("score").cast("double"), F.sum("rated").cast("double")).alias("avg_review"))
    months = cells.groupBy("month").agg(F.sum("revenue").alias("total"))
    share = F.try_divide(F.col("revenue").cast("double"), F.col("total").cast("double"))
    return cells.join(months, "month").select("month", "category", "orders", "items", "revenue", share.alias("revenue_share"), "avg_review")


def delivery_lanes(fact: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivery time, lateness and freight from seller state to customer state.

    The fact must carry ``customer_id``. Missing states form a lane of their own.
    """
    seconds = F.unix_seconds("delivered_customer_ts") - F.unix_seconds("order_purchase_ts")
    return (fact.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("items"), F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
                 F.avg(seconds / 86400.0).alias("avg_delivery_days"), _share(_late()).alias("late_share")))


def _versions(history: DataFrame, key: str, state: str, name: str) -> DataFrame:
    """One row per id with its versions in time order; versions that were never valid are left out."""
    valid = history.where(F.col("valid_to").isNull() | (F.col("valid_from") != F.col("valid_to")))
    version = F.struct("valid_from", "valid_to", F.col(state).alias("state"))
    return valid.groupBy(key).agg(F.sort_array(F.collect_list(version)).alias(name))


def _bought_under(versions: str) -> Column:
    """The version at the time of purchase, or else the earliest."""
    time = F.col("order_purchase_ts")
    then = F.filter(versions, lambda v: (v["valid_from"] <= time) & (v["valid_to"].isNull() | (time < v["valid_to"])))
    return F.coalesce(F.get(then, F.lit(0)), F.get(versions, F.lit(0)))


def star_order_item(fact: DataFrame, customer_history: DataFrame, seller_history: DataFrame) -> DataFrame:
    """Each sold item with the customer and seller version of its purchase time.

    The fact must carry ``customer_id``. Versions are gathered per id before
    the join, so an item meets one row on either side and is never repeated.
    """
    joined = (fact.join(_versions(customer_history, "customer_id", "customer_state", "customer_versions"), "customer_id", "left")
              .join(_versions(seller_history, "seller_id", "seller_state", "seller_versions"), "seller_id", "left")
              .withColumn("customer", _bought_under("customer_versions")).withColumn("seller", _bought_under("seller_versions")))
    return joined.select(
        "order_id", "order_item_id", utc_day(F.col("order_purchase_ts")).alias("date_key"), "product_id",
        "customer_id", F.col("customer.valid_from").alias("customer_valid_from"), F.col("customer.state").alias("customer_state"),
        "seller_id", F.col("seller.valid_from").alias("seller_valid_from"), F.col("seller.state").alias("seller_state"),
        "price", "freight_value")
