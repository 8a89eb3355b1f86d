"""Sales report jobs over the raw tables of a folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import dimensions, quality, sales
from marketlake.plans import jobs
from marketlake.plans.context import Context


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly items, revenue, lateness and reviews of every seller."""
    return sales.seller_scorecard(jobs.fact_frame(Context(spark, data_dir)).fact)


def category_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of every product category, with its share of the month."""
    ctx = Context(spark, data_dir)
    products = dimensions.dim_product(ctx.conformed("products"), ctx.conformed("category_translation"))
    return sales.category_sales_monthly(jobs.fact_frame(ctx).fact, products)


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long, how late and how costly deliveries are between any two states."""
    ctx = Context(spark, data_dir)
    return sales.delivery_lanes(jobs.fact_frame(ctx, ("customer_id",)).fact, ctx.conformed("customers"), ctx.conformed("sellers"))


def star_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star-schema fact, whose addresses are those of the purchase time."""
    ctx = Context(spark, data_dir)
    fact = jobs.fact_frame(ctx, ("customer_id",)).fact
    return ctx.store.replace("fact/star_order_item", sales.star_order_item(
        fact, jobs.address_versions(ctx, "customers"), jobs.address_versions(ctx, "sellers")))


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip prefixes with map points far outside the country; one soft result joins the quality results."""
    ctx = Context(spark, data_dir)
    found = quality.outlying_points(ctx.conformed("geolocation")).checkpoint()
    jobs.save_results(ctx, quality.outlying_points_check(found, jobs.SUITE_AS_OF), "geolocation-" + jobs.run_id(jobs.SUITE_AS_OF))
    return found
