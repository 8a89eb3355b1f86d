"""Dimensions: type-2 address history, customer/seller/product dimensions, calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import date_spine

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")


def scd2_versions(rows: DataFrame, key: str, columns: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Type-2 versions from raw rows (``columns`` in file order plus ``_ingested_at``).

    Per key, rows are ordered by ingest time, then by source columns as text
    with NULL first. A row opens a version when it is the first or a tracked
    value differs from the previous row (NULL equal to NULL). ``valid_to`` is
    the next version's ``valid_from`` (half-open), NULL for the current one.

    Repeated identical rows are collapsed by a map-side aggregation first, so
    the window sees one row per key and distinct state, not every load.
    """
    rows = rows.where(F.col(key).isNotNull())
    distinct = rows.select(*columns, "_ingested_at").distinct()
    order = [F.col("_ingested_at").asc()] + [F.col(c).asc_nulls_first() for c in columns]
    w = Window.partitionBy(key).orderBy(*order)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = (distinct.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_changed", changed)
              .where(F.col("_first") | F.col("_changed")))
    w2 = Window.partitionBy(key).orderBy("_ingested_at", *[F.col(c).asc_nulls_first() for c in columns])
    return opened.select(*columns, F.col("_ingested_at").alias("valid_from"),
                         F.lead("_ingested_at").over(w2).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def scd2_merge(history: DataFrame, new_rows: DataFrame, key: str, columns: Sequence[str],
               tracked: Sequence[str]) -> DataFrame:
    """Merge rows of later loads into a stored history, closing replaced versions.

    Keys without new rows keep their history untouched. For touched keys, the
    current version re-enters as a row at its ``valid_from`` next to the new
    rows, so an unchanged row opens nothing and a change closes the current
    version at the new version's ``valid_from``. New rows must be ingested
    after everything in the history (loads arrive in ingest order).
    """
    touched = new_rows.select(key).where(F.col(key).isNotNull()).distinct()
    untouched = history.join(touched, key, "left_anti")
    closed = history.join(touched, key, "left_semi").where(~F.col("is_current"))
    current_as_rows = (history.join(touched, key, "left_semi").where(F.col("is_current"))
                       .select(*columns, F.col("valid_from").alias("_ingested_at")))
    redone = scd2_versions(current_as_rows.unionByName(new_rows.select(*columns, "_ingested_at")),
                           key, columns, tracked)
    return untouched.unionByName(closed).unionByName(redone.select(*history.columns))


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Mean point per zip prefix over conformed geolocation rows (one row per prefix)."""
    return geolocation.groupBy("zip_code_prefix").agg(
        F.avg(F.col("lat").cast("double")).alias("lat"), F.avg(F.col("lng").cast("double")).alias("lng"))


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customers with an md5 surrogate key and the mean point of their exact zip prefix."""
    pts = zip_points(geolocation).withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix")
    return (customers.join(pts, "customer_zip_code_prefix", "left")
            .select(F.md5(F.col("customer_id")).alias("customer_key"), "customer_id", "customer_unique_id",
                    "customer_zip_code_prefix", "customer_city", "customer_state", "lat", "lng"))


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Sellers with an md5 surrogate key and the mean point of their exact zip prefix."""
    pts = zip_points(geolocation).withColumnRenamed("zip_code_prefix", "seller_zip_code_prefix")
    return (sellers.join(pts, "seller_zip_code_prefix", "left")
            .select(F.md5(F.col("seller_id")).alias("seller_key"), "seller_id", "seller_zip_code_prefix",
                    "seller_city", "seller_state", "lat", "lng"))


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category name, falling back to the source name."""
    t = translation.select("product_category_name", "product_category_name_english")
    return (products.join(t, "product_category_name", "left")
            .select("product_id", "product_category_name",
                    F.coalesce(F.col("product_category_name_english"), F.col("product_category_name"))
                    .alias("category_english"),
                    "product_name_length", "product_description_length", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"))


def dim_date(spark: SparkSession, start, end) -> DataFrame:
    """Calendar table; also the date spine of the daily marts."""
    d = F.col("ds_utc")
    return date_spine(spark, start, end).select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.weekday(d).alias("weekday"), F.date_format(d, "yyyy-MM").alias("year_month"))
