"""The baseline models read their inputs once; all orders and persons in these tests are invented."""

from pyspark.sql import functions as F

from marketlake.operators import models
from marketlake.session import checkpoint_root


def counted(spark, column, kind):
    """The column, and a counter of how often one of its values was worked out."""
    seen = spark.sparkContext.accumulator(0)

    def value(x):
        seen.add(1)
        return x

    return F.udf(value, kind)(column), seen


def test_review_model_joins_its_examples_once(spark):
    checkpoint_root(spark)
    ids = spark.range(60).select(F.col("id").cast("string").alias("order_id"), "id")
    day = F.timestamp_seconds(F.col("id") * 86400)
    orders = ids.select("order_id", F.timestamp_seconds(F.lit(0)).alias("order_purchase_ts"), day.alias("delivered_customer_ts"), day.alias("estimated_delivery_ts"))
    items = ids.select("order_id", F.lit("s").alias("seller_id"), F.col("id").cast("decimal(12,2)").alias("price"), F.lit(1).cast("decimal(12,2)").alias("freight_value"))
    payments = ids.select("order_id", F.lit(1).alias("payment_sequential"), F.lit(1).alias("payment_installments"), F.lit(5).alias("payment_value"), F.lit("boleto").alias("payment_type"))
    score, seen = counted(spark, (F.col("id") % 5 + 1).cast("int"), "int")
    reviews = ids.select("order_id", F.col("order_id").alias("review_id"), day.alias("review_answer_ts"), day.alias("review_creation_ts"), score.alias("review_score"))
    found = models.review_score_model(orders, items, payments, reviews)
    assert found.count() == ids.where(models.held_out("order_id")).count()
    assert seen.value == 60


def test_churn_model_works_out_its_examples_once(spark):
    checkpoint_root(spark)
    recency, seen = counted(spark, F.col("id").cast("double"), "double")
    people = spark.range(60).select(F.col("id").cast("string").alias("customer_unique_id"), (F.col("id") % 2).cast("double").alias("label"),
                                    recency.alias("recency_days"), *(F.lit(0.5).alias(c) for c in models.CHURN_FEATURES if c != "recency_days"))
    models.fit_churn(people)
    assert seen.value == people.where(~models.held_out("customer_unique_id")).count()
