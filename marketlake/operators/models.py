"""Baseline models with Spark ML: review score per order, churn per person.

Both split their examples by a hash of the id, so the held-out set is fixed
and every row is used; training and scoring run as Spark jobs over the whole
tables. These are baselines: simple, interpretable linear models.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.customers import customer_features
from marketlake.operators.fact import latest_payment, order_review

TEST_SHARE = 0.2


def held_out(id_col: str, share: float = TEST_SHARE) -> F.Column:
    """True for the fixed held-out share of ids (hash split, no sampling)."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1000)) < F.lit(int(share * 1000))


def _seconds_between(start: str, end: str) -> F.Column:
    return (F.unix_seconds(F.col(end)) - F.unix_seconds(F.col(start))).cast("double")


def review_features(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: delivery, lateness, basket and payment features."""
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_sum"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_sum"),
        F.count_distinct("seller_id").alias("n_sellers"))
    pays = payments.groupBy("order_id").agg(F.max("payment_installments").alias("installments"),
                                            F.count(F.lit(1)).alias("n_payments"))
    last = latest_payment(payments).select("order_id", "payment_type")
    o = orders.select(
        "order_id",
        (_seconds_between("order_purchase_ts", "delivered_customer_ts") / 86400.0).alias("delivery_days"),
        (_seconds_between("estimated_delivery_ts", "delivered_customer_ts") / 86400.0).alias("days_past_estimate"),
        F.col("delivered_customer_ts").isNull().cast("double").alias("undelivered"))
    return (o.join(basket, "order_id", "left").join(pays, "order_id", "left").join(last, "order_id", "left")
            .fillna(0, ["delivery_days", "days_past_estimate", "n_items", "price_sum", "freight_sum", "n_sellers",
                        "installments", "n_payments"])
            .withColumn("payment_type", F.when(F.coalesce(F.col("payment_type"), F.lit("")) == "", F.lit("none"))
                        .otherwise(F.col("payment_type")))
            .withColumn("late", (F.col("days_past_estimate") > 0).cast("double")))


REVIEW_NUMERIC = ["delivery_days", "days_past_estimate", "undelivered", "late", "n_items", "price_sum",
                  "freight_sum", "n_sellers", "installments", "n_payments"]


def review_score_model(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit a linear model of review score on the training orders; predict the held-out ones.

    Returns every held-out order with a review: ``order_id``, ``review_score``,
    ``predicted_score`` (clipped to 1..5) and ``baseline_score`` (the
    training mean, the bar the model has to beat).
    """
    labelled = (review_features(orders, items, payments)
                .join(order_review(reviews).where(F.col("review_score").isNotNull()), "order_id", "inner")
                .withColumn("label", F.col("review_score").cast("double"))).checkpoint()  # fitting reads it several times
    train, test = labelled.where(~held_out("order_id")), labelled.where(held_out("order_id"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="payment_type", outputCol="pt_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pt_idx"], outputCols=["pt_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=REVIEW_NUMERIC + ["pt_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    mean = train.agg(F.avg("label").alias("m"))
    return (model.transform(test).crossJoin(mean)  # the mean is a one-row aggregate
            .select("order_id", "review_score",
                    F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_score"),
                    F.col("m").alias("baseline_score")))


CHURN_FEATURES = ["recency_days", "frequency", "monetary_d", "late_share_f", "late_known", "credit_card_share_f",
                  "boleto_share_f", "voucher_share_f", "debit_card_share_f"]
TRAIN_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
SCORE_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 180


def _churn_frame(features: DataFrame) -> DataFrame:
    f = features
    for c in ("credit_card_share", "boleto_share", "voucher_share", "debit_card_share", "late_share"):
        f = f.withColumn(f"{c}_f", F.coalesce(F.col(c), F.lit(0.0)))
    return (f.withColumn("late_known", F.col("late_share").isNotNull().cast("double"))
            .withColumn("monetary_d", F.col("monetary").cast("double"))
            .withColumn("recency_days", F.col("recency_days").cast("double"))
            .withColumn("frequency", F.col("frequency").cast("double")))


def churn_training_set(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                       train_as_of=TRAIN_AS_OF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features as of ``train_as_of`` and the label: no purchase in the next ``horizon_days``."""
    start = F.lit(train_as_of).cast("timestamp")
    end = F.lit(train_as_of + dt.timedelta(days=horizon_days)).cast("timestamp")
    bought_after = (orders.where((F.col("order_purchase_ts") >= start) & (F.col("order_purchase_ts") < end))
                    .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
                    .where(F.col("customer_unique_id").isNotNull())
                    .select("customer_unique_id").distinct().withColumn("bought", F.lit(1.0)))
    return (_churn_frame(customer_features(orders, customers, items, payments, train_as_of))
            .join(bought_after, "customer_unique_id", "left")
            .withColumn("label", F.when(F.col("bought").isNull(), 1.0).otherwise(0.0)))


def fit_churn(training: DataFrame):
    """Logistic regression on the non-held-out persons of a training set."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    examples = training.where(~held_out("customer_unique_id")).select(*CHURN_FEATURES, "label")
    return pipeline.fit(examples.checkpoint())  # fitting reads them several times


def churn_probability(model, features: DataFrame) -> DataFrame:
    """Scores ``customer_features`` rows: adds ``churn_probability``."""
    scored = model.transform(_churn_frame(features))
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_model(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                train_as_of=TRAIN_AS_OF, score_as_of=SCORE_AS_OF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability that each person makes no purchase in the ``horizon_days`` after ``score_as_of``.

    Trained on features as of ``train_as_of`` labelled by the following
    horizon; every person with a purchase before ``score_as_of`` is scored.
    """
    model = fit_churn(churn_training_set(orders, customers, items, payments, train_as_of, horizon_days))
    scored = churn_probability(model, customer_features(orders, customers, items, payments, score_as_of))
    return scored.select("customer_unique_id", F.col("recency_days").cast("int").alias("recency_days"),
                         F.col("frequency").cast("long").alias("frequency"), "monetary", "churn_probability")
