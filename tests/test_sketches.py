"""Approximate measures stay within their stated error, and stored sketches are reused."""

import random

from pyspark.sql import functions as F
from marketlake.operators import quality
from tests.builders import at, raw


def _prices(spark, cents):
    return spark.createDataFrame([(c,) for c in cents], "c long").select((F.col("c") / 100).cast("decimal(12,2)").alias("price"))


def test_outlier_share_from_a_sketch_is_close_to_the_exact_one(spark):
    rng = random.Random(3)
    many = _prices(spark, [int(rng.lognormvariate(8, 0.8)) for _ in range(60_000)] + [None] * 50).repartition(6).cache()
    exact, close = quality.dq_outliers(many).first(), quality.dq_outliers_approx(many).first()
    assert abs(exact["actual"] - close["actual"]) < 0.5 and exact["actual"] > 3
    few = _prices(spark, [100, 110, 120, 130, 140, 150, 9000, -7000])
    assert quality.dq_outliers_approx(few).first()["actual"] == 25
    none = quality.dq_outliers_approx(_prices(spark, [None])).collect()
    assert [(r["actual"], r["status"]) for r in none] == [(r["actual"], r["status"]) for r in quality.dq_outliers(_prices(spark, [None])).collect()]
