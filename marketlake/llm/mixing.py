"""Mixing sources to target weights without sorting any document.

Every document draws a number from its key and text. A source whose target is
2.3 times its size is taken twice whole, and a third time up to a bound on that
number. The bound is found in histograms: sizes summed by source and leading
bits of the draw show in which bucket the budget ends, and only that bucket is
split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root

#: Bits of a draw, and how many of them each histogram tells apart.
BITS, STEP = 60, 12
#: Tables with a row for each source are broadcast up to so many sources.
SOURCES = 100_000
ADDED = ("size", "source_size", "target", "times")


def word_count(text: Column) -> Column:
    """Number of words between blanks; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def alternating_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """The sources in order, NULL last, with these weights in turn: source, weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    chosen = F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights))
    return docs.select(F.col(source).alias("source")).distinct().select("source", chosen.alias("weight"))


def targets(sizes: DataFrame, total: Column, most: float) -> DataFrame:
    """Share `total` among sources by weight, none above `most` times its source_size.

    `sizes` has a row per source: source, weight, source_size; a column `target` joins
    them. What full sources can't take goes to the others by weight, so every target is
    the weight times one common level, or the source's limit. The level follows from
    the sources in the order in which they fill up: it is the greatest of the levels
    that result if the first 0, 1, 2, ... of them are full.
    """
    limit, weight = most * F.col("source_size"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    order = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), F.col("source").asc_nulls_last())  # one row per source
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("level", F.try_divide(total - full, open_weight))
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.withColumn("target", F.least(limit, weight * level)).drop("level")


def _bounds(drawn: DataFrame, budgets: DataFrame, small: bool) -> DataFrame:
    """Per source the greatest draw up to which documents add up to about `budget`: source, last."""
    found, open_ = None, budgets.where("budget > 0").select("source", F.lit(0).cast("long").alias("prefix"), "budget")
    for shift in range(BITS - STEP, -1, -STEP):
        open_ = open_.withColumnRenamed("source", "of")
        same = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", shift + STEP) == F.col("prefix"))
        inside = drawn.join(F.broadcast(open_) if small else open_, same)
        sums = inside.groupBy("source", "budget", F.shiftright("draw", shift).alias("bucket")).agg(F.sum("size").alias("mass"), F.min("draw").alias("low"), F.max("draw").alias("high"))
        upto = F.sum("mass").over(Window.partitionBy("source").orderBy("bucket"))  # at most 2 ** STEP rows per source
        edge = sums.withColumn("before", upto - F.col("mass")).where("before < budget and budget <= before + mass").checkpoint()
        # The document at the edge is taken if that brings the sum closer to the budget.
        done = edge.where("low = high").select("source", F.expr("if(2 * (budget - before) >= mass, low, low - 1)").alias("last"))
        found = done if found is None else found.union(done)
        open_ = edge.where("low < high").select("source", F.col("bucket").alias("prefix"), (F.col("budget") - F.col("before")).alias("budget"))
        if open_.isEmpty():
            break
    return found


def mix(docs: DataFrame, weights: DataFrame, share: float, most: float = 2, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often to take each document so that the sources have the weights given.

    All sources together get `share` times the words of `docs`, none more than `most`
    times its own. `weights` has the columns source and weight; sources without a weight
    get nothing. The rows of `docs` come back with size (words), source_size, target (of
    the source, in words) and times; columns of these names are replaced. Each source
    misses its target by no more than half of one document.

    NULL is a source like any other, and a NULL text has no words. Rows with equal key
    and text are taken equally often; if such a group is large, its source can miss the
    target by half of the group. An empty table stays empty.
    """
    checkpoint_root(docs.sparkSession)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key, text), 64 - BITS)
    measured = docs.select(*(F.col(c) for c in docs.columns if c not in ADDED), F.col(source).alias("_source"), word_count(F.col(text)).alias("size"), draw.alias("_draw"))
    drawn = measured.select(F.col("_source").alias("source"), "size", F.col("_draw").alias("draw")).checkpoint()
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    small = sizes.count() <= SOURCES
    weighted = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select("s.source", "source_size", "weight")
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    plan = targets(weighted.withColumn("total", total), F.col("total"), most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = plan.select("source", "source_size", "target", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("budget")).checkpoint()
    last = _bounds(drawn, plan, small).withColumnRenamed("source", "of")
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("_of"), "source_size", "target", "whole", "last")
    times = F.col("whole") + F.when(F.col("_draw") <= F.col("last"), 1).otherwise(0)
    taken = measured.join(F.broadcast(plan) if small else plan, F.col("_source").eqNullSafe(F.col("_of")))
    return taken.withColumn("times", times.cast("int")).drop("_source", "_draw", "_of", "whole", "last")
