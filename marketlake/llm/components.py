"""Connected components of a graph given by its links."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root

#: Links that one task handles at ease: two numbers each.
SMALL = 50_000


def shuffled(frame: DataFrame) -> DataFrame:
    """The table, never broadcast in a join: one that grows with the corpus would pass through the driver."""
    return frame.hint("merge")


def _hashed(vertex: str, seed: int) -> Column:
    return F.struct(F.xxhash64(vertex, F.lit(seed)).alias("hash"), F.col(vertex).alias("v"))


def _in_one_task(links: DataFrame) -> DataFrame:
    """A graph of no more than SMALL links in one partition, where joins and groups need no shuffle; a larger one as it is."""
    return links.coalesce(1) if links.count() <= SMALL else links


def _written(frame: DataFrame) -> DataFrame:
    """The table, written to the shared folder and read back.

    A checkpoint keeps what the planner knows about its rows, which doubles with every round of joins; a file doesn't.
    """
    path = f"{checkpoint_root(frame.sparkSession)}/components/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Columns `a` and `b` of links to one row per linked vertex: id, component (its smallest id).

    In each round every vertex joins the neighbour with the smallest hash and
    the graph shrinks to those neighbours, so long chains and large stars both
    take a number of rounds that grows with the logarithm of their size. At the
    end the rounds are put together from the last, smallest one back to the first.
    Links with a NULL end and links of a vertex with itself connect nothing.
    """
    links, rounds = _in_one_task(_written(links.select("a", "b").where("a != b").distinct())), []
    while not rounds or not links.isEmpty():
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min(_hashed("b", len(rounds) + 1)).alias("to"))
        parent = _written(least.select("a", F.least(_hashed("a", len(rounds) + 1), F.col("to"))["v"].alias("parent")))
        rounds.append(parent)
        ends = links.join(shuffled(parent.select("a", F.col("parent").alias("pa"))), "a").join(shuffled(parent.select(F.col("a").alias("b"), F.col("parent").alias("pb"))), "b")
        links = _in_one_task(_written(ends.where("pa != pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()))
    found = rounds.pop().select(F.col("a").alias("id"), F.col("parent").alias("root"))
    for parent in reversed(rounds):
        later = shuffled(found.withColumnRenamed("id", "parent"))
        found = parent.join(later, "parent", "left").select(F.col("a").alias("id"), F.coalesce("root", "parent").alias("root"))
        found = _written(found)
    smallest = found.groupBy("root").agg(F.min("id").alias("component"))
    return _written(found.join(shuffled(smallest), "root").select("id", "component"))
