"""Mixing sources: targets against a plain division of the budget, and the words taken against the targets."""

import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing

rng = random.Random(12)


def divided(sizes, weights, total, most):
    """Hand out by weight; what exceeds a source's limit is shared among the others, until none is above."""
    target, full = {}, set()
    while len(full) < len(sizes):
        left = total - sum(most * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        target = {s: most * sizes[s] if s in full else left * weights[s] / sum(weights[o] for o in open_) for s in sizes}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over
    return {s: most * sizes[s] for s in sizes}


@pytest.fixture(scope="module")
def docs(spark):
    """One source has half of the rows, another only empty texts; ids and rows repeat."""
    rows = []
    for i in range(6000):
        source = rng.choice(["hot"] * 6 + ["a", "B", "é", None, "z", "tiny"][: 6 if i % 50 == 0 else 5])
        rows.append((rng.choice([i, i, None]), " ".join([f"w{i}"] * rng.randint(0, 40)), source, "kept"))
    rows += [(1, None, "none", "kept"), (2, " \t\n", "none", "kept"), (3, "x " * 500, "long", "kept"), (3, "x " * 500, "long", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5).cache()


@pytest.mark.parametrize("share", [0.2, 1.0, 1.5, 1.99, 2.5])
def test_sources_come_near_their_targets(docs, share):
    mixed = mixing.mix(docs, mixing.alternating_weights(docs, [3, 1, 2]), share).cache()
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "times"]
    assert mixed.count() == docs.count()
    found = {r["source"]: r for r in mixed.groupBy("source").agg(F.sum("size").alias("size"), F.max("source_size").alias("stated"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("size").alias("longest"), F.max("times").alias("times")).collect()}
    order = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = {s: found[s]["size"] for s in order}
    expected = divided(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}, share * sum(sizes.values()), 2)
    for s, r in found.items():
        assert r["stated"] == r["size"] and r["target"] == pytest.approx(expected[s]) and r["times"] <= 2
        copies = 2 if s == "long" else 1  # equal rows are taken together
        assert abs(r["taken"] - r["target"]) <= copies * r["longest"] / 2 + 1e-6
    again = mixing.mix(docs.repartition(3), mixing.alternating_weights(docs, [3, 1, 2]), share)
    assert mixed.exceptAll(again).isEmpty()


def test_an_empty_table_and_sources_without_weight(spark, docs):
    assert mixing.mix(docs.limit(0), mixing.alternating_weights(docs, [1]), 1).count() == 0
    only = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    taken = mixing.mix(docs, only, 0.01).where("times > 0").select("source").distinct().collect()
    assert [r["source"] for r in taken] == ["a"]
