"""Hierarchical weighted hash tree: region, rack and shard are drawn in turn.

At each level every child draws ln(u) / weight, u being a hash of the key and
the child, and the greatest draw wins. A child's draw depends on itself alone,
so a changed weight moves rows only into or out of that child's subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]
ROWS_PER_BUCKET = 200_000


def balanced_tree(shards: int, per_rack: int = 4, racks: int = 3) -> Tree:
    """Shards 0 to `shards` - 1 of equal weight, `per_rack` to a rack and `racks` racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        tree.setdefault(f"region{shard // (per_rack * racks)}", {}).setdefault(f"rack{shard // per_rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree and one more shard in a region of its own: rows move only into the new shard."""
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child with the greatest draw; children: name, weight, value."""
    if len(children) == 1:
        return children[0][2]
    unit = [((F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + 0.5) * 2.0**-53, weight, value) for name, weight, value in children]
    return F.array_max(F.array(*(F.struct((F.log(u) / w).alias("draw"), value.alias("value")) for u, w, value in unit if w > 0)))["value"]


def place(tree: Tree, key: Column) -> Column:
    """Shard of the key. A NULL key is a key like any other; equal keys share a shard."""
    regions = []
    for region, racks in tree.items():
        drawn = [(f"{region}/{rack}", sum(s.values()), _winner(key, [(f"{region}/{rack}/{n}", w, F.lit(n)) for n, w in s.items()])) for rack, s in racks.items()]
        regions.append((region, sum(w for _, w, _ in drawn), _winner(key, drawn)))
    return _winner(key, regions)


def assign(docs: DataFrame, tree: Tree, key: str = "doc_id", shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's shard and its gapless place in the shard, from 0.

    Slots count rows by hash bucket first, so no task sorts a whole shard.
    Rows with equal keys take neighbouring slots in any order. Columns already
    named `shard` or `slot` are replaced; an empty table stays empty.
    """
    buckets = max(1, docs.select(key).count() // ROWS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets))
    keyed = docs.withColumns({shard: place(tree, F.col(key)), "__bucket": bucket})
    sizes = docs.select(place(tree, F.col(key)).alias("__shard"), bucket.alias("__of")).groupBy("__shard", "__of").count()
    before = F.sum("count").over(Window.partitionBy("__shard").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__shard", "__of", F.coalesce(before, F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(shard, "__bucket").orderBy(key)) - 1
    return (
        keyed.withColumn(slot, within.cast("long"))
        .join(offsets, (F.col(shard) == F.col("__shard")) & (F.col("__bucket") == F.col("__of")))
        .withColumn(slot, F.col(slot) + F.col("__before"))
        .drop("__bucket", "__shard", "__of", "__before")
    )
