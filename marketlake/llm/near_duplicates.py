"""Near-duplicate documents by DartMinHash signatures and exact weighted similarity.

A document is the multiset of its five-word shingles. Darts with hashed places
are thrown at the region that each shingle and its weight span; every
coordinate of the signature keeps its earliest dart. Documents that agree in a
band of coordinates are candidates: first each with the lowest and highest of
its band, which settles groups of copies, then all that are still in different
classes. Candidates are compared exactly; the second time where they meet, so that
only links that join classes leave the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected, shuffled
from marketlake.llm.decontamination import words

SHINGLE = 5
SIMILARITY = 0.8
#: With 24 bands of 4 coordinates, a pair at the limit is missed once in 300,000.
BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS
#: Equal coordinates that a pair needs to be compared in full; at the limit 77 are expected, and fewer than 57 come once in a million pairs.
EQUAL_COORDINATES = 57
#: Documents of a band that one comparison holds on either side.
BLOCK_DOCS = 512
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64
#: How many darts fall into a region of area 1: cumulated Poisson chances, in 2**-64.
_DARTS = (np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)]) * 2.0**64).astype(_U)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of the base modulo 2**64 and of its inverse, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            up, down = np.full(size, _BASE, _U), np.full(size, pow(_BASE, -1, 1 << 64), _U)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


_powers = _Powers()


def shingles(text: str | None, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, in order, and how often each occurs. A text of fewer words is one shingle."""
    its = words(text)
    if not its:
        return np.empty(0, _U), np.empty(0, np.int64)
    data = np.frombuffer(b" ".join(its), np.uint8)
    up, down = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum((data.astype(_U) + _U(1)) * up[: len(data)], out=total[1:])
    spaces = np.flatnonzero(data == 32)
    start, end = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    n = max(1, len(start) - size + 1)
    start, end = start[:n], end[-n:]
    return np.unique(_mixed((total[end] - total[start]) * down[start]), return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate; elements need positive weights.

    The share of equal coordinates of two sets estimates the sum of their
    smaller weights over the sum of their larger ones.
    """
    whole = np.ceil(weights).astype(np.int64)
    cell = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
    filled = np.minimum(1.0, np.repeat(weights, whole) - cell)
    own = _mixed(np.repeat(elements, whole) + cell.astype(_U) * _U(_BASE))
    depth = int(np.ceil(coordinates * (np.log(coordinates) + 2) / weights.sum()))
    while True:
        # One region of area 1 for each unit of weight and unit of time.
        region = _mixed(own[:, None] ^ _mixed(np.arange(1, depth + 1, dtype=_U))[None, :]).ravel()
        darts = np.searchsorted(_DARTS, region, side="right")
        at = np.repeat(np.arange(len(region)), darts)
        number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = _mixed(region[at] + (number.astype(_U) + _U(1)) * _U(_BASE))
        hit = (_mixed(dart ^ _U(1)) >> _U(11)) * 2.0**-53 < filled[at // depth]
        dart, at = dart[hit], at[hit]
        time = at % depth + (_mixed(dart ^ _U(2)) >> _U(11)) * 2.0**-53
        place = (dart % _U(coordinates)).astype(np.int64)
        latest_first = np.argsort(-time, kind="stable")
        found, kept = np.zeros(coordinates, _U), np.zeros(coordinates, bool)
        found[place[latest_first]] = dart[latest_first]
        kept[place] = True
        if kept.all():
            return found
        depth *= 2


def bands(sign: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature."""
    out = np.arange(1, BANDS + 1, dtype=_U)
    for column in sign.reshape(BANDS, ROWS).T:
        out = _mixed(out * _U(_BASE) + column)
    return out.view(np.int64)


def _profiles(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per text with words: its key, its band hashes, and its signature in 16 bits a coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [(k, signature(*s)) for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) if len((s := shingles(t))[0])]
            ids = pa.array([k for k, _ in signed], batch.schema.field(0).type)
            short = pa.array([(s >> _U(48)).astype("<u2").tobytes() for _, s in signed], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array([bands(s).tolist() for _, s in signed], pa.list_(pa.int64())), short], ["id", "bands", "signature"])

    return docs.select(key, text).mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, bands array<long>, signature binary")


def _multisets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per text: the hashes of its shingles; the n-th occurrence counts as an element of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch.column(1).to_pylist():
                found, n = shingles(t)
                number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                out.append(_mixed(np.repeat(found, n) + number.astype(_U)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "elements"])

    return docs.select(key, text).mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, elements binary")


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose multisets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                common = len(np.intersect1d(x, y))
                keep.append(common >= similarity * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, pairs.select("a", "b").schema)


def _elements(ids: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The multisets of the documents with these ids (a column `id`, repeats allowed)."""
    return _multisets(docs.join(shuffled(ids.distinct()), docs[key] == F.col("id"), "left_semi"), key, text).checkpoint()


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts reach the similarity."""
    elements = _elements(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), docs, key, text)
    both = pairs.join(shuffled(elements.select(F.col("id").alias("a"), F.col("elements").alias("x"))), "a").join(shuffled(elements.select(F.col("id").alias("b"), F.col("elements").alias("y"))), "b")
    return _similar(both, similarity).checkpoint()


def _joining(block: pa.Table, similarity: float) -> pa.Table:
    """Links within a block that join classes: fewer than it has documents.

    Equal coordinates of the signatures rule most pairs out; the others are compared exactly.
    """
    ids, side = block.column("id").combine_chunks(), block.column("own").to_numpy()
    root = block.column("class").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    signs = np.frombuffer(b"".join(block.column("signature").to_pylist()), "<u2").reshape(len(ids), COORDINATES)
    texts = block.column("elements").to_pylist()
    size = np.array([len(t) // 4 for t in texts])
    start = np.cumsum(size) - size
    codes = np.unique(np.frombuffer(b"".join(texts), "<u4"), return_inverse=True)[1]
    held, one_side = np.zeros(len(codes), bool), side.min() == side.max()
    left, right = [], []
    for i in range(len(ids) - 1):
        after = slice(i + 1, None)
        near = (root[after] != root[i]) & (one_side | (side[after] != side[i])) & (np.minimum(size[after], size[i]) >= similarity * np.maximum(size[after], size[i]))
        others = i + 1 + np.flatnonzero(near)
        others = others[(signs[others] == signs[i]).sum(axis=1) >= EQUAL_COORDINATES]
        if not len(others):
            continue
        own = codes[start[i] : start[i] + size[i]]
        held[own] = True
        for j in others:
            if root[j] == root[i]:
                continue
            common = np.count_nonzero(held[codes[start[j] : start[j] + size[j]]])
            if common >= similarity * (size[i] + size[j] - common):
                left.append(i)
                right.append(j)
                root[root == root[j]] = root[i]
        held[own] = False
    return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})


def _across(keys: DataFrame, profiles: DataFrame, component: DataFrame, docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Links (a, b) that join classes which share a band but are apart so far.

    The members of a band are split into blocks, and each two blocks meet in a
    comparison of their own. Members of the band's largest class don't meet
    each other, so a few strangers beside many copies cost one comparison for
    each copy.
    """
    placed = keys.join(shuffled(component), "id", "left").select("band", "value", "id", F.coalesce("component", "id").alias("class"))
    sizes = placed.groupBy("band", "value", "class").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "class"))
    mixed = sizes.groupBy("band", "value").agg(F.sum("n").alias("n"), largest.alias("top"), F.count("*").alias("classes")).where("classes > 1")
    blocks_of = {"rest": F.ceil((F.col("n") - F.col("top.n")) / BLOCK_DOCS), "copies": F.ceil(F.col("top.n") / BLOCK_DOCS)}
    mixed = mixed.select("band", "value", F.col("top.class").alias("top"), *(n.alias(name) for name, n in blocks_of.items()))
    copy, spread = F.col("class") == F.col("top"), F.xxhash64("id")
    own = F.when(copy, F.col("rest") + F.pmod(spread, "copies")).otherwise(F.pmod(spread, "rest"))
    met = F.sequence(F.lit(0).cast("long"), F.col("rest") + F.when(copy, 0).otherwise(F.col("copies")) - 1)
    meeting = placed.join(shuffled(mixed), ["band", "value"]).checkpoint()
    compared = _elements(meeting.select("id"), docs, key, text).join(shuffled(profiles.select("id", "signature")), "id")
    rows = meeting.join(shuffled(compared), "id").withColumn("own", own).withColumn("other", F.explode(met))
    rows = rows.select("band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "class", "signature", "elements")
    block = ["band", "value", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            of = np.stack([table.column(c).to_numpy() for c in block])
            ends = np.flatnonzero((of[:, 1:] != of[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *ends[:-1]], ends, strict=False):
                yield from _joining(table.slice(start, end - start), similarity).to_batches()
            held = table.slice(ends[-1] if len(ends) else 0)
        if held is not None and len(held):
            yield from _joining(held, similarity).to_batches()

    kind = keys.schema["id"].dataType.simpleString()
    found = rows.repartition(*block).sortWithinPartitions(*block).mapInArrow(run, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: key, class_id (the smallest key in its class), n_links.

    Texts with equal bytes are one text, compared once. Classes join all texts
    that verified links connect; n_links counts the links that were needed to
    find the classes, not all that exist within them. NULL texts and texts
    without words are each a class of their own. Rows that share a key are one
    document, and each gets its class; rows without a key are not searched and
    have a NULL class.
    """
    given, docs = docs, docs.where(F.col(key).isNotNull())
    copies = docs.where(F.col(text).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).select(F.col(key).alias("id"), F.sha2(text, 256).alias("digest"))
    firsts = copies.groupBy("digest").agg(F.min("id").alias("first"))
    member = copies.join(shuffled(firsts), "digest").select("id", "first").checkpoint()
    later = member.where("id != first").select("id")
    profiles = _profiles(docs, key, text).join(shuffled(later), "id", "left_anti").checkpoint()
    keys = profiles.select("id", F.posexplode("bands").alias("band", "value"))
    shared = keys.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    near = keys.join(shuffled(shared), ["band", "value"]).select("id", F.explode(F.array("low", "high")).alias("other")).where("id != other")
    pairs = near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct().checkpoint()
    links = _verified(pairs, docs, key, text, similarity)
    component = connected(links)
    across = _across(keys, profiles, component, docs, key, text, similarity).checkpoint()
    ends = across
    for end in ("a", "b"):
        ends = ends.join(shuffled(component.withColumnRenamed("id", end)), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = connected(ends).select(F.col("id").alias("class"), F.col("component").alias("class_id"))
    counts = links.union(across).select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").count()
    found = member.join(shuffled(component.withColumnRenamed("id", "first")), "first", "left").join(shuffled(counts), "first", "left").withColumn("class", F.coalesce("component", "first"))
    found = found.join(shuffled(merged), "class", "left").select(F.col("id").alias(key), F.coalesce("class_id", "class").alias("class_id"), F.coalesce("count", F.lit(0)).cast("long").alias("n_links"))
    found = found.groupBy(key).agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return given.select(key).join(shuffled(found), key, "left").select(key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
