"""Benchmark passages in documents, by a prefix-filtered join on words.

A document can hold a run of words only if it holds the run's rarest word, so
that word alone (the run's prefix, words ordered by how many documents have
them) is looked up. Its place in the run says where the run would begin and
end; runs that fit into the document are compared word for word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm import blocks

WINDOW = 10
#: Benchmark text that is held in memory at once; a larger benchmark is searched in several passes.
PASS_BYTES = 16 << 20
#: Lower-cases A-Z and turns every ASCII character other than a letter or digit into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

Run = tuple[bytes, ...]
#: rarest word -> (length, place of the word) -> runs and the items that have them
Index = dict[bytes, dict[tuple[int, int], dict[Run, list[str]]]]


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, as UTF-8. NULL has none."""
    return (text or "").encode().translate(_FOLD).split()


def runs(item: list[bytes], window: int = WINDOW) -> set[Run]:
    """Every `window` consecutive words; a shorter item is one run, an empty one none."""
    return {tuple(item[i : i + window]) for i in range(max(1, len(item) - window + 1))} if item else set()


def _rarity(docs: DataFrame, text: str, vocabulary: Broadcast) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                counts.update(vocabulary.value.intersection(words(t)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.toLocalIterator()}


def _index(items: list[tuple[str, list[bytes]]], rarity: dict[bytes, int], window: int) -> Index:
    index: Index = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for item, its_words in items:
        for r in runs(its_words, window):
            place = min(range(len(r)), key=lambda i: (rarity.get(r[i], 0), r[i]))
            if rarity.get(r[place], 0):
                index[r[place]][len(r), place][r].append(item)
    return {word: {k: dict(v) for k, v in at.items()} for word, at in index.items()}


def hits(its_words: list[bytes], index: Index) -> tuple[list[tuple[int, int]], set[str | None]]:
    """Word ranges (end exclusive) at which runs occur, and the items that they come from."""
    ranges, items = set(), set()
    for i in [i for i, w in enumerate(its_words) if w in index]:
        for (length, place), of in index[its_words[i]].items():
            start = i - place
            if start >= 0 and start + length <= len(its_words) and (found := of.get(tuple(its_words[start : start + length]))):
                ranges.add((start, start + length))
                items.update(found)
    return sorted(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges as the fewest ranges over the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in ranges:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Add to each document n_words, the ranges of its words that are in the benchmark, and those items' ids.

    keep: columns of `docs` to return (default: all). Ranges are disjoint and
    sorted, ids are strings in order. Documents without words or hits have
    empty arrays, and so has every document if the benchmark is empty. An item
    without words never occurs; repeated items count once, and one without an
    id adds ranges but no id. Columns already named like new ones are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    keep = [c for c in keep or docs.columns if c not in ("n_words", "ranges", "items")]
    sc = docs.sparkSession.sparkContext
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    out = docs.select(*dict.fromkeys([*keep, text]))

    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        held = [(r.item_id, words(r.text)) for r in rows]
        rarity = _rarity(docs, text, sc.broadcast(frozenset(w for _, ws in held for w in ws)))
        index = sc.broadcast(_index(held, rarity, window))
        schema = blocks.schema_with(out, "n_words long, ranges array<struct<start:int,end:int>>, items array<string>")
        if part == passes - 1:
            schema = T.StructType([f for f in schema if f.name != text or text in keep])

        def run(batches: Iterator[pa.RecordBatch], index: Broadcast = index, names: list[str] = schema.names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                before = zip(*(table.column(c).to_pylist() for c in ("ranges", "items")), strict=True) if "ranges" in table.column_names else None
                n, ranges, found = [], [], []
                for t in blocks.texts(table, text):
                    its_words = words(t)
                    at, of = hits(its_words, index.value)
                    was, had = next(before) if before else ([], [])
                    n.append(len(its_words))
                    ranges.append([{"start": a, "end": b} for a, b in merged(sorted([*at, *((r["start"], r["end"]) for r in was)]))])
                    found.append(sorted({*had, *of} - {None}))
                new = {"n_words": pa.array(n, pa.int64()), "ranges": pa.array(ranges, span), "items": pa.array(found, pa.list_(pa.string()))}
                yield from blocks.replaced(table, **new).select(names).to_batches()

        out = out.mapInArrow(run, schema)
    return out
