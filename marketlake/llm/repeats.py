"""Byte strings that repeat across documents, found with suffix arrays of shards.

Every string of LENGTH bytes is filed under the smallest hash of the shorter
strings in it, so equal strings always meet in one shard. Hashes of a single
document drop out first; the passages around the others are sent to the shards,
each of which sorts the suffixes of its passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.llm import blocks, suffixes

LENGTH = 50
#: Strings filed together stand in one passage, if they follow one another; a passage has as many as a mask has bits.
PASSAGE = 64
#: Hashed length; a string of LENGTH bytes holds LENGTH - 23 of them.
HASHED = 24
#: Shards of passages for each shuffle partition: they bound the text that is sorted at once.
PARTS = 4
#: Positions hashed at once, and bytes of passages sorted at once: as many as a core's cache holds.
STRETCH = 1 << 14
SORTED = 1 << 19
_U = np.uint64
_LAST = np.iinfo(np.int64).max


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.append(_U(1), np.full(STRETCH + LENGTH, base, _U)))


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_LETTERS = np.random.default_rng(1).integers(1, 1 << 64, 256, _U, endpoint=False)


def _filed_under(data: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, the smallest hash in it. Hashes are differences of one running sum."""
    total = np.cumsum(_LETTERS[data] * _UP[: len(data)])
    h = total[HASHED - 1 :].copy()
    h[1:] -= total[:-HASHED]
    h *= _DOWN[: len(h)]
    h ^= h >> _U(32)
    h *= _U(0x7FB5D329728EA185)
    width = LENGTH - HASHED + 1
    for step in (1, 2, 4, 8, width - 16):
        h = np.minimum(h[:-step], h[step:])
    return h


@dataclass
class Passages:
    """Passages of joined documents: hash, first start, number of strings and document of each."""

    hash: np.ndarray
    first: np.ndarray
    n: np.ndarray
    doc: np.ndarray

    def where(self, chosen: np.ndarray) -> Passages:
        return Passages(self.hash[chosen], self.first[chosen], self.n[chosen], self.doc[chosen])


def filed(data: bytes, bounds: np.ndarray) -> Passages:
    """Passages of the documents between these bounds; none crosses a bound."""
    letters = np.frombuffer(data, np.uint8)
    opens = np.zeros(len(data) + 1, bool)
    opens[bounds] = True
    hashes, firsts = [np.empty(0, _U)], [np.empty(0, np.int64)]
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        h = _filed_under(letters[at : at + STRETCH + LENGTH - 1])
        new = opens[at : at + len(h)].copy()
        new[1:] |= h[1:] != h[:-1]
        new[0] |= at == 0 or h[0] != before
        before = h[-1]
        first = np.flatnonzero(new)
        hashes.append(h[first])
        firsts.append(first + at)
    h, first = np.concatenate(hashes), np.concatenate(firsts)
    doc = np.searchsorted(bounds, first, "right") - 1
    n = np.minimum(np.append(first[1:], len(data)), bounds[doc + 1] - LENGTH + 1) - first
    found = Passages(h, first, n, doc).where(n > 0)
    if len(found.n) and found.n.max() > PASSAGE:
        pieces = -(-found.n // PASSAGE)
        skipped = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PASSAGE
        found = found.where(np.repeat(np.arange(len(pieces)), pieces))
        found.first, found.n = found.first + skipped, np.minimum(found.n - skipped, PASSAGE)
    return found


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted array; the work depends on the values, not on the array's length."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _full(n: np.ndarray) -> np.ndarray:
    """A bit for each of n strings."""
    return ~_U(0) >> (PASSAGE - n).astype(_U)


def _by_shard(of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and the places that have it."""
    order = np.argsort(of.astype(np.int32), kind="stable")
    shards, first = np.unique(of[order], return_index=True)
    yield from zip(shards.tolist(), np.split(order, first[1:]) if len(shards) else [], strict=True)


def _repeated(passages: pa.Array, keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which strings of each passage begin in a smaller document than its own, as bits.

    Equal passages are one. A passage that is the only one of its hash shares
    strings with no other; the suffixes of all others are sorted, a few hashes at a time.
    """
    coded = passages.dictionary_encode()
    code, distinct = coded.indices.to_numpy(), coded.dictionary
    n = pc.binary_length(distinct).to_numpy().astype(np.int64) - LENGTH + 1
    least, under = np.full(len(distinct), _LAST), np.empty(len(distinct), _U)
    np.minimum.at(least, code, keys)
    under[code] = hashes
    full = _full(n)
    bits = np.where(least[code] < keys, full[code], _U(0))

    order = np.argsort(under)
    opens = np.append(True, under[order][1:] != under[order][:-1])
    group = np.cumsum(opens) - 1
    several = np.bincount(group)[group] > 1
    order, group = order[several], group[several]
    if not len(order):
        return bits
    # Whole groups, until their text fills a portion.
    before = np.cumsum(n[order] + LENGTH) - n[order] - LENGTH
    portion = before[np.searchsorted(group, group)] // SORTED
    owner = np.full((len(order), PASSAGE), _LAST)
    for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(portion)) + 1):
        chosen = order[part]
        smallest, start = suffixes.smallest_owner(distinct.take(pa.array(chosen)).to_pylist(), least[chosen], LENGTH)
        number = np.arange(PASSAGE)
        owner[part] = np.where(number < n[chosen][:, None], smallest[start[:, None] + np.minimum(number, n[chosen][:, None] - 1)], _LAST)
    place = np.full(len(distinct), -1)
    place[order] = np.arange(len(order))
    mixed = np.flatnonzero(place[code] >= 0)
    smaller = owner[place[code[mixed]]] < keys[mixed][:, None]
    bits[mixed] = np.packbits(smaller, axis=1, bitorder="little").view("<u8").ravel()
    return bits


def _spans(p: Passages, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches covered by the marked strings: document, begin and end in the joined text."""
    full = bits == _full(p.n)
    partly = np.flatnonzero(~full & (bits != 0))
    row, number = np.nonzero(np.unpackbits(bits[partly].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    row = partly[row]
    begin = np.append(p.first[full], p.first[row] + number)
    end = np.append(p.first[full] + p.n[full], p.first[row] + number + 1) + LENGTH - 1
    order = np.argsort(begin)
    begin, end, doc = begin[order], end[order], np.append(p.doc[full], p.doc[row])[order]
    new = np.flatnonzero(np.append(True, (begin[1:] > end[:-1]) | (doc[1:] != doc[:-1]))[: len(begin)])
    return doc[new], begin[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_bytes, ranges (bytes that repeat a smaller document), kept (the other bytes).

    A byte repeats if a string of LENGTH bytes over it also begins in a
    document with a smaller key; repeats within one document don't count.
    Keys must be unique integers; a NULL one counts as the greatest. NULL and empty texts have no bytes.
    """
    shards = blocks.shard_count(docs) * PARTS
    packed = blocks.pack(docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))).repartition(shards // PARTS, "block")

    def joined(table: pa.Table) -> tuple[bytes, np.ndarray]:
        """All texts of a block as one, and where each begins and the last ends."""
        data = [t.encode() for t in blocks.texts(table, "text")]
        return b"".join(data), np.cumsum([0, *map(len, data)])

    def hashes(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        p = filed(*joined(table))
        order = np.argsort(p.hash)
        h, doc = p.hash[order], p.doc[order]
        first = np.flatnonzero(np.append(True, h[1:] != h[:-1])[: len(h)])
        if len(first):
            found, many = h[first], np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
            for shard, at in _by_shard(found % _U(shards)):
                yield shard, pa.table({"hash": found[at], "many": many[at]})

    def shared(requests: list[pa.Table]) -> list[pa.Table]:
        asked = [r.column("hash").to_numpy() for r in requests]
        h = np.sort(np.concatenate([*asked, *(a[r.column("many").to_numpy()] for a, r in zip(asked, requests, strict=True))]))
        several = np.unique(h[1:][h[1:] == h[:-1]])
        return [pa.table({"hash": a[_among(a, several)]}) for a in asked]

    def passages(table: pa.Table, replies: dict[int, pa.Table]) -> tuple[bytes, np.ndarray, Passages, np.ndarray, list[bytes]]:
        """The joined texts, their bounds, the passages with shared hashes, the number of each among the distinct ones, and those."""
        data, bounds = joined(table)
        known = np.sort(np.concatenate([np.empty(0, _U), *(r.column("hash").to_numpy() for s, r in replies.items() if s < shards)]))
        p = filed(data, bounds)
        marked = np.zeros(1 << 20, bool)  # sorts out most of the others before the exact search
        marked[known & _U(len(marked) - 1)] = True
        p = p.where(marked[p.hash & _U(len(marked) - 1)])
        p = p.where(_among(p.hash, known))
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        number = [numbers[data[a:b]] for a, b in zip(p.first.tolist(), (p.first + p.n + LENGTH - 1).tolist(), strict=True)]
        return data, bounds, p, np.array(number, np.int64), list(numbers)

    def keys_of(table: pa.Table) -> np.ndarray:
        return pc.fill_null(table.column("key"), _LAST).to_numpy()

    def asked_for(table: pa.Table, p: Passages, number: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and smallest document of each distinct passage."""
        least, under = np.full(n, _LAST), np.empty(n, _U)
        np.minimum.at(least, number, keys_of(table)[p.doc])
        under[number] = p.hash
        return least, under

    def requests(table: pa.Table, replies: dict[int, pa.Table]) -> pa.Table:
        _, _, p, number, distinct = passages(table, replies)
        least, under = asked_for(table, p, number, len(distinct))
        whole = pa.table({"passage": pa.array(distinct, pa.binary()), "key": least, "hash": under})
        asked = [(shards + shard, blocks.dump(whole.take(pa.array(at)))) for shard, at in _by_shard(under % _U(shards))]
        return pa.table({"shard": pa.array([s for s, _ in asked], pa.int32()), "payload": pa.array([a for _, a in asked], pa.binary())})

    def sorted_out(requests: list[pa.Table]) -> list[pa.Table]:
        whole = pa.concat_tables(requests).combine_chunks()
        bits = _repeated(pa.concat_arrays(whole.column("passage").chunks), whole.column("key").to_numpy(), whole.column("hash").to_numpy())
        return [pa.table({"bits": part}) for part in np.split(bits, np.cumsum([len(r) for r in requests])[:-1])]

    def cut(table: pa.Table, replies: dict[int, pa.Table]) -> pa.Table:
        data, bounds, p, number, distinct = passages(table, replies)
        least, under = asked_for(table, p, number, len(distinct))
        told = np.zeros(len(distinct), _U)
        for shard, at in _by_shard(under % _U(shards)):
            told[at] = replies[shards + shard].column("bits").to_numpy()
        doc, begin, end = _spans(p, np.where(least[number] < keys_of(table)[p.doc], _full(p.n), told[number]))
        of = np.searchsorted(doc, np.arange(len(table) + 1))
        edges, kept = np.column_stack([begin, end]).ravel().tolist(), []
        for a, b, i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), (2 * of[:-1]).tolist(), (2 * of[1:]).tolist(), strict=True):
            inner = [a, *edges[i:j], b]
            kept.append(b"".join([data[x:y] for x, y in zip(inner[::2], inner[1::2], strict=True)]))
        spans = pa.StructArray.from_arrays([pa.array(begin - bounds[doc]), pa.array(end - bounds[doc])], ["start", "end"])
        return pa.table({"key": table.column("key"), "n_bytes": np.diff(bounds), "ranges": pa.ListArray.from_arrays(pa.array(of, pa.int32()), spans), "kept": pa.array(kept, pa.binary())})

    common = blocks.answer(blocks.ask(packed, hashes), shared)
    asked = blocks.finish(packed, common, requests, blocks.typed("shard int, block long, payload binary"))
    told = blocks.answer(asked, sorted_out)
    made = blocks.finish(packed, common.union(told), cut, blocks.typed("key long, n_bytes long, ranges array<struct<start:long,end:long>>, kept binary"))
    return made.withColumnRenamed("key", key)
