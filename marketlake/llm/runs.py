"""Runs: stretches of words that repeat with a period, as generated text does when it gets stuck.

A run of period q makes the suffixes at i and i + q share all words up to the
run's end. Suffixes are united in the order of the number of words they share,
most first, in sets of text positions. Whenever two positions become neighbours
in a set and their distance fits several times into the words they share, they
show a run. Every run appears this way at its first position, so each is found
once.

Texts are handled a few megabytes at a time, in one array of word numbers.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm import blocks

#: A run has at least so many words, and at least so many periods.
WORDS, PERIODS = 6, 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ADDED = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _ranks(text: np.ndarray) -> np.ndarray:
    """The place of every suffix in order: order them by 1 word, then by 2, 4, 8, ... until all differ."""
    ranks, reach = np.unique(text, return_inverse=True)[1], 1
    while len(ranks) and ranks.max() + 1 < len(ranks):
        after = np.append(ranks[reach:] + 1, np.zeros(min(reach, len(ranks)), np.int64))
        ranks, reach = np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1], reach * 2
    return ranks


def _shared(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Number of words that each suffix in order shares with the one before it.

    In text order the number falls by one from each suffix to the next unless the
    words before the two differ, so only there words are compared.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    place = np.arange(len(text))
    fresh = (place == 0) | (before <= 0) | (text[place - 1] != text[before - 1])
    shared, depth = np.zeros(len(text), np.int64), 0
    active = np.flatnonzero(fresh & (before >= 0))
    while len(active):
        inside = active[np.maximum(active, before[active]) + depth < len(text)]
        active = inside[text[inside + depth] == text[before[inside] + depth]]
        depth += 1
        shared[active] = depth
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return (shared[last] - (place - last))[order]


def _repeated(text: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Whether a place lies in WORDS - 1 words in a row that its document holds more than once; all words of runs do."""
    width = WORDS - 1
    if len(text) < width:
        return np.zeros(len(text), bool)
    strings = document[: 1 - width].astype(np.uint64)
    for k in range(width):  # equal strings get equal numbers; rare chance matches only add places to look at
        strings = (strings ^ (strings >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + text[k : len(text) - width + 1 + k].astype(np.uint64)
    order = np.argsort(strings, kind="stable")
    same = strings[order[1:]] == strings[order[:-1]]
    again = np.zeros(len(strings), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(text), bool)
    for k in range(width):
        inside[k : len(text) - width + 1 + k] |= again
    return inside


def find_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, by start and period.

    `words` are numbers from 0, `document` the number of the document of each; no run crosses documents.
    """
    places = np.flatnonzero(_repeated(words, document))
    if not len(places):
        return np.empty((0, 3), np.int64)
    # One text of all stretches to look at, with a different stop after each.
    cut = np.flatnonzero((np.diff(places) > 1) | (document[places[1:]] != document[places[:-1]])) + 1
    stops = words.max() + 1 + np.arange(len(cut) + 1)
    text = np.insert(words[places], np.append(cut, len(places)), stops)
    origin = np.insert(places, np.append(cut, len(places)), -1)
    seeds = _seeds(text)
    first = (seeds[:, 0] == 0) | (text[seeds[:, 0] - 1] != text[seeds[:, 0] + seeds[:, 1] - 1])  # the run doesn't begin earlier
    seeds = seeds[first & (seeds[:, 1] + seeds[:, 2] >= np.maximum(WORDS, PERIODS * seeds[:, 1]))]
    start, period, length = origin[seeds[:, 0]], seeds[:, 1], seeds[:, 1] + seeds[:, 2]
    by = np.lexsort((period, length, start))
    start, period, length = start[by], period[by], length[by]
    # A stretch with period q has the periods 2q, 3q, ... too; only the smallest counts.
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    found = np.stack([start, length, period], 1)[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _seeds(text: np.ndarray) -> np.ndarray:
    """Positions that become neighbours while suffixes are united: first one, distance, words shared."""
    order = np.argsort(_ranks(text))
    shared = _shared(text, order)
    edges = np.flatnonzero(shared >= WORDS - 1)  # a run of period q shares its length less q
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent, sets = list(range(len(text))), {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    seeds: list[tuple[int, int, int]] = []
    for a, b, common in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist(), strict=True):
        a, b = root(a), root(b)
        many, few = sets.pop(a, [a]), sets.pop(b, [b])
        if len(many) < len(few):
            a, b, many, few = b, a, few, many
        reach = common // (PERIODS - 1)
        for x in few:
            k = bisect(many, x)
            if k and x - many[k - 1] <= reach:
                seeds.append((many[k - 1], x - many[k - 1], common))
            if k < len(many) and many[k] - x <= reach:
                seeds.append((x, many[k] - x, common))
        for x in few:
            insort(many, x)
        parent[b], sets[a] = a, many
    return np.array(seeds, np.int64).reshape(-1, 3)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, runs and the text without the repeats (collapsed).

    Words stand between blanks. `runs` has the start and length in words and the smallest
    period of every longest stretch with at least WORDS words and PERIODS periods, by start
    and period. `collapsed` keeps the first period of each run and all words outside runs,
    one space between them.

    Columns of these names are replaced. NULL and empty texts have no words, and `collapsed`
    is then empty. Repeated rows and keys are no matter, as every row stands for itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            words = [t.encode().split() for t in blocks.texts(table, text)]
            n = np.array([len(w) for w in words], np.int64)
            begin = np.cumsum(n) - n
            document = np.repeat(np.arange(len(n)), n)
            number = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(number, document)
            change = np.zeros(len(number) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            of = document[runs[:, 0]]
            parts = [b" ".join(compress(w, kept[b : b + len(w)].tolist()) if touched else w).decode() for w, b, touched in zip(words, begin.tolist(), np.bincount(of, minlength=len(n)) > 0, strict=True)]
            found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begin[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(n)))), pa.int32())
            out = blocks.replaced(table, n_words=pa.array(n), runs=pa.ListArray.from_arrays(offsets, found), collapsed=pa.array(parts, pa.string()))
            yield from out.combine_chunks().to_batches()

    return docs.mapInArrow(run, blocks.schema_with(docs, _ADDED))
