"""Runs of repeated words against a search that tries every period."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import runs

rng = random.Random(11)


def every_run(words):
    """All longest stretches with a period, by start and period; multiples of a smaller period don't count."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if s:
                continue
            if i - start + q >= max(6, 4 * q) and i > start and not any(s2 == start and n2 == i - start + q for s2, n2, _ in found):
                found.append((start, i - start + q, q))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def stuck_words():
    words = [rng.choice("ab") for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(1, 3)):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 5))]
        words += (unit * 9)[: rng.randint(1, 40)] + [rng.choice("abc")]
    return words


def test_all_runs_are_found_within_each_text():
    for _ in range(300):
        texts = [stuck_words() for _ in range(3)]
        numbers = np.array([ord(w) - 97 for t in texts for w in t])
        document = np.repeat(np.arange(3), [len(t) for t in texts])
        begin = np.cumsum([0] + [len(t) for t in texts])
        expected = [(s + b, n, q) for t, b in zip(texts, begin) for s, n, q in every_run(t)]
        assert [tuple(r) for r in runs.find_runs(numbers, document).tolist()] == expected


def test_texts_lose_their_repeats(spark):
    texts = [None, "", " \n ", "a " * 9, "so  it\tgoes on", "x " + "no more tea " * 5 + "no y", *(" ".join(stuck_words()) for _ in range(40)), "one two three " * 3, "zz " * 30_000]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = runs.find(docs.withColumn("place", F.monotonically_increasing_id()).repartition(3)).orderBy("place").collect()
    assert len(rows) == len(texts)
    for t, r in zip(texts, rows):
        words = (t or "").encode().split()
        expected = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r["runs"]] == expected and r["n_words"] == len(words)
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert r["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert rows[5]["collapsed"] == "x no more tea y"
    assert runs.find(docs.limit(0)).count() == 0
