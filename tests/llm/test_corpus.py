"""Corpus operators against plain recomputation, on invented texts with odd rows among them."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import bpe, components, decontamination, language_model, licences, near_duplicates, pii, repeats, sharding, suffixes, token_files, vector_links

SCHEMA = "doc_id long, text string, lang string, extra string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(400)] + ["über", "año", "日本", "it's", "3.5"]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


PASSAGE = prose(60)
LONG = prose(120)
TEXTS = [None, "", " ", "\n \n  x\t\x00 y  ", "one", LONG, LONG, LONG + " end", PASSAGE + " " + prose(50), prose(40) + " " + PASSAGE, prose(20_000), "ab" * 400, "ab" * 300, *(prose(80) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    rows = frame.collect()
    assert len(rows) == len({r[0] for r in rows}) == len(TEXTS)
    return {r["doc_id"]: r for r in rows}


def test_bpe_equals_the_library_and_decodes(docs, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    clash = docs.withColumn("token_ids", F.lit("replaced"))
    for i, r in by_id(bpe.decode(bpe.encode(clash, ranks), ranks)).items():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(TEXTS[i] or "")
        assert r["decoded"] == (TEXTS[i] or "").encode() and r["extra"] == "x"
    assert bpe.encode(empty, ranks).count() == 0


def test_token_files_return_what_was_written(spark, docs, empty, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    token_files.write(docs, f"{tmp_path}/some", definition, 1)
    start = 0
    for r in token_files.read(spark, f"{tmp_path}/some").orderBy("key").collect():
        ids = [*library.encode(TEXTS[r["key"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert [r["key"] for r in token_files.read(spark, f"{tmp_path}/some", [7]).collect()] == [7]
    token_files.write(empty, f"{tmp_path}/none", definition, 1)
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


def test_accented_words_need_the_whole_tokenizer_only_for_their_marks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    text, asked, whole = "Élan, déjà!! Größe... it's über", [], encoder._whole
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "_whole", lambda word: asked.append(word) or whole(word))
    assert np.frombuffer(encoder.ids(text), f"<u{encoder.width}").tolist() == expected
    assert sorted(asked) == ["!!", ",", "...", "it's"]


def test_repeated_bytes_equal_brute_force(docs, empty):
    found, seen = by_id(repeats.find(docs)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k : k + repeats.LENGTH] for k in range(len(data) - repeats.LENGTH + 1)]
        covered = {k + j for k, s in enumerate(strings) if s in seen for j in range(repeats.LENGTH)}
        assert found[i]["kept"] == bytes(c for k, c in enumerate(data) if k not in covered)
        assert sum(r["end"] - r["start"] for r in found[i]["ranges"]) == len(covered)
        seen.update(strings)
    assert repeats.find(empty).count() == 0


def test_document_without_a_key_loses_what_others_hold(spark):
    text = "".join(chr(97 + k * k % 23) for k in range(90)) + "x" * 300
    found = repeats.find(spark.createDataFrame([(None, text + "!"), (4, text)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == {4: text.encode(), None: b"!"}


def test_suffix_array_orders_suffixes():
    for _ in range(100):
        text, _ = suffixes._joined([bytes(rng.choices(b"ab\0", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 5))])
        letters = text.tolist()
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])


def test_shards_are_gapless_and_a_new_one_only_takes(docs, empty):
    tree = sharding.balanced_tree(24)
    rows = by_id(sharding.assign(docs.withColumn("slot", F.lit("replaced")), tree).withColumn("grown", sharding.place(sharding.with_shard(tree, 24), F.col("doc_id"))))
    slots = Counter(r["shard"] for r in rows.values())
    assert {(r["shard"], r["slot"]) for r in rows.values()} == {(s, i) for s, n in slots.items() for i in range(n)}
    assert all(r["grown"] in (r["shard"], 24) for r in rows.values())
    assert sharding.assign(empty, tree).count() == 0


def test_weights_decide_the_share_of_a_shard(spark):
    tree = {"a": {"r": {0: 3.0, 1: 1.0}}, "b": {"r": {2: 4.0}}}
    n = Counter(r[0] for r in spark.range(20_000).select(sharding.place(tree, F.col("id"))).collect())
    assert [n[s] / 20_000 for s in range(3)] == pytest.approx([3 / 8, 1 / 8, 1 / 2], abs=0.02)


def test_near_duplicates_join_copies_and_leave_the_rest(docs, empty):
    found = {i: r["class_id"] for i, r in by_id(near_duplicates.classes(docs)).items()}
    assert found[6] == found[7] == 5
    assert all(c == i for i, c in found.items() if i not in (6, 7))
    assert near_duplicates.classes(empty).count() == 0
    repeated = docs.where("doc_id in (5, 7)").union(docs.where("doc_id = 7")).union(docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted((r["doc_id"] or 0, r["class_id"] or 0) for r in near_duplicates.classes(repeated).collect()) == [(0, 0), (5, 5), (7, 5), (7, 5)]


def test_near_duplicates_among_many_variants_of_one_text(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    base = prose(150).split()
    variants = [base[:at] + prose(25).split() + base[at + 25 :] for at in range(0, 120, 3)]
    texts = [" ".join(v) for v in variants] + [" ".join([*v[: -1 - i % 3], "end"]) for i, v in enumerate(variants)]
    grams = [Counter(zip(*(t.split()[i:] for i in range(5)), strict=False)) for t in texts]
    component = list(range(len(texts)))
    for i, x in enumerate(grams):
        for j, y in enumerate(grams[:i]):
            if (x & y).total() >= 0.8 * (x | y).total():
                component = [min(component[i], component[j]) if c in (component[i], component[j]) else c for c in component]
    assert len(set(component)) > 10
    found = near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(component))


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    wa, wb = (np.where(x % 3 == 0, 2.5, 1.0) for x in (a, b))
    both = wa[100:].sum()
    same = near_duplicates.signature(a, wa, 2000) == near_duplicates.signature(b, wb, 2000)
    assert same.mean() == pytest.approx(both / (wa.sum() + wb.sum() - both), abs=0.05)


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + draw.normal(size=8) * 0.25).astype(np.float32).tolist() for i in range(300)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    rows = [(i, v, i % 2 if i % 50 else None) for i, v in enumerate([*vectors, *vectors[:40], *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = [(i, np.array(v, float), label) for i, v, label in rows[:340] if label is not None]
    near = {i: [j for j, w, m in good if i != j and label == m and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93] for i, v, label in good}
    component = {i: i for i, _, _ in rows}
    while any(component[j] < component[i] for i in near for j in near[i]):
        component |= {i: min([component[i], *(component[j] for j in near[i])]) for i in near}
    assert sum(map(len, near.values())) > 300
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link(frame).collect()} == {i: (len(near.get(i, [])), c) for i, c in component.items()}
    assert vector_links.link(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r["id"]: r["component"] for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_benchmark_words_equal_brute_force(spark, docs, empty, monkeypatch):
    items = [(1, PASSAGE[:200].upper()), (1, "one"), (2, None), (3, ""), (None, prose(12)), (10, "x, Y!"), (11, prose(30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def lower(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    runs = {(str(i), tuple(w[k : k + 10])) for i, t in items if (w := lower(t)) for k in range(max(1, len(w) - 9))}
    for size in (decontamination.PASS_BYTES, 300):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        for i, r in by_id(decontamination.find(docs, benchmark)).items():
            words = lower(TEXTS[i])
            at = [(item, k, len(run)) for item, run in runs for k in range(len(words) - len(run) + 1) if words[k] == run[0] and tuple(words[k : k + len(run)]) == run]
            hit = {k + j for _, k, n in at for j in range(n)}
            assert (r["n_words"], r["items"]) == (len(words), sorted({item for item, _, _ in at} - {"None"}))
            assert {k for s in r["ranges"] for k in range(s["start"], s["end"])} == hit
    assert decontamination.find(empty, benchmark).count() == 0
    assert decontamination.find(docs, benchmark.limit(0)).where(F.size("ranges") > 0).count() == 0


def test_personal_data_is_found_confirmed_and_removed(spark, docs):
    # Invented addresses and published example numbers.
    text = "Write to a@b.example.org_d@e.example or call +1 (555) 010-9999. Card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255, not 10.0.0.256. IBAN GB82 WEST 1234 5698 7654 32."
    kinds = [(s.kind, text[s.start : s.end]) for s in pii.find(text)]
    assert kinds == [("email", "a@b.example.org"), ("email", "_d@e.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    row = pii.scan(spark.createDataFrame([(1, text)], "doc_id long, text string"), redacted=True).first()
    assert "[CARD], not 4111 1111 1111 1112" in row["text"]
    assert pii.find("security number 123-45-6789") and not pii.find("part 123-45-6789")
    assert {i: r["text"] for i, r in by_id(pii.scan(docs, redacted=True)).items()} == dict(enumerate(TEXTS))


def test_account_numbers_end_where_their_country_says():
    # Published example numbers.
    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    text = "{} BIC COBADEFFXXX, {} EUR 500 {} {}".format(*numbers, numbers[0])
    assert [text[s.start : s.end] for s in pii.find(text) if s.kind == "iban"] == [*numbers, numbers[0]]
    assert not [s for s in pii.find("DE89370400440532013001 BIC COBADEFFXXX") if s.kind == "iban"]


def test_unlikely_text_is_rejected_and_clean_text_kept(spark, empty):
    good = [(i, prose(80), "en", "x") for i in range(200)]
    bad = [(200 + i, "".join(rng.choices("#$%&XQZ!", k=400)), "en", "x") for i in range(5)] + [(300, None, "en", "x"), (301, "", None, "x")]
    frame = spark.createDataFrame(good + bad, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    kept = {r["doc_id"] for r in language_model.judge(frame, trusted).where("kept").collect()}
    assert kept >= {300, 301} and not kept & set(range(200, 205)) and len(kept & set(range(100, 200))) >= 98
    assert language_model.judge(empty, trusted).count() == 0
    assert language_model.judge(frame, trusted.limit(0)).where("kept").count() == len(good + bad)


def test_a_few_toxic_words_in_normal_text_are_enough(spark):
    # Invented words stand for insults.
    insults = ["vukgum", "wyzzock", "pfumquav"]

    def insulting(n):
        said = prose(n).split()
        for at in rng.sample(range(n), 2):
            said[at] = rng.choice(insults)
        return " ".join(said)

    texts = [prose(80) for _ in range(200)] + [insulting(80) for _ in range(60)] + [insulting(600)]
    frame = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)
    trusted, toxic = (spark.range(*ids).withColumnRenamed("id", "doc_id") for ids in ((0, 100), (200, 230)))
    kept = {r["doc_id"] for r in language_model.judge(frame, trusted, toxic).where("kept").collect()}
    assert not kept & set(range(200, 261)) and len(kept & set(range(100, 200))) >= 97


def test_texts_are_grouped_with_answers_once(spark):
    docs = spark.createDataFrame([(i, prose(20), "en", "x") for i in range(20)], SCHEMA)
    scored = language_model.score(docs, docs.where("doc_id < 10"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 3  # examples named, surprises looked up, texts scored


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "some code"), ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."), ("a/y.py", "text\nThis work is licensed under the GNU General Public License, version 3."), ("z.py", None), (None, "driver licence"), ("a/z.py", "driver's licence and other papers were lost on the way")]
    found = {r["path"]: (r["licence"], r["origin"], r["directory"]) for r in licences.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "file", None), "a/b/c/x.py": ("Apache-2.0", "directory", "a/b"), "a/b/COPYING.txt": ("Apache-2.0", "file", None), "a/y.py": ("GPL-3.0", "file", None), "z.py": (None, None, None), None: (None, None, None), "a/z.py": ("MIT", "directory", "a")}


def test_licence_texts_and_headers_are_told_apart(spark):
    texts = {licence: t for level, licence, t in licences.templates() if level == licences.TEXT}
    gnu2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License along
with this program; if not, write to the Free Software Foundation, Inc.,
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""
    headers = {licence: t for level, licence, t in licences.templates() if level == licences.BLOCK} | {"GPL-2.0": gnu2}
    files, expected = [], {}
    for licence, t in texts.items():
        files.append((f"text/{licence}/LICENSE", t.replace("<year>", "2024").replace("<owner>", "Example Makers")))
        files.append((f"text/{licence}/src/a.py", "x = 1"))
        expected |= {f"text/{licence}/LICENSE": ([licence], "file"), f"text/{licence}/src/a.py": ([], "directory")}
    for licence, t in headers.items():
        commented = "".join(f"# {line}".rstrip() + "\n" for line in f"Copyright 2024 Example Makers\n\n{t}".split("\n"))
        files += [(f"code/{licence}.py", f"{commented}import os\n" + prose(3000)), (f"plain/{licence}.txt", f"{prose(300)}\n\n{t}\n\n{prose(3000)}")]
        expected |= {f"code/{licence}.py": ([licence], "file"), f"plain/{licence}.txt": ([licence], "file")}
    found = {r["path"]: r for r in licences.scan(spark.createDataFrame(files, "path string, text string").repartition(3)).collect()}
    assert {path: (r["licences"], r["origin"]) for path, r in found.items()} == expected
    assert all(found[f"text/{licence}/src/a.py"]["licence"] == licence for licence in texts)
    assert licences.scan(spark.createDataFrame([], "path string, text string")).count() == 0
