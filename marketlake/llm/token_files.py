"""Token ids in files: one compressed frame per document, all with a shared dictionary.

A corpus folder holds three Parquet tables:

* ``tokens``: blocks of documents in ascending id order. ``payload`` is the
  documents' zstandard frames end to end; ``offsets`` says where each begins.
* ``parts``: how many ids stand before each part of ``tokens``.
* ``dictionary``: the zstandard dictionary, its SHA-256 and the bytes per id.

A short document is read by its block's id range and its offset, without
decompressing its neighbours.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import blocks
from marketlake.session import checkpoint_root

#: The dictionary is trained on the first SAMPLE_IDS ids of this many documents.
SAMPLE_DOCS = 1000
SAMPLE_IDS = 2048
DICTIONARY_BYTES = 64 << 10
PAYLOAD_BYTES = 4 << 20
#: Entries that each of a worker's two memories holds; beyond it that memory starts afresh.
CACHE_WORDS = 600_000
#: Letters up to U+00FF, and the ASCII punctuation after them.
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"


class WordEncoder:
    """Ids of texts whose words are remembered.

    For tokenizers that drop white space and split letters from punctuation:
    each word then encodes alike wherever it stands. Words of ASCII and accented
    Latin letters go straight to the merge model, all others through the whole
    tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {"": b""}
        self.plain: dict[str, bytes] = {"": b""}
        # How the tokenizer hands these letters to its merge model.
        self.spelt = {ord(c): "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in _ACCENTED}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _word(self, word: str) -> bytes:
        if not (m := _LETTERS.fullmatch(word)):
            return self._whole(word)
        letters, marks = m[1].lower(), m[2]
        if (ids := self.plain.get(letters)) is None:
            spelt = letters if letters.isascii() else letters.translate(self.spelt)
            ids = self.plain[letters] = np.array([t.id for t in self.model.tokenize(spelt)], f"<u{self.width}").tobytes()
        if marks not in self.plain:
            self.plain[marks] = self._whole(marks)
        return ids + self.plain[marks]

    def ids(self, text: str) -> bytes:
        """Little-endian ids of `width` bytes."""
        if len(self.known) > CACHE_WORDS:
            self.known = {"": b""}
        if len(self.plain) > CACHE_WORDS:
            self.plain = {"": b""}
        known, words = self.known, text.replace("\n", " ").split(" ")
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer (the text of its JSON file)."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def train_dictionary(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> bytes:
    """A dictionary for id arrays; empty if there is too little text to train one.

    The sample has at most SAMPLE_DOCS documents, picked by a hash of their
    key. It decides how small files get, never what they hold.
    """
    picked = docs.select(key).orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"ids": pa.array([e.ids((t or "")[: 8 * SAMPLE_IDS])[: e.width * SAMPLE_IDS] for t in batch.column(0).to_pylist()], pa.binary())})

    sample = [bytes(r.ids) for r in docs.join(F.broadcast(picked), key, "left_semi").select(text).mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, sample)) // 8), sorted(x for x in sample if x)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append `end_id`, and write the corpus into a new folder.

    NULL and empty texts hold the end id alone. Rows with equal keys follow one
    another in any order. An empty table gives a corpus without blocks.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, key, text)
    name = hashlib.sha256(dictionary).hexdigest()
    width = encoder(tokenizer).width
    spark.createDataFrame([(name, dictionary, width)], "dictionary string, bytes binary, width int").coalesce(1).write.parquet(f"{folder}/dictionary")
    kind = docs.schema[key].dataType.simpleString()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(tokenizer)
        end = end_id.to_bytes(e.width, "little")
        small = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_content_size=True)
        for batch in batches:
            ids = [e.ids(t or "") + end for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) // e.width for x in ids], pa.int64()), pa.array([small.compress(x) for x in ids], pa.binary())], ["key", "n", "frame"])

    # Sorting samples its input, so the encoded frames are written down before.
    staged = f"{checkpoint_root(spark)}/token-frames-{uuid.uuid4().hex}"
    docs.select(key, text).mapInArrow(frames, f"key {kind}, n long, frame binary").write.option("compression", "none").parquet(staged)
    in_order = spark.read.parquet(staged).repartitionByRange(blocks.shard_count(docs), "key").sortWithinPartitions("key")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            keys, n, data = zip(*held, strict=True)
            at = [0, *np.cumsum([len(x) for x in data]).tolist()]
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()), "first": pa.array(keys[:1], key_type), "last": pa.array(keys[-1:], key_type), "keys": pa.array([keys], pa.list_(key_type)), "n_tokens": pa.array([n], pa.list_(pa.int64())), "offsets": pa.array([at], pa.list_(pa.int64())), "dictionary": [name], "payload": pa.array([b"".join(data)], pa.binary())})

        for batch in batches:
            key_type = batch.schema.field("key").type
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[2])
                if size >= PAYLOAD_BYTES:
                    yield block()
                    start, held, size = start + sum(n for _, n, _ in held), [], 0
        if held:
            yield block()

    layout = f"part int, start long, first {kind}, last {kind}, keys array<{kind}>, n_tokens array<long>, offsets array<long>, dictionary string, payload binary"
    in_order.mapInArrow(packed, layout).write.option("compression", "none").parquet(f"{folder}/tokens")
    sizes = spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row for each written file.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")).coalesce(1).write.parquet(f"{folder}/parts")


def read(spark: SparkSession, folder: str, keys: list | None = None) -> DataFrame:
    """Documents of a corpus folder: key, start (ids before it), n_tokens, ids (little-endian unsigned 32-bit).

    keys: read these documents only. Files whose dictionary doesn't match the
    hash in their blocks raise ValueError.
    """
    name, dictionary, width = spark.read.parquet(f"{folder}/dictionary").first()
    tokens = spark.read.parquet(f"{folder}/tokens")
    if keys is not None:
        wanted = F.lit(False)
        for k in keys:
            wanted |= (F.col("first") <= k) & (F.col("last") >= k)
        tokens = tokens.where(wanted)
    dictionary, chosen = bytes(dictionary), None if keys is None else frozenset(keys)
    kind = tokens.schema["first"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row] for c in batch.schema.names}
                if b["dictionary"].as_py() != name or hashlib.sha256(dictionary).hexdigest() != name:
                    raise ValueError("the block was written with another dictionary")
                n, at, data = b["n_tokens"].as_py(), b["offsets"].as_py(), b["payload"].as_buffer()
                start = b["start"].as_py() + b["before"].as_py()
                out = []
                for i, key in enumerate(b["keys"].as_py()):
                    if chosen is None or key in chosen:
                        ids = np.frombuffer(opened.decompress(data[at[i] : at[i + 1]]), f"<u{width}")
                        out.append((key, start, n[i], ids.astype("<u4").tobytes()))
                    start += n[i]
                if out:
                    k, s, m, x = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(k, batch.schema.field("first").type), pa.array(s, pa.int64()), pa.array(m, pa.int64()), pa.array(x, pa.binary())], ["key", "start", "n_tokens", "ids"])

    parts = spark.read.parquet(f"{folder}/parts")
    return tokens.join(F.broadcast(parts), "part").mapInArrow(run, f"key {kind}, start long, n_tokens long, ids binary")
