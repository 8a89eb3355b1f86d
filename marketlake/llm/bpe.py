"""Byte-level BPE encoding and decoding, each distinct word of the corpus encoded once.

Texts are cut before single spaces, where the split pattern always ends a
match, so a cut piece encodes alike wherever it stands. Pieces are gathered
over all documents, encoded once each, and put back by position.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from marketlake.llm import blocks

#: Splits a text into the pieces that are merged on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than the space and the line feed.
OTHER_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def words(text: str) -> list[str]:
    """Pieces of the text, in order, that encode the same alone as in place."""
    if "\0" in text or "  " in text or " \n" in text or "\n " in text or any(c in text for c in OTHER_SPACE):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the ids of each text as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids (an empty value); repeated rows and ties
    are encoded alike; a column already named `out` is replaced.
    """
    shards = blocks.shard_count(docs)
    packed = blocks.pack(docs).repartition(shards, "block")

    def distinct(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        seen: set[str] = set()
        for t in blocks.texts(table, text):
            seen.update(words(t))
        parts = defaultdict(list)
        for word in sorted(seen):
            parts[zlib.crc32(word.encode()) % shards].append(word)
        for shard, part in parts.items():
            yield shard, pa.table({"word": part})

    def encoded(requests: list[pa.Table]) -> list[pa.Table]:
        bpe, known, replies = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), {}, []
        for request in requests:
            asked = request.column("word").to_pylist()
            for word in asked:
                if word not in known:
                    known[word] = array("I", bpe.encode_ordinary(word)).tobytes()
            replies.append(pa.table({"ids": pa.array([known[w] for w in asked], pa.binary())}))
        return replies

    def assembled(table: pa.Table, replies: dict[int, pa.Table]) -> pa.Table:
        ids: dict[str, bytes] = {}
        for shard, asked in distinct(table):
            ids.update(zip(asked.column("word").to_pylist(), replies[shard].column("ids").to_pylist(), strict=True))
        return blocks.replaced(table, **{out: pa.array([b"".join(map(ids.__getitem__, words(t))) for t in blocks.texts(table, text)], pa.binary())})

    answered = blocks.answer(blocks.ask(packed, distinct), encoded)
    return blocks.finish(packed, answered, assembled, blocks.schema_with(docs, f"`{out}` binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; NULL ids give no bytes, an unknown id raises KeyError.

    The token table has as many rows as the vocabulary, whatever the corpus,
    and goes to every task.
    """
    schema = blocks.schema_with(encoded, f"`{out}` binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                table = pa.Table.from_batches([batch.slice(at, 256)])
                decoded = [b"".join(map(token.__getitem__, array("I", x or b""))) for x in table.column(ids).to_pylist()]
                yield from blocks.replaced(table, **{out: pa.array(decoded, pa.binary())}).to_batches()

    return encoded.mapInArrow(run, schema)
