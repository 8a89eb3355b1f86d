"""Lookups between documents and a key space too large for one machine.

Documents travel as blocks of a few megabytes of text. Each block asks every
shard of the key space once for all keys it holds, so a key that fills half of
the corpus still costs one entry per block, and no row per word is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 8 << 20
_ZSTD = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))


def dump(table: pa.Table) -> bytes:
    """The table as one compressed buffer."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=_ZSTD) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def load(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def texts(table: pa.Table, column: str) -> list[str]:
    """The column's values; NULL counts as the empty text."""
    return [x or "" for x in table.column(column).to_pylist()]


def replaced(table: pa.Table, **columns: pa.Array) -> pa.Table:
    """The table with these columns at its end; columns of the same names go."""
    table = table.drop_columns([c for c in columns if c in table.column_names])
    for name, values in columns.items():
        table = table.append_column(name, values)
    return table


def typed(columns: str) -> T.StructType:
    """The schema of a list like "id long, text string"."""
    return T.StructType.fromDDL(columns)


def schema_with(docs: DataFrame, added: str) -> T.StructType:
    """The schema that `replaced` leaves."""
    new = typed(added)
    return T.StructType([f for f in docs.schema if f.name not in new.names] + list(new))


def pack(docs: DataFrame) -> DataFrame:
    """All columns of `docs` as compressed blocks: block long, payload binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, size, n = TaskContext.get().partitionId() << 32, [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([first + n], pa.int64()), "payload": pa.array([dump(pa.Table.from_batches(held))], pa.binary())})

        for batch in batches:
            step = max(1, int(batch.num_rows * BLOCK_BYTES / max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                held.append(part)
                size += part.nbytes
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size, n = [], 0, n + 1
        if held:
            yield block()

    return docs.mapInArrow(run, "block long, payload binary")


def long_rows(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time: ten thousand long texts at once would fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def shard_count(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ask(blocks: DataFrame, keys: Callable[[pa.Table], Iterator[tuple[int, pa.Table]]]) -> DataFrame:
    """`keys` yields (shard, table of distinct keys) for a block: shard int, block long, payload binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch.column("block").to_pylist(), batch.column("payload"), strict=True):
                asked = [(shard, dump(t)) for shard, t in keys(load(payload.as_buffer()))]
                yield pa.RecordBatch.from_pydict({"shard": pa.array([s for s, _ in asked], pa.int32()), "block": pa.array([block] * len(asked), pa.int64()), "payload": pa.array([p for _, p in asked], pa.binary())})

    return blocks.mapInArrow(run, "shard int, block long, payload binary")


def answer(asked: DataFrame, reply: Callable[[list[pa.Table]], list[pa.Table]]) -> DataFrame:
    """`reply` gets all requests of a shard and returns one table for each, in order: block long, shard int, payload binary."""

    def run(group: pa.Table) -> pa.Table:
        replies = reply([load(p.as_buffer()) for p in group.column("payload")])
        return pa.table({"block": group.column("block"), "shard": group.column("shard"), "payload": pa.array([dump(t) for t in replies], pa.binary())})

    return asked.groupBy("shard").applyInArrow(run, "block long, shard int, payload binary")


def answer_from(asked: DataFrame, table: DataFrame, reply: Callable[[list[pa.Table], pa.Table], list[pa.Table]]) -> DataFrame:
    """Like `answer`; `reply` also gets the rows of `table` that have the shard (its column `shard`)."""

    def run(group: pa.Table, rows: pa.Table) -> pa.Table:
        replies = reply([load(p.as_buffer()) for p in group.column("payload")], rows)
        return pa.table({"block": group.column("block"), "shard": group.column("shard"), "payload": pa.array([dump(t) for t in replies], pa.binary())})

    return asked.groupBy("shard").cogroup(table.groupBy("shard")).applyInArrow(run, "block long, shard int, payload binary")


def finish(blocks: DataFrame, answered: DataFrame, use: Callable[[pa.Table, dict[int, pa.Table]], pa.Table], schema: T.StructType) -> DataFrame:
    """Bring each block and the answers to it together: `use` gets the answers by shard and makes the result rows.

    A column `block` in the schema is filled in here.
    """
    out = to_arrow_schema(schema)

    def run(block: pa.Table, replies: pa.Table) -> pa.Table:
        tables = {shard: load(p.as_buffer()) for shard, p in zip(replies.column("shard").to_pylist(), replies.column("payload"), strict=True)}
        parts = [use(load(p.as_buffer()), tables) for p in block.column("payload")]
        if "block" in out.names:
            parts = [p.append_column("block", pa.array([b] * len(p), pa.int64())) for b, p in zip(block.column("block").to_pylist(), parts, strict=True)]
        made = pa.concat_tables([p.select(out.names).cast(out) for p in parts]) if parts else out.empty_table()
        pa.default_memory_pool().release_unused()
        return made

    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(run, schema)
