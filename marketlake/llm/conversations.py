"""Repairing the structure of conversations at the least cost.

A sound conversation has at most one system turn, then user and assistant in
turn. Each row becomes one symbol (its role and its fault). Frequent pairs of
symbols get symbols of their own, again and again (Re-Pair), so that a few rules
spell most conversations. Each rule has one table of the cheapest edits between
any two points of a conversation's grammar; it is worked out once, from the
tables of its two parts, and serves every conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root

SPACES = " \t\n\v\f\r"
RETYPE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Points of a conversation: before it, after the system turn, after a user turn, after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
POINTS, ENDS = range(4), (0, 3)
ROLES = {2: "user", 3: "assistant"}
#: A row's symbol: initial of its role (x for others), a capital if the text is cut off, - if the row must go.
SYMBOLS = "suaxSUAX-"
#: Pairs get symbols of their own in so many rounds, at most so many in each; what is left is put together per conversation.
ROUNDS, PAIRS = 5, 64
FIRST_RULE = 0x100

Rope = str | tuple  # edits in order: a text, or two ropes
Table = dict[tuple[int, int], tuple[int, Rope]]  # from point, to point: cost and edits


def spelled(rope: Rope) -> str:
    """The rope's edits as one text."""
    parts, open_ = [], [rope]
    while open_:
        r = open_.pop()
        if isinstance(r, str):
            parts.append(r)
        else:
            open_ += r[1], r[0]
    return "".join(parts)


def _keep(table: Table, way: tuple[int, int], cost: int, rope: Rope) -> None:
    """Enter edits if they are cheaper, or as cheap and first in the alphabet."""
    known = table.get(way)
    if known is None or cost < known[0] or cost == known[0] and spelled(rope) < spelled(known[1]):
        table[way] = cost, rope


def _inserted() -> Table:
    """Turns put in between two rows."""
    table: Table = {(p, p): (0, "") for p in POINTS}
    for _ in POINTS:
        for (p, q), (cost, rope) in list(table.items()):
            for role in "ua":
                if (q, role) in NEXT:
                    _keep(table, (p, NEXT[q, role]), cost + INSERT, rope + "I")
    return table


INSERTED = _inserted()


def joined(first: Table, second: Table) -> Table:
    """Edits of two stretches that follow one another (a product of tables, with the least sum)."""
    table: Table = {}
    for (p, q), (cost, rope) in first.items():
        for r in POINTS:
            if (q, r) in second:
                more, rest = second[q, r]
                _keep(table, (p, r), cost + more, (rope, rest))
    return table


def _row_table(symbol: str) -> Table:
    """Edits of one row, with the turns put in before it."""
    table: Table = {(p, p): (DELETE, "D") for p in POINTS}
    if symbol != "-":
        extra = UNFINISHED if symbol.isupper() else 0
        for (p, role), q in NEXT.items():
            if role == symbol.lower():
                _keep(table, (p, q), extra, "K")
            if role != "s":
                _keep(table, (p, q), extra + RETYPE, "R")
    return joined(INSERTED, table)


def shortened(symbols: str, rules: dict[str, str]) -> str:
    """The symbols with every pair that has a rule replaced by the rule's symbol, in the order of the rules."""
    for pair, rule in rules.items():
        symbols = symbols.replace(pair, rule)
    return symbols


def learn_rules(sequences: DataFrame) -> dict[str, str]:
    """Frequent pairs of symbols and the symbols that stand for them, counted over all rows of symbols string, n long."""
    rules: dict[str, str] = {}
    for _ in range(ROUNDS):

        def count(batches: Iterator[pa.RecordBatch], known: dict[str, str] = dict(rules)) -> Iterator[pa.RecordBatch]:
            pairs: Counter[str] = Counter()  # at most the square of the number of symbols
            for batch in batches:
                for symbols, n in zip(batch.column("symbols").to_pylist(), batch.column("n").to_pylist(), strict=True):
                    short = shortened(symbols, known)
                    for a, b in zip(short, short[1:]):
                        pairs[a + b] += n
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs.keys(), pa.string()), "n": pa.array(pairs.values(), pa.int64())})

        counted = sequences.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        frequent = counted.orderBy(F.desc("n"), "pair").limit(PAIRS).collect()
        if not frequent:
            break
        for row in frequent:
            rules[row["pair"]] = chr(FIRST_RULE + len(rules))
    return rules


class Repairs:
    """The cheapest repair of any sequence of symbols, from one table per rule."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.tables = {symbol: _row_table(symbol) for symbol in SYMBOLS}
        for pair, rule in rules.items():
            self.tables[rule] = joined(self.tables[pair[0]], self.tables[pair[1]])

    def find(self, symbols: str) -> tuple[int, str]:
        """Cost and edits: K keeps a row, R changes its role, D deletes it, I puts in a turn."""
        parts = [self.tables[s] for s in shortened(symbols, self.rules)] + [INSERTED]
        while len(parts) > 1:
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return min((cost, spelled(rope)) for (p, q), (cost, rope) in parts[0].items() if p == 0 and q in ENDS)


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]


def faults(turns: DataFrame) -> DataFrame:
    """Each row's first fault (blank, duplicate, truncated or NULL) and its place: conv_id, turn, place, initial, fault, last_initial, new_turn.

    Rows stand in the order of their turns, NULL first; rows of one turn follow by role and text.
    """
    whole = Window.partitionBy("conv_id").orderBy(*_in_order())
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.row_number().over(copies) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(whole))
    return turns.select("conv_id", "turn", F.row_number().over(whole).alias("place"), initial.alias("initial"), fault.alias("fault"), F.lag(initial).over(whole).alias("last_initial"), new_turn.alias("new_turn"))


def examine(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    `turns` has conv_id, turn (a number), role and text; other columns are ignored. Columns
    of the result: conv_id, gaps (turn numbers left out), blank, duplicate, truncated (rows
    by first fault), illegal (neighbours whose roles can't follow one another), cost, audit
    (a letter for each edit, see `Repairs.find`; of equally cheap repairs the first in the
    alphabet). Blank and repeated rows are always deleted. Rows with a NULL conv_id make up
    one conversation; a NULL role is one that never fits. An empty table gives no rows.

    Texts stay where they are: only one symbol per row is gathered for a conversation.
    """
    checkpoint_root(turns.sparkSession)
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    legal = F.concat("last_initial", "initial").isin("su", "ua", "au")
    ordered = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0))
    sequences = faults(turns).groupBy("conv_id").agg(
        gaps.cast("long").alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(F.col("last_initial").isNotNull() & ~legal).alias("illegal"), F.array_join(F.transform(ordered, lambda s: s["symbol"]), "").alias("symbols")).checkpoint()
    rules = learn_rules(sequences.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = lru_cache(1 << 16)(Repairs(rules).find)
        for batch in batches:
            found = [find(s) for s in batch.column("symbols").to_pylist()]
            yield batch.drop_columns("symbols").append_column("cost", pa.array([c for c, _ in found], pa.int64())).append_column("audit", pa.array([a for _, a in found], pa.string()))

    kept = sequences.schema.simpleString()[len("struct<"):].removesuffix(",symbols:string>")
    return sequences.mapInArrow(run, f"{kept},cost:bigint,audit:string")


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits that `examine` found: conv_id, place (from 0), role, text, edit.

    `audits` has conv_id and audit. The rows of a conversation follow one another in
    order within a partition. They pass through in sorted order and are never held together.
    """
    columns = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*columns, F.lit(None).cast("string").alias("audit")).union(audits.select("conv_id", *(F.lit(None).cast(turns.schema[c].dataType) for c in columns[1:]), "audit"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
    schema = turns.select("conv_id").withColumns({"place": F.lit(0).cast("long"), "role": F.lit(""), "text": F.lit(""), "edit": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, point, place = None, "", 0, 0, 0
        out: list[tuple] = []

        def turn(initial: str, text: str, edit: str, role: str | None = None) -> None:
            nonlocal point, place
            point = NEXT[point, initial]
            out.append((conv, place, role or ROLES[point], text, edit))
            place += 1

        def put_in() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                turn("a" if point == 2 else "u", "", "I")
                at += 1

        def made() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types, strict=True)], schema.names)
            out.clear()
            return batch

        types = [None, pa.int64(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            types[0] = batch.schema.field("conv_id").type
            for key, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")), strict=True):
                if edits is not None:
                    put_in()  # at the end of the conversation before
                    conv, audit, at, point, place = key, edits, 0, 0, 0
                    continue
                put_in()
                edit, at = audit[at], at + 1
                if edit == "K":
                    turn(role[0], text, edit, role)
                elif edit == "R":
                    turn("a" if point == 2 else "u", text, edit)
            yield made()
        put_in()
        if out:
            yield made()

    return dealt.mapInArrow(run, schema)
