"""Repair of conversations against a search over all edits. All turns are invented, some damaged on purpose."""

import heapq
import random

from pyspark.sql import functions as F

from marketlake.llm import conversations

rng = random.Random(13)


def cheapest(symbols):
    """Least cost and first edits in the alphabet, by trying edits in the order of their cost."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(symbols) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in follow[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 3, edits + "I", at, role))
        if at < len(symbols):
            s = symbols[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if s != "-":
                extra = 3 * s.isupper()
                for role in follow[last]:
                    if role == s.lower():
                        heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role))
                    if role != "s":
                        heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, role))


def test_rules_give_the_cheapest_repair_of_any_sequence():
    for _ in range(150):
        rules, symbols = {}, list(conversations.SYMBOLS)
        for _ in range(rng.randint(0, 20)):
            rules.setdefault(rng.choice(symbols) + rng.choice(symbols), chr(conversations.FIRST_RULE + len(rules)))
            symbols = list(conversations.SYMBOLS) + list(rules.values())
        repairs = conversations.Repairs(rules)
        for _ in range(20):
            sequence = "".join(rng.choices("suauauaSUAX-x", k=rng.randint(0, 14)))
            assert repairs.find(sequence) == cheapest(sequence)


def test_conversations_are_examined_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "It rains."),
        (2, 0, "user", "Hello!"), (2, 3, "assistant", " \n"), (2, 4, "user", "Hello!"), (2, 4, "assistant", "Well, I thi"),
        (3, None, None, None),
        (None, 5, "user", "Anyone?"), (None, None, "tool", "No."),
        (4, 7, "assistant", "So?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string").repartition(4)
    found = {r["conv_id"]: r for r in conversations.examine(turns).collect()}
    assert {c: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for c, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 11, "KDKD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 1, *cheapest("xu")), 4: (0, 0, 0, 0, 0, 3, "IK")}
    repaired = conversations.repair(turns, spark.createDataFrame([(c, r["audit"]) for c, r in found.items()], "conv_id long, audit string"))
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert lines[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "It rains.")]
    assert lines[2] == [("user", "Hello!"), ("assistant", "Well, I thi")]
    assert lines[4] == [("user", ""), ("assistant", "So?")] and 3 not in lines
    assert conversations.examine(turns.limit(0)).count() == 0


def test_one_very_long_conversation(spark):
    long = spark.range(20_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    found = conversations.examine(long.where("turn != 10001"))
    row = found.first()
    assert (row["gaps"], row["cost"], row["audit"].count("K")) == (1, 3, 19_999)
    assert conversations.repair(long.where("turn != 10001"), found).count() == 20_000
