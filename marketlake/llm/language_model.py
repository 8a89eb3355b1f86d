"""Quality of documents by the perplexity of a Kneser-Ney model of trusted text.

The model counts runs of four UTF-16 units, so it knows neither a vocabulary
nor a language. A run is one 64-bit number, its latest unit lowest. Documents
are scored by joins with the counts, which are split over the cluster; how
unlikely a document may be is learnt for each language from the trusted ones.

A few insults hardly change how likely a document is. A second model therefore
adapts the first to toxic text, and each word is compared under both: one word
that speaks strongly for toxic text is enough, and so are many that do weakly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import blocks
from marketlake.session import checkpoint_root, stored

ORDER = 4
UNITS = 1 << 16
#: A document is rejected if it is less likely than this share of the trusted documents of its language ...
QUANTILE = 0.99
#: ... by this factor: trusted text itself has a tail.
MARGIN = 1.15
#: Units that each document is taken to have at the trusted median, so that few words decide little.
PRIOR_UNITS = 50
#: Bits by which a word must be likelier in toxic text to count as toxic; only what exceeds them is summed.
LEAST_GAIN = 4.0
#: Harmless words that each document is taken to have besides its own, so that few words decide little.
PRIOR_WORDS = 100
#: A single word is enough if it exceeds the worst words of all but this share of the trusted documents by this factor.
WORST_QUANTILE, WORST_MARGIN = 0.999, 1.25
#: From this unit on, scripts are written without spaces, and each unit counts as a word.
UNSPACED = 0x2E80
#: What a document is given as an example of, as bits.
TRUSTED, TOXIC = 1, 2
#: Names of the models of trusted and of toxic text in columns.
MODELS = ("good", "bad")


def runs(text: str) -> np.ndarray:
    """The run of ORDER units that ends at each unit of the text; line feeds stand before it."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    n = len(units) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for i in range(ORDER):
        out = (out << np.uint64(16)) | units[i : i + n]
    return out.view(np.int64)


def _context(gram: str | Column) -> Column:
    return F.shiftrightunsigned(gram, 16)


def _suffix(gram: str | Column, order: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))


def toxicity(text: str, gain: np.ndarray) -> tuple[float, float]:
    """How toxic the worst word is and how toxic words are on average, from how many bits likelier each unit is in toxic text."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2")
    words = np.add.reduceat(gain, np.flatnonzero(np.append(True, (units[:-1] <= 32) | (units[1:] >= UNSPACED))))
    return max(0.0, float(words.max())), float(np.maximum(0.0, words - LEAST_GAIN).sum()) / (len(words) + PRIOR_WORDS)


def _levels(counts: DataFrame) -> dict[int, tuple[DataFrame, DataFrame]]:
    """For each order: (gram, share: its discounted part) and (context, left: what the discounts leave).

    All columns but the keys come twice, for the trusted and the toxic text.
    Orders below the highest count in how many longer runs a run occurs.
    Discounts are those of the modified method, from how many runs occur once,
    twice, three and four times; where one of these is missing, 0.5, 1 and 1.5.
    """
    levels = {}
    for order in range(ORDER, 0, -1):
        counts = stored(counts)  # each order uses its counts several times, and so do all lower ones
        seen = counts.agg(*(F.count(F.when(F.col(f"n_{m}") == i, 1)).cast("double").alias(f"{m}{i}") for m in MODELS for i in (1, 2, 3, 4)))
        discounts = seen.select(*(d for m in MODELS for d in _discounts(m)))
        # One row of six numbers goes to every task.
        taken = counts.crossJoin(F.broadcast(discounts))
        for m in MODELS:
            n = F.col(f"n_{m}")
            taken = taken.withColumn(f"d_{m}", F.when(n == 0, 0.0).when(n == 1, F.col(f"{m}_d1")).when(n == 2, F.col(f"{m}_d2")).otherwise(F.col(f"{m}_d3")))
        sums = [F.sum(f"{c}_{m}").alias(f"{c}_{m}") for m in MODELS for c in ("n", "d")]
        contexts = taken.groupBy(_context("gram").alias("context")).agg(*sums)
        contexts = contexts.select("context", *(c for m in MODELS for c in (F.when(F.col(f"n_{m}") > 0, F.col(f"n_{m}")).alias(f"total_{m}"), F.when(F.col(f"n_{m}") > 0, F.col(f"d_{m}") / F.col(f"n_{m}")).alias(f"left_{m}"))))
        levels[order] = taken.select("gram", *((F.col(f"n_{m}") - F.col(f"d_{m}")).alias(f"share_{m}") for m in MODELS)), contexts
        if order > 1:
            counts = counts.groupBy(_suffix("gram", order).alias("gram")).agg(*(F.count(F.when(F.col(f"n_{m}") > 0, 1)).alias(f"n_{m}") for m in MODELS))
    return levels


def _discounts(m: str) -> list[Column]:
    n1, n2, n3, n4 = (F.col(f"{m}{i}") for i in (1, 2, 3, 4))
    enough, y = (n1 > 0) & (n2 > 0) & (n3 > 0) & (n4 > 0), n1 / F.when(n1 > 0, n1 + 2 * n2)
    steps = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    return [F.when(enough, F.greatest(F.lit(0.01), i - (i + 1) * y * more / F.when(n > 0, n))).otherwise(0.5 * i).alias(f"{m}_d{i}") for i, n, more in steps]


def _likely(grams: DataFrame, levels: dict[int, tuple[DataFrame, DataFrame]], order: int = ORDER) -> DataFrame:
    """The interpolated probability p of each distinct run, and what makes it toxic + rest * p in toxic text.

    The toxic model falls back on the trusted one, so what neither has seen speaks for neither.
    """
    if order == 0:
        return grams.withColumns({"p": F.lit(1.0 / UNITS), "toxic": F.lit(0.0), "rest": F.lit(1.0)})
    shares, contexts = levels[order]
    grams = grams.select("gram", _context("gram").alias("context"), _suffix("gram", order).alias("suffix"))
    found = grams.join(shares, "gram", "left").join(contexts, "context", "left")
    if order == 1:
        found = _likely(found, levels, 0)
    else:
        lower = _likely(grams.select(F.col("suffix").alias("gram")).distinct(), levels, order - 1)
        found = found.join(lower.withColumnRenamed("gram", "suffix"), "suffix")
    own = {m: F.coalesce(F.col(f"share_{m}") / F.col(f"total_{m}"), F.lit(0.0)) for m in MODELS}
    left = {m: F.coalesce(f"left_{m}", F.lit(1.0)) for m in MODELS}
    return found.select("gram", (own["good"] + left["good"] * F.col("p")).alias("p"), (own["bad"] + left["bad"] * F.col("toxic")).alias("toxic"), (left["bad"] * F.col("rest")).alias("rest"))


def _shard(key: str) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary"))


def score(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: key, lang, trusted, toxic, units (length), bits (its total surprise), worst and mean (toxicity).

    trusted, toxic: the keys of the documents to learn from, in a column of the
    same name. Their counts cover all of their text. NULL and empty texts have
    length 0. Without any trusted text, all runs are equally likely; without
    any toxic text, no document is toxic.
    """
    shards = blocks.shard_count(docs)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    packed = blocks.pack(docs).repartition(shards, "block")
    kind = docs.schema["key"].dataType.simpleString()

    def keys_of(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        of = np.array([zlib.crc32(str(k).encode()) % shards for k in table.column("key").to_pylist()])
        for shard in np.unique(of):
            yield int(shard), pa.table({"key": table.column("key").filter(pa.array(of == shard))})

    def listed(requests: list[pa.Table], rows: pa.Table) -> list[pa.Table]:
        known = dict(zip(rows.column("key").to_pylist(), rows.column("example").to_pylist(), strict=True))
        found = [r.column("key").filter(pa.array([k in known for k in r.column("key").to_pylist()], pa.bool_())) for r in requests]
        return [pa.table({"key": keys, "example": pa.array([known[k] for k in keys.to_pylist()], pa.int32())}) for keys in found]

    examples = trusted.select(F.col(key).alias("key"), F.lit(TRUSTED).alias("example"))
    if toxic is not None:
        examples = examples.union(toxic.select(key, F.lit(TOXIC)))
    # Stored, their size is known: unless they are many, they are sent to the texts, which then stay where they are.
    ids = stored(examples.groupBy("key").agg(F.bit_or("example").alias("example")))
    marks = blocks.answer_from(blocks.ask(packed, keys_of), ids.withColumn("shard", (_shard("key") % shards).cast("int")), listed)

    def marked(replies: dict[int, pa.Table]) -> dict:
        return {k: e for shard, r in replies.items() if shard < shards for k, e in zip(r.column("key").to_pylist(), r.column("example").to_pylist(), strict=True)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model, example in zip(MODELS, (TRUSTED, TOXIC), strict=True):
                each = [runs(t) for e, t in zip(batch.column("example").to_pylist(), blocks.texts(batch, "text"), strict=True) if t and e & example]
                found, n = np.unique(np.concatenate([np.empty(0, np.int64), *each]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": found} | {f"n_{m}": n.astype(np.int64) * (m == model) for m in MODELS})

    counts = docs.join(ids, "key").select("text", "example").mapInArrow(counted, "gram long, n_good long, n_bad long").groupBy("gram").agg(*(F.sum(f"n_{m}").alias(f"n_{m}") for m in MODELS))

    def distinct(table: pa.Table) -> np.ndarray:
        each = [pd.unique(runs(t)) for t in blocks.texts(table, "text") if t]
        return np.unique(np.concatenate(each)) if each else np.empty(0, np.int64)

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch.column("payload"):
                yield pa.RecordBatch.from_pydict({"gram": distinct(blocks.load(payload.as_buffer()))})

    def by_shard(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        found = distinct(table)
        for shard in range(shards):
            if len(part := found[found % shards == shard]):
                yield shards + shard, pa.table({"gram": part})

    def surprises(requests: list[pa.Table], rows: pa.Table) -> list[pa.Table]:
        rows = rows.sort_by("gram")
        gram, values = rows.column("gram").to_numpy(), {c: rows.column(c).to_numpy().astype(np.float32) for c in ("bits", "gain")}
        places = [np.searchsorted(gram, r.column("gram").to_numpy()) for r in requests]
        return [pa.table({c: v[at] for c, v in values.items()}) for at in places]

    likely = _likely(packed.mapInArrow(all_runs, "gram long").distinct(), _levels(counts))
    bits = likely.select((F.pmod("gram", F.lit(shards)) + shards).cast("int").alias("shard"), "gram", (-F.log2("p")).alias("bits"), F.log2(F.col("toxic") / F.col("p") + F.col("rest")).alias("gain"))
    told = blocks.answer_from(blocks.ask(packed, by_shard), bits, surprises)

    def scored(table: pa.Table, replies: dict[int, pa.Table]) -> pa.Table:
        examples = marked(replies)
        asked = [(part.column("gram").to_numpy(), *(replies[shard].column(c).to_numpy() for c in ("bits", "gain"))) for shard, part in by_shard(table)]
        gram, bits, gain = (np.concatenate(c) for c in zip(*asked, strict=True)) if asked else (np.empty(0, np.int64), np.empty(0), np.empty(0))
        order = np.argsort(gram)
        where, bits, gain = pd.Index(gram[order]), bits[order].astype(np.float64), gain[order].astype(np.float64)
        units, total, toxic_words = [], [], []
        for t in blocks.texts(table, "text"):
            at = where.get_indexer(runs(t)) if t else np.empty(0, np.int64)
            units.append(len(at))
            total.append(float(bits[at].sum()) if t else 0.0)
            toxic_words.append(toxicity(t, gain[at]) if t else (0.0, 0.0))
        example = np.array([examples.get(k, 0) for k in table.column("key").to_pylist()], np.int64)
        return pa.table({"key": table.column("key"), "lang": table.column("lang"), "trusted": example & TRUSTED > 0, "toxic": example & TOXIC > 0, "units": pa.array(units, pa.int64()), "bits": pa.array(total, pa.float64()), "worst": pa.array([w for w, _ in toxic_words], pa.float64()), "mean": pa.array([m for _, m in toxic_words], pa.float64())})

    return blocks.finish(packed, marks.union(told), scored, blocks.typed(f"key {kind}, lang string, trusted boolean, toxic boolean, units long, bits double, worst double, mean double")).withColumnRenamed("key", key)


def judge(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: key, lang, perplexity, limit (for its language), kept.

    A document is kept if its perplexity is within the limit and it isn't toxic
    by the examples in `toxic`. Documents without text have no perplexity and
    are kept, as are those of a language without trusted documents; a NULL
    language is a language.
    """
    checkpoint_root(docs.sparkSession)
    scored = score(docs, trusted, toxic, key, text, lang).checkpoint()
    own = F.col("bits") / F.col("units")
    learnt = scored.where("trusted and units > 0").groupBy("lang").agg(F.percentile_approx(own, 0.5, F.lit(10_000)).alias("median"))
    drawn = (F.col("bits") + PRIOR_UNITS * F.col("median")) / (F.col("units") + PRIOR_UNITS)
    known = scored.join(learnt, scored["lang"].eqNullSafe(learnt["lang"]), "left").select(scored["*"], "median").withColumn("drawn", drawn)

    def of(example: str, column: str, quantile: float) -> Column:
        return F.percentile_approx(F.when(F.col(example), F.col(column)), quantile, F.lit(10_000))

    # Halfway between what nearly all trusted and nearly all toxic documents have.
    halfway = {c: (of("trusted", c, QUANTILE) + of("toxic", c, 0.05)) / 2 for c in ("worst", "mean")}
    limits = known.where("(trusted or toxic) and units > 0").groupBy("lang").agg(
        of("trusted", "drawn", QUANTILE).alias("limit"),
        F.greatest(of("trusted", "worst", WORST_QUANTILE) * WORST_MARGIN, halfway["worst"]).alias("worst_limit"),
        F.greatest(of("trusted", "mean", QUANTILE), halfway["mean"]).alias("mean_limit"))
    held = known.join(limits, known["lang"].eqNullSafe(limits["lang"]), "left").select(known["*"], "limit", "worst_limit", "mean_limit")
    limit = F.pow(F.lit(2.0), "limit") * MARGIN
    perplexity = F.when(F.col("units") > 0, F.pow(F.lit(2.0), F.coalesce("drawn", own)))
    harmless = F.col("limit").isNull() | ((F.col("worst") <= F.col("worst_limit")) & (F.col("mean") <= F.col("mean_limit")))
    return held.select(key, "lang", perplexity.alias("perplexity"), limit.alias("limit"), (F.coalesce(perplexity <= limit, F.lit(True)) & harmless).alias("kept"))
