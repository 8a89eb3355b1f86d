"""Corpus jobs over the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import blocks, bpe, decontamination, language_model, mixing, near_duplicates, pii, repeats, sharding, token_files, vector_links
from marketlake.session import checkpoint_root

SHARDS = 24
END_ID = 1
#: Weights of the sources in order, again from the first after the last; the share of all words that the mix has.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    blocks.long_rows(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_text(file: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def token_ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document by its id, and its shard if there were one more."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    docs = _table(spark, data_dir, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    tree = sharding.balanced_tree(SHARDS)
    placed = sharding.assign(docs, tree)
    grown = sharding.place(sharding.with_shard(tree, SHARDS), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in the benchmark, and in which items."""
    found = decontamination.find(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document, by kind and place."""
    found = pii.scan(_table(spark, data_dir, "documents"), keep=["doc_id"])

    def of(*kinds: str) -> Column:
        return F.filter("pii", lambda s: s["kind"].isin(*kinds))

    plain = of(*pii.PLAIN_KINDS)
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in pii.PLAIN_KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    folder = f"{checkpoint_root(spark)}/token-corpus-{uuid.uuid4().hex}"
    token_files.write(_table(spark, data_dir, "documents"), folder, _read_text("word_bpe_49k.json"), END_ID)
    return token_files.read(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and report digests of both."""
    ranks = token_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    decoded = bpe.decode(encoded, ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    found = near_duplicates.classes(_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings; the first of each component is kept."""
    found = vector_links.link(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those that people found good and harmless."""
    labels = _table(spark, data_dir, "labels")
    return language_model.judge(_table(spark, data_dir, "documents"), labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats documents with smaller ids, and a digest of the rest."""
    found = repeats.find(_table(spark, data_dir, "documents"))
    removed = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("ranges").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with the chosen source weights takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = mixing.mix(docs, mixing.alternating_weights(docs, SOURCE_WEIGHTS), MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
