"""From raw documents to training tokens, in five stages.

Every stage works on what the one before it kept; between stages the documents
are written to the folder that the cluster shares.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import blocks, bpe, decontamination, language_model, near_duplicates, pii
from marketlake.llm.queries import token_ranks
from marketlake.session import checkpoint_root


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text or are toxic."""
    blocks.long_rows(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = language_model.judge(docs, labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1"))
    return _without(docs, judged.where("not kept"))


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    blocks.long_rows(spark)
    return _without(docs, near_duplicates.classes(docs).where("doc_id != class_id"))


def unseen_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    blocks.long_rows(spark)
    found = decontamination.find(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("ranges") == 0).select(docs.columns)


def anonymous_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in the place of personal data; n_chars follows the new text."""
    blocks.long_rows(spark)
    clean = pii.scan(docs, redacted=True)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids, with the text that the ids decode to."""
    blocks.long_rows(spark)
    ranks = token_ranks()
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text"), ranks)
    return decoded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.decode("decoded", "UTF-8").alias("text"))


STAGES = [("quality", good_text), ("near_duplicates", distinct_text), ("decontamination", unseen_text), ("personal_data", anonymous_text), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result is read from its written form."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
