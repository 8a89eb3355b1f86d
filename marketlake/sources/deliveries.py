"""Loading only the export files that are new or have changed, whatever their columns.

A ledger keeps the path of each file loaded, a tag made from its bytes, its columns
and how often it was loaded. A run lists the folders, reads the bytes only of files
whose time or size differ from the ledger, and loads those whose tag differs. The
rows of a changed file replace its earlier ones.

Values go to the columns that the file's own header names: one scan reads all files
that share a layout. A column that a file lacks is NULL in its rows; one that the raw
table lacks joins it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.schemas import Entity
from marketlake.session import side_by_side
from marketlake.sources.csv import PARTITIONS, partition_of, raw_table_name, read_export, stamp
from marketlake.sources.store import TableStore

LEDGER = "raw/files"
LEDGER_SCHEMA = ("table_name string, _batch_id string, _src_key string, _src_etag string, columns array<string>, "
                 "modified timestamp, length bigint, loads bigint")
SOURCE_COLUMNS = ("_src_key", "_src_etag", "_src_file", *schemas.INGEST_COLUMNS)


def delivered(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The CSV files of a folder, or these files: path, modified, length and content (read only if asked for)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(paths)
    return files.withColumnRenamed("modificationTime", "modified")


def _new_or_changed(spark: SparkSession, folder: str, known: dict[str, Row]) -> list[Row]:
    """Files whose bytes differ from those loaded: path, modified, length, etag, header. One row per file."""
    listed = delivered(spark, folder).select("path", "modified", "length").collect()
    suspects = [f["path"] for f in listed if f["path"] not in known or (f["modified"], f["length"]) != (known[f["path"]]["modified"], known[f["path"]]["length"])]
    if not suspects:
        return []
    header = F.substring_index(F.col("content").cast("string"), "\n", 1)
    read = delivered(spark, folder if len(suspects) == len(listed) else suspects).select("path", "modified", "length", F.md5("content").alias("etag"), header.alias("header"))
    return [f for f in read.collect() if f["path"] not in known or f["etag"] != known[f["path"]]["_src_etag"]]


def _columns(header: str) -> tuple[str, ...]:
    return tuple(name.strip().strip('"') for name in header.removeprefix("﻿").rstrip("\r").split(","))


def load_new_files(spark: SparkSession, landing: str, calendar: DataFrame, store: TableStore,
                   entities: Sequence[Entity] = schemas.ALL) -> int:
    """Load the new and changed files of several tables; returns how many there were.

    The ledger follows after the rows are stored, so a run that was lost in between
    loads the same files again and ends with the same rows.
    """
    ledger = store.read(LEDGER).collect() if store.exists(LEDGER) else []  # one row per file

    def load(e: Entity) -> list[tuple]:
        known = {f["_src_key"]: f for f in ledger if f["table_name"] == e.raw_table}
        files = _new_or_changed(spark, f"{landing.rstrip('/')}/{e.raw_table}", known)
        if not files:
            return []
        layouts: dict[tuple[str, ...], list[str]] = {}
        for f in files:
            layouts.setdefault(_columns(f["header"]), []).append(f["path"])
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [read_export(spark, paths, columns) for columns, paths in layouts.items()])
        tags = spark.createDataFrame([(f["path"], f["etag"]) for f in files], "_src_key string, _src_etag string")
        rows = stamp(rows.join(F.broadcast(tags), "_src_key"), calendar, e)  # one tag per file
        lacking = {c: F.lit(None).cast("string") for c in e.columns if c not in rows.columns}
        added = [c for c in rows.columns if c not in (*e.columns, *SOURCE_COLUMNS)]
        rows = rows.withColumns(lacking).select(*e.columns, *added, *SOURCE_COLUMNS)
        store.replace_partitions(raw_table_name(e), rows, PARTITIONS, {partition_of(f["path"]) for f in files})
        return [(e.raw_table, partition_of(f["path"])[0], f["path"], f["etag"], list(_columns(f["header"])), f["modified"], f["length"],
                 known[f["path"]]["loads"] + 1 if f["path"] in known else 1) for f in files]

    loaded = [file for files in side_by_side({e.name: partial(load, e) for e in entities}).values() for file in files]
    if loaded:
        store.upsert(LEDGER, spark.createDataFrame(loaded, LEDGER_SCHEMA).coalesce(1), ["table_name", "_src_key"])
    return len(loaded)


def loaded_files(store: TableStore, entities: Sequence[Entity] = schemas.ALL) -> DataFrame:
    """The stored rows by file: table_name, _batch_id, _src_key, _src_etag, rows, loads."""
    counts = [store.read(raw_table_name(e)).groupBy("_batch_id", "_src_key", "_src_etag").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(e.raw_table).alias("table_name"), "*") for e in entities if store.exists(raw_table_name(e))]
    return reduce(DataFrame.unionByName, counts).join(store.read(LEDGER).select("table_name", "_src_key", "loads"), ["table_name", "_src_key"]).select(
        "table_name", "_batch_id", "_src_key", "_src_etag", "rows", "loads")


def changed_layouts(store: TableStore) -> DataFrame:
    """Files whose columns differ from the table's own: table_name, _batch_id, _src_key, missing, added, reordered."""
    own = store.spark.createDataFrame([(e.raw_table, list(e.columns)) for e in schemas.ALL], "table_name string, own array<string>")
    files = store.read(LEDGER).join(own, "table_name").where("columns != own")
    common = F.array_intersect("own", "columns") != F.array_intersect("columns", "own")
    return files.select("table_name", "_batch_id", "_src_key", F.array_except("own", "columns").alias("missing"),
                        F.array_except("columns", "own").alias("added"), common.alias("reordered"))


def column_fill(store: TableStore, entities: Sequence[Entity] = schemas.ALL) -> DataFrame:
    """Every source column of the stored raw tables: table_name, column_name, rows, filled, distinct_values."""
    reports = []
    for e in entities:
        table = store.read(raw_table_name(e))
        values = table.drop(*SOURCE_COLUMNS).unpivot([], [c for c in table.columns if c not in SOURCE_COLUMNS], "column_name", "value")
        n = F.col("n")
        reports.append(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
            F.sum(n).alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), n)), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values"))
            .select(F.lit(e.raw_table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
