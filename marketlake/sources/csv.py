"""Loading daily CSV exports into the all-text raw tables.

An export is a UTF-8 CSV file with a header line and the table's source columns;
values are double-quoted with inner quotes doubled and may hold commas and CR/LF,
and NULL is an empty unquoted field (a quoted empty field is the empty string).
Files lie in one folder per table, ``<landing>/<table>_raw/``. A file's name up to
the first dot is its load's id, so that one load may come in several files. A load
calendar (``table_name``, ``_batch_id``, ``_ingested_at``) says when each load was
taken in; every row gets its load's id and ingest time, and the file it came from.

Raw tables are stored by load and file. Loading a file again replaces its rows and
no others, so replays never double the rows and a load's files never displace one
another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.schemas import Entity
from marketlake.sources.store import TableStore

# Text that never occurs in an export, so that only an unquoted empty field reads as NULL.
NULL_SENTINEL = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",  # values may hold CR/LF, so a file is read whole by one task
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "nullValue": NULL_SENTINEL,
}

BATCH_NAME = r"([^/.]+)[^/]*$"
PARTITIONS = ("_batch_id", "_src_file")


def source_schema(columns: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def source_key() -> Column:
    """Path of the file that a row was read from. It is worked out for every row, so only paths with escapes are decoded."""
    path = F.col("_metadata.file_path")
    return F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def partition_of(key: str) -> tuple[str, str]:
    """Load id of a file, and the short name under which its rows are stored."""
    return re.search(BATCH_NAME, key)[1], hashlib.md5(key.encode()).hexdigest()


def with_source(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns of rows just read from files, with their load and file."""
    keyed = rows.select(*columns, source_key().alias("_src_key"))
    name = F.substring_index("_src_key", "/", -1)  # a pattern over the whole path costs more than parsing the row
    return keyed.withColumns({"_batch_id": F.substring_index(name, ".", 1), "_src_file": F.md5("_src_key")})


def read_export(spark: SparkSession, paths: str | list[str], columns: Sequence[str]) -> DataFrame:
    """Rows of export files, their columns named in file order, with ``_batch_id``, ``_src_key`` and ``_src_file``."""
    return with_source(spark.read.schema(source_schema(columns)).options(**CSV_OPTIONS).csv(paths), columns)


def stamp(rows: DataFrame, calendar: DataFrame, entity: Entity) -> DataFrame:
    """Add each row's load ingest time from the calendar."""
    cal = (calendar.where(F.col("table_name") == entity.raw_table)
           .select("_batch_id", F.col("_ingested_at").cast("timestamp")))
    return rows.join(cal, "_batch_id", "left")


def raw_table_name(entity: Entity) -> str:
    return f"raw/{entity.raw_table}"


def load_entity(spark: SparkSession, landing: str, calendar: DataFrame, store: TableStore,
                entity: Entity | str) -> DataFrame:
    """Load every export file of one table; returns ``(table_name, _batch_id, rows)`` loaded.

    Columns are bound by position. Each load found replaces what was stored of it. Fails
    when the calendar names a load of this table with no file, or when the table has no
    export folder at all.
    """
    if isinstance(entity, str):
        entity = schemas.BY_NAME[entity]
    folder = f"{landing.rstrip('/')}/{entity.raw_table}"
    rows = stamp(read_export(spark, folder, entity.columns), calendar, entity)
    found = {partition_of(name)[0] for name in store.list_names(folder) if name.endswith(".csv")}
    expected = calendar.where(F.col("table_name") == entity.raw_table).select("_batch_id").distinct().collect()  # one row per load
    if missing := sorted({r["_batch_id"] for r in expected} - found):
        raise FileNotFoundError(f"{entity.raw_table}: no export file for loads {missing[:20]}")
    name = raw_table_name(entity)
    store.replace_partitions(name, rows, PARTITIONS, lambda batch, _: batch in found)
    return counts_by_load(store, entity).where(F.col("_batch_id").isin(*found))


def counts_by_load(store: TableStore, entity: Entity) -> DataFrame:
    """``(table_name, _batch_id, rows)`` of a stored raw table."""
    return (store.read(raw_table_name(entity)).groupBy("_batch_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(entity.raw_table).alias("table_name"), "_batch_id", "rows"))


def load_exports(spark: SparkSession, landing: str, calendar: DataFrame, store: TableStore,
                 entities: Sequence[Entity] = schemas.ALL) -> DataFrame:
    """Load the exports of several tables; any failure stops the load."""
    out = None
    for e in entities:
        counts = load_entity(spark, landing, calendar, store, e)
        out = counts if out is None else out.unionByName(counts)
    return out


def reload_entities(spark: SparkSession, landing: str, calendar: DataFrame, store: TableStore,
                    names: Sequence[str]) -> DataFrame:
    """Reload chosen entities in order, continuing past unknown ones and missing files.

    One row per requested entity: ``loaded`` and the raw table's total rows
    afterwards (NULL when the entity failed).
    """
    results = []
    for name in names:
        try:
            entity = schemas.BY_NAME[name]
            load_entity(spark, landing, calendar, store, entity)
            results.append((name, True, store.read(raw_table_name(entity)).count()))
        except (KeyError, FileNotFoundError, AnalysisException):  # reported, and the next one still runs
            results.append((name, False, None))
    return spark.createDataFrame(results, "entity string, loaded boolean, total_rows bigint")
