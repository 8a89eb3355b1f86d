"""Picking up each newly landed export file exactly once.

A file stream per table reads new files under ``<landing>/<table>_raw/``;
Spark's checkpoint records which files were taken, so a restart or rerun never
reads a file twice. Each micro-batch is stamped from the load calendar and stored
by load and file: replaying it after a failure rewrites the same files' rows,
and files of a load that came earlier or later keep theirs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake import schemas
from marketlake.schemas import Entity
from marketlake.sources.csv import CSV_OPTIONS, PARTITIONS, counts_by_load, raw_table_name, source_schema, stamp, with_source
from marketlake.sources.store import TableStore


def start_file_ingest(spark: SparkSession, landing: str, calendar: DataFrame, store: TableStore,
                      checkpoint: str, entity: Entity, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start an ``availableNow`` stream that ingests the table's new export files and stops."""
    reader = spark.readStream.schema(source_schema(entity.columns)).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = with_source(reader.csv(f"{landing.rstrip('/')}/{entity.raw_table}"), entity.columns)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        stamped = stamp(batch, calendar, entity).persist()
        files = {tuple(r) for r in stamped.select(*PARTITIONS).distinct().collect()}  # one row per file
        if files:
            store.replace_partitions(raw_table_name(entity), stamped, PARTITIONS, files)
        stamped.unpersist()

    return (rows.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{entity.raw_table}")
            .trigger(availableNow=True).start())


def ingest_available(spark: SparkSession, landing: str, calendar: DataFrame, store: TableStore, checkpoint: str,
                     entities: Sequence[Entity] = schemas.ALL, max_files_per_trigger: int | None = None) -> None:
    """Run the file streams of several tables side by side until no new file remains.

    A failed stream doesn't stop the others; RuntimeError names it at the end.
    """
    streams = {e.raw_table: start_file_ingest(spark, landing, calendar, store, checkpoint, e, max_files_per_trigger) for e in entities}
    failed = {}
    for table, stream in streams.items():
        try:
            stream.awaitTermination()
        except StreamingQueryException as e:
            failed[table] = e
    if failed:
        raise RuntimeError(f"ingest of {', '.join(failed)} failed") from next(iter(failed.values()))


def loaded_counts(store: TableStore, entities: Sequence[Entity] = schemas.ALL) -> DataFrame:
    """``(table_name, _batch_id, rows)`` over the stored raw tables."""
    return reduce(DataFrame.unionByName, [counts_by_load(store, e) for e in entities if store.exists(raw_table_name(e))])
