"""Reading the all-text raw tables (one Parquet table per entity)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.schemas import Entity


def raw_path(data_dir: str, entity: Entity) -> str:
    return f"{data_dir.rstrip('/')}/{entity.raw_table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, entity: Entity | str) -> DataFrame:
    """The raw table of ``entity`` with its fixed all-text schema (no inference)."""
    if isinstance(entity, str):
        entity = schemas.BY_NAME.get(entity) or schemas.BY_RAW_TABLE[entity]
    return spark.read.schema(entity.raw_schema()).parquet(raw_path(data_dir, entity))


class RawTables:
    """Lazy access to the nine raw tables of one landing location."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}
        self._filter = None

    def __getitem__(self, name: str) -> DataFrame:
        entity = schemas.BY_NAME.get(name) or schemas.BY_RAW_TABLE[name]
        if entity.name not in self._frames:
            df = read_raw(self.spark, self.data_dir, entity)
            if self._filter is not None:
                df = df.where(self._filter)
            self._frames[entity.name] = df
        return self._frames[entity.name]

    def where(self, condition) -> "RawTables":
        """The same tables with a row filter applied to each (e.g. an ingest-time cutoff)."""
        out = RawTables(self.spark, self.data_dir)
        out._filter = condition if self._filter is None else (self._filter & condition)
        out._frames = {name: df.where(condition) for name, df in self._frames.items()}
        return out

    def with_rows(self, frames: Mapping[str, DataFrame]) -> "RawTables":
        """The same tables, with these rows in place of all rows of the tables named."""
        out = RawTables(self.spark, self.data_dir)
        out._filter = self._filter
        out._frames = self._frames | frames
        return out
