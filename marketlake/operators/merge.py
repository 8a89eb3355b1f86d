"""Keyed merges on DataFrames: upsert, insert-ignore and latest-row dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert new keys and replace matched keys wholesale (even with NULLs); never delete.

    ``source`` must hold one row per key (run ``dedupe_latest`` first).
    """
    keys = _keys(key)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def insert_ignore(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert only keys the target lacks; the first-written row wins."""
    keys = _keys(key)
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def dedupe_latest(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order_by`` tuple, NULL lowest in each field.

    Rows with a NULL key part are dropped. Computed as ``max(struct(...))`` so
    Spark pre-aggregates before the shuffle and a hot key is reduced map-side.
    Exact duplicates collapse to one row. Columns not in ``order_by`` are
    carried after it and only matter when the whole ``order_by`` tuple ties.
    """
    keys = _keys(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    picked = df.where(cond).groupBy(*keys).agg(F.max(F.struct(*order_by, *rest)).alias("_w"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_w.{k}").alias(k) for k in df.columns])
