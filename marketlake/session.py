"""Session helpers: time zone and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
#: Compression of written tables: ids are random hexadecimal digits, which take half the space of the default.
COMPRESSION = "zstd"


def ensure_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; dates are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_driver(spark: SparkSession) -> None:
    """Let a local session list folders itself: a job with a task per partition folder pays only on a cluster."""
    if spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")


def side_by_side(tasks: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent jobs at the same time and return their results by name; the first failure is raised at the end."""
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        running = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: done.result() for name, done in running.items()}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="marketlake-ckpt-")
    sc.setCheckpointDir(root)
    return root


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder, for jobs that use them several times.

    Parquet takes a fraction of a checkpoint's space, and later steps read only the columns they need.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/marketlake/stored/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def warehouse_for(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder for tables derived from the raw tables in ``data_dir``.

    One folder per input location, under the checkpoint root, so reruns over
    the same input merge into the same tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlake/warehouse-v4/{tag}"
