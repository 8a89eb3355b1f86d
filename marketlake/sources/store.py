"""Versioned Parquet tables: every write lands in a fresh folder, then commits.

Plain Parquet has no transactions, and overwriting a path that the same job
reads destroys it. So each write goes to a new version folder and the table
only moves to it when a small JSON manifest for that version is written. A
failed or lost job leaves an uncommitted folder that readers never see, and a
rerun simply writes the next version.

Layout under ``root/<table>/``:

* ``table_version=<token>/``: the files of one write, in folders by partition
  value if the table has partition columns.
* ``_manifests/<n>.json``: the committed manifests; the greatest wins. It lists
  the live pieces of each version folder: partition folders, or single files
  where a table has no partitions. A manifest is written under a temporary name
  and renamed into place.

So a write only touches what it changes: replacing a partition drops that
piece, and a merge rewrites only the files that hold one of its keys. Columns
may join a table later; older rows have NULL in them.

Data is read and written by Spark; the manifests and folder listings use the
Hadoop FileSystem API of the session, so any Hadoop-compatible shared folder
works. Old versions are kept; pruning them is an operator's decision.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import COMPRESSION

VERSION_COL = "table_version"
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def _listed(columns: str | Sequence[str] | None) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns or [])


def _values(piece: str) -> tuple[str | None, ...]:
    """Partition values of a folder such as ``day=2024-05-01/kind=a``."""
    values = (unquote(part.split("=", 1)[1]) for part in piece.split("/"))
    return tuple(None if v == HIVE_NULL else v for v in values)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system (manifests and folder listings only; data goes through Spark)
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def list_names(self, path: str) -> list[str]:
        """Names directly under ``path`` (one listing call; empty when it does not exist)."""
        return self._children(path)

    def _children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def _read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text_atomic(self, path: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it into place."""
        fs, final = self._path(path)
        jvm = self.spark.sparkContext._jvm
        tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(tmp, final):
            raise RuntimeError(f"could not commit {path}: another writer got there first")

    # -- manifests ---------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def manifest(self, name: str) -> dict | None:
        names = [n for n in self._children(f"{self._table_dir(name)}/_manifests") if n.endswith(".json")]
        if not names:
            return None
        return json.loads(self._read_text(f"{self._table_dir(name)}/_manifests/{max(names)}"))

    def _commit(self, name: str, manifest: dict) -> None:
        line = json.dumps(manifest, sort_keys=True)
        self._write_text_atomic(f"{self._table_dir(name)}/_manifests/{manifest['version']:010d}.json", line)

    def exists(self, name: str) -> bool:
        return self.manifest(name) is not None

    # -- reads -------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return self.read_version(name, self._committed(name))

    def _committed(self, name: str) -> dict:
        m = self.manifest(name)
        if m is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return m

    def read_version(self, name: str, m: dict) -> DataFrame:
        """Read the table as a given manifest describes it (committed or staged)."""
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        return self._scan(name, m).select(*schema.names)

    def _scan(self, name: str, m: dict) -> DataFrame:
        """All live pieces in one scan; a version that is live as a whole is a single path."""
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        base, paths = self._table_dir(name), []
        for token, part in m["parts"].items():
            folder = f"{base}/{VERSION_COL}={token}"
            paths += [folder] if part["whole"] else [f"{folder}/{piece}" for piece in part["live"]]
        versioned = T.StructType([*schema.fields, T.StructField(VERSION_COL, T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], versioned)
        return self.spark.read.schema(versioned).option("basePath", base).parquet(*paths)

    # -- writes ------------------------------------------------------------
    @staticmethod
    def _next(m: dict | None) -> tuple[int, str]:
        """The next version and its folder's token: unique, so a rerun never writes into a failed attempt."""
        version = 1 if m is None else int(m["version"]) + 1
        return version, f"{version:08d}-{uuid.uuid4().hex[:12]}"

    def _pieces(self, name: str, token: str, schema: T.StructType, partitioned: bool) -> list[str]:
        """Partition folders, or files, that a write left in its version folder."""
        folder = f"{VERSION_COL}={token}/"
        files = [unquote(f).split(folder, 1)[1] for f in self.spark.read.schema(schema).parquet(f"{self._table_dir(name)}/{folder}").inputFiles()]
        return sorted({f.rpartition("/")[0] for f in files} if partitioned else files)

    def _write(self, name: str, df: DataFrame, partition_by: list[str], token: str) -> dict:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self._table_dir(name)}/{VERSION_COL}={token}", compression=COMPRESSION)
        live = self._pieces(name, token, df.schema, bool(partition_by))
        return {token: {"whole": True, "live": live}} if live else {}

    @staticmethod
    def _without(parts: dict, gone) -> dict:
        """The parts without the pieces for which ``gone(token, piece)`` holds."""
        left = {}
        for token, part in parts.items():
            live = [piece for piece in part["live"] if not gone(token, piece)]
            if live:
                left[token] = {"whole": part["whole"] and len(live) == len(part["live"]), "live": live}
        return left

    @staticmethod
    def _joined_schema(m: dict | None, df: DataFrame) -> str:
        """The table's columns, then those that it gains."""
        if m is None:
            return df.schema.json()
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        return T.StructType([*schema.fields, *(f for f in df.schema.fields if f.name not in schema.names)]).json()

    def stage(self, name: str, df: DataFrame, partition_by: str | Sequence[str] | None = None) -> dict:
        """Write ``df`` as the next version without committing it; returns its manifest.

        Readers keep seeing the committed version until ``publish``.
        """
        version, token = self._next(self.manifest(name))
        columns = _listed(partition_by)
        return {"version": version, "partition_by": columns, "schema": df.schema.json(), "parts": self._write(name, df, columns, token)}

    def publish(self, name: str, manifest: dict) -> DataFrame:
        self._commit(name, manifest)
        return self.read_version(name, manifest)

    def replace(self, name: str, df: DataFrame, partition_by: str | Sequence[str] | None = None) -> DataFrame:
        """Make ``df`` the whole new content of the table; returns the committed table."""
        return self.publish(name, self.stage(name, df, partition_by))

    def upsert(self, name: str, df: DataFrame, key: str | Sequence[str], gone: DataFrame | None = None) -> DataFrame:
        """Insert new keys and replace matched keys wholesale; keys of ``gone`` leave the table.

        For tables without partitions; ``df`` holds one row per key. Only files with a matched
        key are written anew, without those rows; all others stay as they are. A NULL in a key
        matches nothing.
        """
        if not self.exists(name):
            return self.replace(name, df)
        m, keys = self._committed(name), _listed(key)
        version, token = self._next(m)
        written = self._write(name, df, [], token)
        new = {"version": version, "partition_by": [], "schema": self._joined_schema(m, df), "parts": written}
        matched = self.read_version(name, new).select(*keys)
        if gone is not None:
            matched = matched.union(gone.select(*keys))
        holders = self._scan(name, m).select(*keys, F.col("_metadata.file_name").alias("_file"), F.col(VERSION_COL).alias("_version"))
        held = {(r["_version"], r["_file"]) for r in holders.join(matched, keys, "left_semi").select("_version", "_file").distinct().collect()}  # names of files
        if held:
            touched = m | {"parts": self._without(m["parts"], lambda token, piece: (token, piece) not in held)}
            stored = self.read_version(name, touched)
            written = self._write(name, stored.join(matched, keys, "left_anti").select(*stored.columns), [], token)
        new["parts"] = self._without(m["parts"], lambda token, piece: (token, piece) in held) | written
        return self.publish(name, new)

    def insert_new(self, name: str, df: DataFrame, key: str | Sequence[str]) -> DataFrame:
        """Insert only keys the table lacks; stored rows never change and no stored file is written anew."""
        if not self.exists(name):
            return self.replace(name, df)
        m, keys = self._committed(name), _listed(key)
        version, token = self._next(m)
        new = df.join(self.read_version(name, m).select(*keys), keys, "left_anti").select(*df.columns)
        return self.publish(name, {"version": version, "partition_by": [], "schema": self._joined_schema(m, df), "parts": m["parts"] | self._write(name, new, [], token)})

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str | Sequence[str], touched: Collection | Callable[..., bool]) -> DataFrame:
        """Replace the ``touched`` partition values with the rows of ``df``.

        A touched value without rows in ``df`` disappears from the table, so a
        recomputed empty day really is empty. Untouched partitions stay as
        they are; rows of ``df`` outside the touched values raise ValueError
        before anything is replaced. None names the partition of NULL values;
        with several partition columns, each value is a tuple. ``touched`` may
        also be a condition on the values. ``df`` may read the table itself: it
        is written to a new version folder first.
        """
        m, columns = self.manifest(name), _listed(partition_by)
        version, token = self._next(m)
        written = self._write(name, df, columns, token)
        if callable(touched):
            chosen = touched
        else:
            named = {tuple(None if v is None else str(v) for v in (value if isinstance(value, tuple) else (value,))) for value in touched}

            def chosen(*values: str | None) -> bool:
                return values in named

        if unlisted := [v for part in written.values() for v in map(_values, part["live"]) if not chosen(*v)]:
            raise ValueError(f"{name}: rows in partitions that are not to be replaced: {sorted(map(str, unlisted))[:5]}")
        kept = self._without(m["parts"], lambda _, piece: chosen(*_values(piece))) if m else {}
        return self.publish(name, {"version": version, "partition_by": columns, "schema": self._joined_schema(m, df), "parts": kept | written})
