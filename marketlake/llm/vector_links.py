"""Links between similar vectors by an epsilon grid order join.

Vectors are sorted by the grid cells of their leading principal dimensions,
the cell being as wide as the largest distance of a link. The sequence is cut
into blocks; two blocks are joined by halving them again and again, and any
two intervals whose bounding boxes lie too far apart are skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected
from marketlake.session import checkpoint_root

COSINE = 0.93
LEADING = 4
BLOCK = 1024
#: Intervals of this length are compared directly.
SMALLEST = 128
#: The principal dimensions are fitted on this many vectors; they decide the order, not the links.
SAMPLE = 10_000


def _principal(vectors: DataFrame) -> np.ndarray:
    """Leading directions of a sample picked by a hash of the id."""
    sample = np.array([r.unit for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("unit").collect()])
    if not len(sample):
        return np.empty((0, 0))
    return np.linalg.eigh(np.cov(sample.T, bias=True).reshape(sample.shape[1], -1))[1][:, ::-1][:, :LEADING]


def _compare(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, least: float, reach: float, out: np.ndarray) -> None:
    """Mark in `out` which rows of x and y link."""
    gap = np.maximum(0, np.maximum(px.min(0) - py.max(0), py.min(0) - px.max(0)))
    if (gap**2).sum() > reach**2:
        return
    if max(len(x), len(y)) <= SMALLEST:
        out[:] = x @ y.T >= least
        return
    i, j = max(1, len(x) // 2), max(1, len(y) // 2)
    for a in (slice(0, i), slice(i, None)):
        for b in (slice(0, j), slice(j, None)):
            if len(x[a]) and len(y[b]):
                _compare(x[a], y[b], px[a], py[b], least, reach, out[a, b])


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of the link matrix: the first row of each one's component; len(linked) if it has no link."""
    rows, none = np.arange(len(linked)), len(linked)
    while True:
        columns = np.where(linked, rows[:, None], none).min(0)
        new = np.minimum(rows, np.where(linked, columns[None, :], none).min(1))
        if (new == rows).all():
            return np.where(linked.any(1), rows, none), columns
        rows = new


def link(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """One row per vector: key, n_links (other vectors linked directly), component_id (smallest key reachable).

    Two vectors link if their labels are equal and their cosine, in double
    precision, is at least `cosine`. Vectors that are NULL, zero, or hold NULL
    or non-finite numbers, and those without a label, link with nothing. Equal
    vectors are compared once and count as many. Keys must be unique.
    """
    spark = vectors.sparkSession
    shared = checkpoint_root(spark)
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    v = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda n, x: n + x * x))
    units = v.where(usable).withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")
    units = units.select("id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    copies = units.select("id", "label", "unit", F.sha2(F.array_join("unit", ",").cast("binary"), 256).alias("digest")).checkpoint()
    firsts = copies.groupBy("label", "digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    member = copies.select("id", "label", "digest").join(firsts, ["label", "digest"]).select("id", "first", "copies").checkpoint()
    texts = copies.join(member.where("id = first").select("id", "copies"), "id")

    axes = _principal(copies)
    cells = [F.floor(sum((F.col("unit")[i] * float(w) for i, w in enumerate(axis)), F.lit(0.0)) / reach).alias(f"c{d}") for d, axis in enumerate(axes.T)]
    width = F.size("unit")
    order = ["label", "width", *(f"c{d}" for d in range(len(cells))), "id"]
    in_order = texts.select("*", width.alias("width"), *cells).repartitionByRange(*order).sortWithinPartitions(*order)
    kind, label_kind = v.schema["id"].dataType.simpleString(), v.schema["label"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, n = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            labels, widths = batch.column("label").to_pylist(), batch.column("width").to_pylist()
            at = 0
            while at < batch.num_rows:
                end = at + 1
                while end < min(at + BLOCK, batch.num_rows) and (labels[end], widths[end]) == (labels[at], widths[at]):
                    end += 1
                part = batch.slice(at, end - at)
                x = np.array(part.column("unit").to_pylist())
                lead = (x @ axes)[:, 0] if x.shape[1] == len(axes) else np.zeros(len(x))
                cell = np.floor(lead / reach).astype(int)
                yield pa.RecordBatch.from_pydict({"label": part.column("label").slice(0, 1), "width": pa.array([widths[at]], pa.int32()), "block": pa.array([first + n], pa.int64()), "low": pa.array([cell.min()], pa.int64()), "high": pa.array([cell.max()], pa.int64()), "ids": pa.array([part.column("id").to_pylist()], pa.list_(part.schema.field("id").type)), "copies": pa.array([part.column("copies").to_pylist()], pa.list_(pa.int64())), "units": pa.array([x.tobytes()], pa.binary())})
                at, n = end, n + 1

    stored = f"{shared}/vector-blocks-{uuid.uuid4().hex}"
    in_order.mapInArrow(blocks, f"label {label_kind}, width int, block long, low long, high long, ids array<{kind}>, copies array<long>, units binary").write.parquet(stored)
    held = spark.read.parquet(stored)
    # Blocks can link if their cells in the first dimension meet or touch.
    spans = held.select("label", "width", "block", F.explode(F.sequence("low", "high")).alias("cell"))
    near = spans.select("label", "width", F.col("block").alias("other"), F.explode(F.array(*(F.col("cell") + d for d in (-1, 0, 1)))).alias("cell"))
    pairs = spans.join(near, ["label", "width", "cell"]).where("block <= other").select("block", "other").distinct()
    sides = [held.select(F.col("block").alias(name), F.struct("ids", "copies", "units", "width").alias(side)) for name, side in (("block", "x"), ("other", "y"))]
    joined = pairs.join(sides[0], "block").join(sides[1], "other").select("block", "other", "x", "y")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field("x").type.field("ids").type.value_type
            for row in range(batch.num_rows):
                x, y = batch.column("x")[row], batch.column("y")[row]
                ux, uy = (np.frombuffer(s["units"].as_buffer(), np.float64).reshape(-1, s["width"].as_py()) for s in (x, y))
                px, py = (u @ axes if u.shape[1] == len(axes) else np.zeros((len(u), 1)) for u in (ux, uy))
                linked = np.zeros((len(ux), len(uy)), bool)
                _compare(ux, uy, px, py, cosine, reach, linked)
                ids, others, cx, cy = x["ids"].as_py(), y["ids"].as_py(), np.array(x["copies"].as_py()), np.array(y["copies"].as_py())
                same = batch.column("block")[row] == batch.column("other")[row]
                # In a block joined with itself, row i and column i are one vector.
                if same:
                    np.fill_diagonal(linked, True)
                rows, columns = _groups(linked)
                if same:
                    np.fill_diagonal(linked, False)
                    rows = np.where(linked.any(1), rows, len(ids))
                n = linked @ cy
                out = [(ids[i], int(n[i]), ids[rows[i]]) for i in np.flatnonzero(rows < len(ids))]
                if not same:
                    m = cx @ linked
                    out += [(others[j], int(m[j]), ids[columns[j]]) for j in np.flatnonzero(columns < len(ids))]
                yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], id_type), pa.array([o[1] for o in out], pa.int64()), pa.array([o[2] for o in out], id_type)], ["first", "n", "to"])

    found = joined.mapInArrow(compared, f"first {kind}, n long, to {kind}").checkpoint()
    counts = found.groupBy("first").agg(F.sum("n").alias("n"))
    component = connected(found.select(F.col("first").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "first")
    results = member.join(component, "first", "left").join(counts, "first", "left")
    results = results.select(F.col("id").alias(key), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return vectors.select(key).join(results, key, "left").select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
