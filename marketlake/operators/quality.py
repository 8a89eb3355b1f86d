"""Data-quality checks over raw and conformed tables.

Each check returns one result row per rule (see ``marketlake.functions.checks``).
Counts that need a join (orphans) are pre-aggregated per key before the join,
so a hot key travels as one partial count instead of all its rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.casts import cast_failed, is_blank, parse
from marketlake.functions.checks import CHECK_COLUMNS, check_columns, check_row, percent
from marketlake.functions.money import to_cents
from marketlake.schemas import TEXT

AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
# Name, table, level, threshold and details of the checks that compare rows by order.
PK_UNIQUE = ("pk_unique_orders", "ods.orders", "hard", 0, "order_id duplicates")
FK_ORPHANS = ("fk_items_orders", "ods.order_items", "hard", 0, "items without parent order")
PAYMENT_RECON = ("payments_items_recon", "ods.*", "soft", 10, "|pay-items|/items %")


def _ts(value) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def dq_required_table(spark: SparkSession, path: str, table_name: str = "orders_raw") -> DataFrame:
    """Hard: 0 when the table at ``path`` can be read (even empty), 1 when it is missing."""
    try:
        spark.read.parquet(path).schema  # resolves the path and footers only
        actual = 0.0
    except Exception:  # a missing or unreadable table is the failure this check reports
        actual = 1.0
    metric = spark.range(1).select(F.lit(actual).alias("a"))
    return check_row(metric, F.col("a"), "required_table", table_name, "hard", 0, f"raw.{table_name} missing")


def dq_pk_unique(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Hard: number of key values that occur more than once (keys, not surplus rows)."""
    dup = orders.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("a"))
    return check_row(dup, F.col("a"), *PK_UNIQUE)


def orphan_count(child: DataFrame, parent: DataFrame, on: str, parent_key: str | None = None,
                 null_counts: bool = False) -> DataFrame:
    """One-row ``orphans``: child rows whose ``on`` matches no parent key.

    Children are first counted per key (map-side combined), then the key
    counts are anti-joined to the parent's distinct keys.
    """
    parent_key = parent_key or on
    c = child if null_counts else child.where(F.col(on).isNotNull())
    per_key = c.groupBy(on).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_key).alias(on)).where(F.col(on).isNotNull()).distinct()
    return (per_key.join(parents, on, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphans")))


def dq_fk_orphans(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Hard: item rows whose order is not a conformed order (a NULL order id counts)."""
    o = orphan_count(items, orders, "order_id", null_counts=True)
    return check_row(o, F.col("orphans"), *FK_ORPHANS)


def dq_value_range(reviews: DataFrame, column: str = "review_score", low: int = 1, high: int = 5) -> DataFrame:
    """Hard: rows whose value is NULL or outside ``[low, high]``."""
    v = F.col(column)
    m = reviews.agg(F.count_if(v.isNull() | ~v.between(low, high)).alias("a"))
    return check_row(m, F.col("a"), "reviews_score_range", "ods.reviews", "hard", 0, f"score not in [{low},{high}]")


def _negative_metric(items: DataFrame) -> DataFrame:
    neg = (F.col("price") < 0) | (F.col("freight_value") < 0)
    return items.agg(F.count_if(neg).alias("bad"), F.count(F.lit(1)).alias("n"))


def dq_negative_rate(items: DataFrame) -> DataFrame:
    """Soft: percent of items with a negative price or freight; NULL is not negative."""
    m = _negative_metric(items)
    return check_row(m, percent(F.col("bad"), F.col("n")), "neg_price_rate", "ods.order_items", "soft", 0,
                     "negative price/freight")


def dq_timestamp_order(orders: DataFrame, first: str = "delivered_carrier_ts",
                       then: str = "delivered_customer_ts") -> DataFrame:
    """Soft: among orders with both times, percent delivered before the carrier hand-off."""
    both = F.col(first).isNotNull() & F.col(then).isNotNull()
    m = orders.where(both).agg(F.count_if(F.col(then) < F.col(first)).alias("bad"), F.count(F.lit(1)).alias("n"))
    return check_row(m, percent(F.col("bad"), F.col("n")), "ts_sequence_violation", "ods.orders", "soft", 0,
                     "delivery timestamps out of order")


def _recon_actual(pay: Column, billed: Column) -> Column:
    return F.when(billed == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.abs(pay - billed).cast("double") / billed.cast("double"))


def payment_recon_totals(orders: DataFrame, payments: DataFrame, items: DataFrame,
                         mode: str = "literal") -> DataFrame:
    """One row ``(pay, items)`` of reconciled totals, both 0 when empty.

    ``literal`` reproduces joining payments and items to orders in one query:
    every payment row repeats once per item row of its order and vice versa.
    The repeat factors are computed from per-order counts, so no pairs are
    ever materialised. ``per_order`` sums each side once over conformed orders.
    """
    line = F.col("price") + F.col("freight_value")
    pay = payments.groupBy("order_id").agg(F.sum("payment_value").alias("p"), F.count(F.lit(1)).alias("np"))
    itm = items.groupBy("order_id").agg(F.sum(line).alias("i"), F.count(F.lit(1)).alias("ni"))
    o = orders.select("order_id").join(pay, "order_id", "left").join(itm, "order_id", "left")
    if mode == "literal":
        p = F.col("p") * F.greatest(F.coalesce(F.col("ni"), F.lit(0)), F.lit(1))
        i = F.col("i") * F.greatest(F.coalesce(F.col("np"), F.lit(0)), F.lit(1))
    elif mode == "per_order":
        p, i = F.col("p"), F.col("i")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return o.agg(F.coalesce(F.sum(p), F.lit(0)).alias("pay"), F.coalesce(F.sum(i), F.lit(0)).alias("items"))


def dq_payment_recon(orders: DataFrame, payments: DataFrame, items: DataFrame, mode: str = "literal") -> DataFrame:
    """Soft: ``100 x |pay - items| / items`` (0 when items is 0), threshold 10."""
    t = payment_recon_totals(orders, payments, items, mode)
    return check_row(t, _recon_actual(F.col("pay"), F.col("items")), *PAYMENT_RECON)


def order_sums(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id of the orders and items: their rows (no, ni), billed sum (i), and paid sum and rows (p, np)."""
    n = F.count(F.lit(1))
    known = orders.groupBy("order_id").agg(n.alias("no"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("p"), n.alias("np"))
    sold = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("i"), n.alias("ni"))
    return known.join(paid, "order_id", "left").join(sold, "order_id", "full")


def order_checks(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """The results of ``dq_pk_unique``, ``dq_fk_orphans`` and ``dq_payment_recon``, from one pass over each table.

    All three compare rows by order, so the rows of each table are counted and summed
    per order once, and only these sums meet in a join.
    """
    return checks_of_sums(order_sums(orders, items, payments))


def checks_of_sums(sums: DataFrame) -> DataFrame:
    """The same results from the rows of ``order_sums``, wherever they are kept."""
    no, times = F.col("no"), {c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)) for c in ("ni", "np")}
    ordered = no.isNotNull()
    totals = sums.agg(
        F.count_if(no > 1).alias("repeated"), F.coalesce(F.sum(F.when(~ordered, F.col("ni"))), F.lit(0)).alias("orphans"),
        F.coalesce(F.sum(F.when(ordered, F.col("p") * (no * times["ni"]))), F.lit(0)).alias("pay"),
        F.coalesce(F.sum(F.when(ordered, F.col("i") * (no * times["np"]))), F.lit(0)).alias("items"))
    return totals.select(F.inline(F.array(
        F.struct(*check_columns(F.col("repeated"), *PK_UNIQUE)), F.struct(*check_columns(F.col("orphans"), *FK_ORPHANS)),
        F.struct(*check_columns(_recon_actual(F.col("pay"), F.col("items")), *PAYMENT_RECON)))))


def dq_freshness(raw_orders: DataFrame, as_of=AS_OF) -> DataFrame:
    """Soft: fractional hours since the newest ``_ingested_at``; NULL for an empty table."""
    m = raw_orders.agg(F.max("_ingested_at").alias("latest"))
    hours = (F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("latest"))).cast("double") / 3.6e9
    return check_row(m, hours, "freshness_hours", "raw.orders_raw", "soft", 24, "max _ingested_at age (h)")


def dq_suite(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
             raw_orders: DataFrame, as_of=AS_OF, sums: DataFrame | None = None) -> DataFrame:
    """The seven pipeline checks with one ``checked_at``; ``sums`` are the tables' ``order_sums`` if they are stored."""
    parts = [
        checks_of_sums(order_sums(orders, items, payments) if sums is None else sums),
        dq_value_range(reviews),
        dq_negative_rate(items),
        dq_timestamp_order(orders),
        dq_freshness(raw_orders, as_of),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("checked_at", _ts(as_of))


def hard_failures(results: DataFrame) -> DataFrame:
    """Results that block downstream writes: hard checks that failed."""
    return results.where((F.col("level") == "hard") & (F.col("status") == "fail"))


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Required raw columns per table (missing values fail the load).
REQUIRED_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_status"),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential", "payment_value"),
    "reviews": ("review_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    "category_translation": ("product_category_name",),
}


def dq_not_null(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Hard, per required raw column: NULLs, plus '' in columns that are cast.

    One aggregation per table computes all of its columns at once.
    """
    frames = []
    for name, cols in REQUIRED_COLUMNS.items():
        entity = schemas.BY_NAME[name]
        aggs = []
        for c in cols:
            missing = is_blank(F.col(c)) if entity.kind(c) != TEXT else F.col(c).isNull()
            aggs.append(F.count_if(missing).alias(c))
        m = raw[name].agg(*aggs)
        frames.append(m.select(F.inline(F.array(*[
            F.struct(*check_columns(F.col(c), f"not_null_{c}", entity.raw_table, "hard", 0, None))
            for c in cols]))))
    return _union_all(frames).select(*CHECK_COLUMNS)


def dq_castable(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Hard, per cast raw column: non-blank values that do not parse, plus blanks where required.

    Every raw row counts, superseded ones included.
    """
    frames = []
    for entity in schemas.ALL:
        cols = entity.cast_columns
        if not cols:
            continue
        aggs = []
        for c in cols:
            bad = cast_failed(F.col(c), parse(F.col(c), entity.kind(c)))
            if c in entity.required_casts:
                bad = bad | is_blank(F.col(c))
            aggs.append(F.count_if(bad).alias(c))
        m = raw[entity.name].agg(*aggs)
        frames.append(m.select(F.inline(F.array(*[
            F.struct(*check_columns(F.col(c), f"castable_{c}", entity.raw_table, "hard", 0, None))
            for c in cols]))))
    return _union_all(frames).select(*CHECK_COLUMNS)


# Status values accepted by the status-domain check (exact text).
ACCEPTED_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")


def dq_accepted_values(orders: DataFrame, column: str = "order_status",
                       allowed: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Hard: rows whose value is outside ``allowed`` (exact text)."""
    m = orders.agg(F.count_if(~F.col(column).isin(*allowed)).alias("a"))
    return check_row(m, F.col("a"), f"accepted_values_{column}", "ods.orders", "hard", 0,
                     f"{column} outside accepted set")


FIVE_DIGITS = r"\A[0-9]{5}\z"


def dq_pattern(customers: DataFrame, column: str = "customer_zip_code_prefix", pattern: str = FIVE_DIGITS) -> DataFrame:
    """Soft: percent of non-NULL values that do not fully match ``pattern``."""
    v = F.col(column)
    m = customers.where(v.isNotNull()).agg(F.count_if(~v.rlike(pattern)).alias("bad"), F.count(F.lit(1)).alias("n"))
    return check_row(m, percent(F.col("bad"), F.col("n")), "pattern_customer_zip", "ods.customers", "soft", 0,
                     "zip prefix not five digits")


# -- exact quantiles ----------------------------------------------------------

def exact_order_statistics(values: DataFrame, column: str, positions: Sequence[int], buckets: int = 1024) -> dict:
    """Exact values at 0-based ``positions`` of the sorted non-NULL integer ``column``.

    A distributed search: each pass counts values per bucket of the current
    bracket around every wanted position (at most ``buckets`` counts per
    position reach the driver), until each bracket holds a single value. The
    number of passes grows with the log of the value range, never with rows,
    and no task ever holds more than its own rows.
    """
    v = F.col(column)
    stats = values.where(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if stats["lo"] is None:
        return {}
    state = {p: [int(stats["lo"]), int(stats["hi"]), 0] for p in positions}  # lo, hi, rows below lo
    while any(lo < hi for lo, hi, _ in state.values()):
        open_ = [(p, s) for p, s in state.items() if s[0] < s[1]]
        tagged = []
        for i, (p, (lo, hi, _)) in enumerate(open_):
            width = -(-(hi - lo + 1) // buckets)
            tagged.append(F.when(v.between(lo, hi), F.struct(F.lit(i).alias("t"),
                                                                  F.floor((v - F.lit(lo)) / F.lit(width)).alias("b"))))
        counts = (values.where(v.isNotNull())
                  .select(F.explode(F.array_compact(F.array(*tagged))).alias("x"))
                  .groupBy("x.t", "x.b").count().collect())
        by_target: dict[int, dict[int, int]] = {}
        for r in counts:
            by_target.setdefault(r["t"], {})[int(r["b"])] = r["count"]
        for i, (p, (lo, hi, below)) in enumerate(open_):
            width = -(-(hi - lo + 1) // buckets)
            run = below
            for b in sorted(by_target.get(i, {})):
                c = by_target[i][b]
                if run + c > p:
                    state[p] = [lo + b * width, min(hi, lo + (b + 1) * width - 1), run]
                    break
                run += c
    return {p: s[0] for p, s in state.items()}


def exact_quartiles(values: DataFrame, column: str) -> tuple[float, float] | None:
    """Q1 and Q3 of an integer column, linear interpolation at ``p x (n-1)``."""
    n = values.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    wanted = {}
    for p in (0.25, 0.75):
        pos = p * (n - 1)
        k = int(pos)
        wanted[p] = (k, pos - k)
    positions = sorted({k for k, _ in wanted.values()} | {min(k + 1, n - 1) for k, _ in wanted.values()})
    got = exact_order_statistics(values, column, positions)
    q = []
    for p in (0.25, 0.75):
        k, frac = wanted[p]
        lo, hi = got[k], got[min(k + 1, n - 1)]
        q.append(lo + frac * (hi - lo))
    return q[0], q[1]


def _outlier_row(items: DataFrame, q1_cents, q3_cents, k: float, name: str, threshold: float) -> DataFrame:
    cents = to_cents(F.col("price")).cast("double")
    if q1_cents is None:
        bad = F.lit(None).cast("boolean")
    else:
        iqr = q3_cents - q1_cents
        bad = (cents < F.lit(q1_cents - k * iqr)) | (cents > F.lit(q3_cents + k * iqr))
    m = items.where(F.col("price").isNotNull()).agg(F.count_if(bad).alias("bad"), F.count(F.lit(1)).alias("n"))
    return check_row(m, percent(F.col("bad"), F.col("n")), name, "ods.order_items", "soft", threshold,
                     f"price beyond {k} IQR")


def dq_outliers(items: DataFrame, k: float = 1.5, threshold: float = 5) -> DataFrame:
    """Soft: percent of prices more than ``k`` IQRs outside the exact quartiles."""
    cents = items.select(to_cents(F.col("price")).alias("c"))
    q = exact_quartiles(cents, "c")
    q1, q3 = q if q else (None, None)
    return _outlier_row(items, q1, q3, k, "outliers_price", threshold)


def dq_outliers_approx(items: DataFrame, k: float = 1.5, threshold: float = 5, size: int = 4096) -> DataFrame:
    """As ``dq_outliers`` from one quantile sketch of the prices, in a single pass over the items.

    Tasks build sketches of their own rows, and only those are merged. ``size`` sets the
    precision: ranks are off by about 2.3 / size ** 0.9 of the rows, 0.13 percent by default,
    and exact up to ``size`` prices. Both the quartiles and the share beyond the limits are
    read from the sketch.
    """
    q1, q3 = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)) for p in (0.25, 0.75))
    merged = items.agg(F.kll_sketch_agg_bigint(to_cents(F.col("price")), size).alias("sketch"), F.count("price").alias("n"))
    found = merged.select("sketch", F.when(F.col("n") > 0, F.array(q1, q3)).alias("q")).first()  # a few dozen KB at most
    share = F.lit(None).cast("double")
    if found["q"]:
        low, high = found["q"][0] - k * (found["q"][1] - found["q"][0]), found["q"][1] + k * (found["q"][1] - found["q"][0])
        below, within = (F.kll_sketch_get_rank_bigint("sketch", F.lit(edge).cast("long")) for edge in (math.ceil(low) - 1, math.floor(high)))
        share = 100 * (1 + below - within)
    m = items.sparkSession.createDataFrame([(found["sketch"],)], "sketch binary").agg(F.max(share).alias("a"))
    return check_row(m, F.col("a"), "outliers_price", "ods.order_items", "soft", threshold, f"price beyond {k} IQR")


#: Latitude and longitude of the country's bounding box, islands included.
COUNTRY_LAT, COUNTRY_LNG = ("-33.75", "5.27"), ("-73.99", "-28.84")


def outlying_points(geolocation: DataFrame, lat=COUNTRY_LAT, lng=COUNTRY_LNG, margin: int = 1) -> DataFrame:
    """Zip prefixes with points more than ``margin`` degrees outside the box: points, outliers, outlier_pct."""
    def outside(column: str, box: tuple[str, str]) -> Column:
        low, high = (F.lit(Decimal(edge)) for edge in box)
        return (F.col(column) < low - margin) | (F.col(column) > high + margin)

    counts = geolocation.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(outside("lat", lat) | outside("lng", lng)).alias("outliers"))
    return counts.where("outliers > 0").withColumn("outlier_pct", 100.0 * F.col("outliers") / F.col("points"))


def outlying_points_check(found: DataFrame, as_of) -> DataFrame:
    """Soft: map points far outside the country, from the rows of ``outlying_points``."""
    m = found.agg(F.coalesce(F.sum("outliers"), F.lit(0)).alias("a"))
    return check_row(m, F.col("a"), "geolocation_outliers", "ods.geolocation", "soft", 0,
                     "points far outside the country").withColumn("checked_at", _ts(as_of))
