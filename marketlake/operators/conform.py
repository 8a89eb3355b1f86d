"""Raw-to-conformed: drop, type, quarantine and keep the latest valid row per key.

For every entity the same four steps run, driven by its spec in
``marketlake.schemas``:

1. drop rows with a NULL key part or a line number that is not ASCII digits;
2. type the cast columns and collect the row's failed rules (``reasons``);
3. rows with any reason go to quarantine, the rest are valid;
4. per key, keep the valid row with the latest ``_ingested_at``; ties go to the
   row whose source columns, compared as text in file order with NULL lowest,
   are greatest ("latest valid row").

Step 4 is a ``max`` over a struct of (ingest time, source columns), which Spark
aggregates partially before the shuffle, so a key that holds a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.casts import cast_failed, is_digits, parse
from marketlake.schemas import Entity, Rule, TEXT

REASONS = "_reasons"


def drop_condition(entity: Entity) -> Column:
    """True for rows the conform step drops silently (not quarantined)."""
    cond = F.lit(False)
    for k in entity.dropped_when_null:
        cond = cond | F.col(k).isNull()
    for c in entity.digits_only:
        cond = cond | ~is_digits(F.col(c))
    return cond


def kept_by_drop_filter(raw: DataFrame, entity: Entity) -> DataFrame:
    return raw.where(~drop_condition(entity))


def _rule_violated(rule: Rule, value: Column) -> Column:
    if rule.kind == "not_null":
        return value.isNull()
    if rule.kind == "check":
        cond = F.lit(False)
        if rule.low is not None:
            cond = cond | (value < F.lit(rule.low))
        if rule.high is not None:
            cond = cond | (value > F.lit(rule.high))
        return F.coalesce(cond, F.lit(False))
    if rule.kind == "length":
        return F.coalesce(F.length(value) > F.lit(int(rule.high)), F.lit(False))
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def typed_value(entity: Entity, raw_col: str) -> Column:
    return parse(F.col(raw_col), entity.kind(raw_col))


def reason_column(entity: Entity) -> Column:
    """Failed rule names in file-column order joined by ',', at most one per column.

    A failed cast is reported as ``cast:col`` and not again as ``not_null:col``.
    An empty string means the row is valid. ``concat_ws`` skips the NULLs of
    rules that held and stays inside whole-stage code generation.
    """
    parts = []
    for c in entity.columns:
        branches: list[tuple[Column, str]] = []
        value = typed_value(entity, c)
        if entity.kind(c) != TEXT:
            branches.append((cast_failed(F.col(c), value), f"cast:{c}"))
        for rule in entity.rules:
            if rule.column == c:
                branches.append((_rule_violated(rule, value), rule.name))
        if branches:
            expr = F.when(branches[0][0], F.lit(branches[0][1]))
            for cond, name in branches[1:]:
                expr = expr.when(cond, F.lit(name))
            parts.append(expr)
    if not parts:
        return F.lit("")
    return F.concat_ws(",", *parts)


def with_reasons(raw: DataFrame, entity: Entity) -> DataFrame:
    """Raw rows that pass the drop filter, with their failed rules attached."""
    return kept_by_drop_filter(raw, entity).withColumn(REASONS, reason_column(entity))


def valid_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    checked = with_reasons(raw, entity)
    return checked.where(F.col(REASONS) == "").drop(REASONS)


def group_key(entity: Entity) -> list[Column]:
    """The conformed key: typed where the key column is cast (7 and '007' collide)."""
    return [typed_value(entity, c).alias(entity.out_name(c)) for c in entity.key]


def latest_rows(df: DataFrame, entity: Entity, with_load: bool = True) -> DataFrame:
    """One raw row per conformed key: latest ingest, then greatest source text.

    Output keeps the raw columns and ``_ingested_at`` of the winning row, and its
    ``_batch_id`` if ``with_load``. Text keys are equal within a group, so they
    don't travel a second time among the compared columns.
    """
    keys = {c: entity.out_name(c) for c in entity.key if entity.kind(c) == TEXT}
    load = ["_batch_id"] if with_load else []
    order_fields = ["_ingested_at", *(c for c in entity.columns if c not in keys), *load]
    picked = (df.groupBy(*group_key(entity))
              .agg(F.max(F.struct(*order_fields)).alias("_w")))
    return picked.select(*[F.col(keys.get(c, f"_w.{c}")).alias(c) for c in (*entity.columns, *load, "_ingested_at")])


def latest_valid_raw(raw: DataFrame, entity: Entity) -> DataFrame:
    return latest_rows(valid_rows(raw, entity), entity)


def typed(df: DataFrame, entity: Entity) -> DataFrame:
    """Project raw text columns to the conformed, typed layout."""
    return df.select(*[typed_value(entity, c).alias(entity.out_name(c)) for c in entity.columns])


def conform(raw: DataFrame, entity: Entity) -> DataFrame:
    """The conformed table of ``entity``: one typed row per key."""
    return conform_parts(raw, entity).conformed


@dataclass
class ConformParts:
    """Every branch of one entity's conform step, for jobs that write them all."""

    entity: Entity
    checked: DataFrame      # drop filter passed, with reasons
    quarantined: DataFrame  # raw rows with at least one reason
    valid: DataFrame        # raw rows with no reason
    latest_raw: DataFrame   # winning raw row per key
    conformed: DataFrame    # typed winners


def conform_parts(raw: DataFrame, entity: Entity) -> ConformParts:
    checked = with_reasons(raw, entity)
    quarantined = checked.where(F.col(REASONS) != "")
    valid = checked.where(F.col(REASONS) == "").drop(REASONS)
    return ConformParts(entity, checked, quarantined, valid, latest_rows(valid, entity),
                        typed(latest_rows(valid, entity, with_load=False), entity))


def conform_orders(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.ORDERS)


def conform_order_items(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.ORDER_ITEMS)


def conform_customers(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.CUSTOMERS)


def conform_payments(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.PAYMENTS)


def conform_reviews(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.REVIEWS)


def conform_products(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.PRODUCTS)


def conform_sellers(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.SELLERS)


def conform_geolocation(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.GEOLOCATION)


def conform_category_translation(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.CATEGORY_TRANSLATION)


# Statuses the order-status grouping keeps as they are; everything else is 'other'.
KEPT_STATUSES = ("delivered", "shipped", "canceled")


def normalize_status(orders: DataFrame, keep: tuple[str, ...] = KEPT_STATUSES) -> DataFrame:
    """Exact, case- and space-sensitive mapping of order_status to a small group."""
    status = F.col("order_status")
    return orders.select(
        "order_id",
        F.when(status.isin(*keep), status).otherwise(F.lit("other")).alias("status_group"),
    )
