"""Entity specs: the raw layout of each export and the rules that type it.

One spec per entity drives conformance, quarantine, constraint reports,
quality checks and the monitoring queries, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds: how a raw text value is typed on the way to the conformed table.
TEXT, TS, INT, MONEY, COORD = "text", "ts", "int", "money", "coord"

INGEST_COLUMNS = ("_batch_id", "_ingested_at")


@dataclass(frozen=True)
class Rule:
    """A row rule of a conformed table, named as ``kind:raw_column``.

    kind is ``not_null``, ``check`` (low/high bounds, inclusive; NULL passes)
    or ``length`` (at most ``high`` characters; NULL passes).
    """

    kind: str
    column: str
    low: float | None = None
    high: float | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    # raw column -> (conformed name, kind); columns not listed pass as text.
    typed: dict[str, tuple[str, str]] = field(default_factory=dict)
    # Raw columns that must be ASCII digits only, or the row is dropped.
    digits_only: tuple[str, ...] = ()
    # Raw columns whose NULL drops the row silently; defaults to the key.
    null_drops: tuple[str, ...] | None = None
    rules: tuple[Rule, ...] = ()
    # Cast columns in which a blank counts as missing (required values).
    required_casts: tuple[str, ...] = ()

    @property
    def dropped_when_null(self) -> tuple[str, ...]:
        return self.key if self.null_drops is None else self.null_drops

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    def out_name(self, raw_col: str) -> str:
        return self.typed.get(raw_col, (raw_col, TEXT))[0]

    def kind(self, raw_col: str) -> str:
        return self.typed.get(raw_col, (raw_col, TEXT))[1]

    @property
    def cast_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if self.kind(c) != TEXT)

    @property
    def out_key(self) -> tuple[str, ...]:
        return tuple(self.out_name(c) for c in self.key)

    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.columns]
        fields += [T.StructField("_batch_id", T.StringType()), T.StructField("_ingested_at", T.TimestampType())]
        return T.StructType(fields)


ORDERS = Entity(
    "orders",
    ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
     "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
    key=("order_id",),
    typed={
        "order_purchase_timestamp": ("order_purchase_ts", TS),
        "order_approved_at": ("order_approved_ts", TS),
        "order_delivered_carrier_date": ("delivered_carrier_ts", TS),
        "order_delivered_customer_date": ("delivered_customer_ts", TS),
        "order_estimated_delivery_date": ("estimated_delivery_ts", TS),
    },
    rules=(Rule("not_null", "customer_id"), Rule("not_null", "order_status")),
)

ORDER_ITEMS = Entity(
    "order_items",
    ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    key=("order_id", "order_item_id"),
    typed={
        "order_item_id": ("order_item_id", INT),
        "shipping_limit_date": ("shipping_limit_ts", TS),
        "price": ("price", MONEY),
        "freight_value": ("freight_value", MONEY),
    },
    digits_only=("order_item_id",),
    required_casts=("order_item_id",),
)

CUSTOMERS = Entity(
    "customers",
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    key=("customer_id",),
)

PAYMENTS = Entity(
    "payments",
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    key=("order_id", "payment_sequential"),
    typed={
        "payment_sequential": ("payment_sequential", INT),
        "payment_installments": ("payment_installments", INT),
        "payment_value": ("payment_value", MONEY),
    },
    digits_only=("payment_sequential",),
    rules=(Rule("not_null", "payment_value"), Rule("check", "payment_value", low=0)),
    required_casts=("payment_sequential", "payment_value"),
)

REVIEWS = Entity(
    "reviews",
    ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
     "review_creation_date", "review_answer_timestamp"),
    key=("review_id",),
    typed={
        "review_score": ("review_score", INT),
        "review_creation_date": ("review_creation_ts", TS),
        "review_answer_timestamp": ("review_answer_ts", TS),
    },
    rules=(Rule("check", "review_score", low=1, high=5),),
)

PRODUCTS = Entity(
    "products",
    ("product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
     "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
    key=("product_id",),
    typed={
        "product_name_lenght": ("product_name_length", INT),
        "product_description_lenght": ("product_description_length", INT),
        "product_photos_qty": ("product_photos_qty", INT),
        "product_weight_g": ("product_weight_g", INT),
        "product_length_cm": ("product_length_cm", INT),
        "product_height_cm": ("product_height_cm", INT),
        "product_width_cm": ("product_width_cm", INT),
    },
    rules=tuple(Rule("check", c, low=0) for c in
                ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
)

SELLERS = Entity(
    "sellers",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    key=("seller_id",),
    rules=(Rule("length", "seller_state", high=2),),
)

GEOLOCATION = Entity(
    "geolocation",
    ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"),
    key=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    typed={
        "geolocation_zip_code_prefix": ("zip_code_prefix", TEXT),
        "geolocation_lat": ("lat", COORD),
        "geolocation_lng": ("lng", COORD),
        "geolocation_city": ("city", TEXT),
        "geolocation_state": ("state", TEXT),
    },
    null_drops=("geolocation_zip_code_prefix",),
    rules=(Rule("not_null", "geolocation_lat"), Rule("not_null", "geolocation_lng"),
           Rule("length", "geolocation_state", high=2)),
    required_casts=("geolocation_lat", "geolocation_lng"),
)

CATEGORY_TRANSLATION = Entity(
    "category_translation",
    ("product_category_name", "product_category_name_english"),
    key=("product_category_name",),
)

CORE = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)
DIMENSIONS = (PRODUCTS, SELLERS, GEOLOCATION, CATEGORY_TRANSLATION)
ALL = (ORDERS, ORDER_ITEMS, CUSTOMERS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS, GEOLOCATION, CATEGORY_TRANSLATION)
BY_NAME = {e.name: e for e in ALL}
BY_RAW_TABLE = {e.raw_table: e for e in ALL}
