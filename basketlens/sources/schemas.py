"""Declared schemas of the ten retail tables, their keys, text widths and relationships.

Every table is read with one of these schemas; nothing is inferred. Keys are 64-bit, money is exact decimal,
every column is nullable because nothing is enforced on the stored files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_I = T.IntegerType()
_B = T.ByteType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(
        ("category_id", _L), ("category_code", _S), ("category_name", _S), ("category_name_raw", _S),
    ),
    "marketing_channels": _struct(("channel_id", _L), ("channel_name", _S), ("channel_group", _S)),
    "customers": _struct(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("signup_date", _D),
        ("city", _S), ("region", _S), ("country", _S), ("acquisition_channel_id", _L), ("customer_type", _S),
        ("is_duplicate_seed", _B),
    ),
    "products": _struct(
        ("product_id", _L), ("sku", _S), ("product_name", _S), ("brand", _S), ("category_id", _L),
        ("cost_gbp", _dec(10, 2)), ("list_price_gbp", _dec(10, 2)), ("is_active", _B),
        ("avg_rating_seed", _dec(3, 1)), ("weight_kg", _dec(8, 2)), ("launch_date", _D),
    ),
    "shop_orders": _struct(
        ("order_id", _L), ("customer_id", _L), ("order_date", _D), ("order_status", _S), ("channel_id", _L),
        ("ship_city", _S), ("ship_region", _S), ("total_units", _I), ("subtotal_gbp", _dec(12, 2)),
        ("discount_gbp", _dec(12, 2)), ("shipping_fee_gbp", _dec(10, 2)), ("order_total_gbp", _dec(12, 2)),
    ),
    "order_items": _struct(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price_gbp", _dec(10, 2)), ("discount_gbp", _dec(10, 2)), ("line_total_gbp", _dec(12, 2)),
    ),
    "payments": _struct(
        ("payment_id", _L), ("order_id", _L), ("payment_date", T.TimestampNTZType()), ("payment_method", _S),
        ("payment_status", _S), ("amount_paid_gbp", _dec(12, 2)), ("refund_amount_gbp", _dec(12, 2)),
    ),
    "shipments": _struct(
        ("shipment_id", _L), ("order_id", _L), ("carrier", _S), ("shipped_date", _D), ("delivered_date", _D),
        ("delivery_service", _S), ("shipment_status", _S),
    ),
    "item_returns": _struct(
        ("return_id", _L), ("order_id", _L), ("order_item_id", _L), ("return_date", _D), ("return_reason", _S),
        ("refund_gbp", _dec(12, 2)), ("return_status", _S),
    ),
    "reviews": _struct(
        ("review_id", _L), ("order_id", _L), ("product_id", _L), ("customer_id", _L), ("rating", _I),
        ("review_title", _S), ("review_text", _S), ("review_date", _D),
    ),
}

# Parents come before their children, so loads that check keys can run in this order.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def primary_key(table: str) -> str:
    """The primary key of every table is its first column."""
    return SCHEMAS[table].fields[0].name


# Declared foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("customers", "acquisition_channel_id", "marketing_channels", "channel_id"),
    ("products", "category_id", "categories", "category_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_orders", "channel_id", "marketing_channels", "channel_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("item_returns", "order_id", "shop_orders", "order_id"),
    ("item_returns", "order_item_id", "order_items", "order_item_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
)

# Declared text widths in characters. Columns not listed here are VARCHAR(100).
_WIDTH_50 = (
    "country", "customer_type", "sku", "order_status", "payment_method", "payment_status", "carrier",
    "delivery_service", "shipment_status", "return_status", "channel_group",
)
_WIDTH_255 = ("email", "product_name", "review_title")
DEFAULT_TEXT_WIDTH = 100
# reviews.review_text is TEXT: its limit is in UTF-8 bytes, not characters.
REVIEW_TEXT_MAX_BYTES = 65535


def text_limit(table: str, column: str) -> tuple[int, str]:
    """Return (limit, unit) for a string column; unit is 'chars' or 'bytes'."""
    if table == "reviews" and column == "review_text":
        return REVIEW_TEXT_MAX_BYTES, "bytes"
    if table == "categories" and column == "category_code":
        return 10, "chars"
    if column in _WIDTH_50:
        return 50, "chars"
    if column in _WIDTH_255:
        return 255, "chars"
    return DEFAULT_TEXT_WIDTH, "chars"


def string_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
