"""Declared schemas and integrity rules of the shop tables and change feeds.

Every table is read with the schema declared here, never an inferred one. The
constraint metadata (mandatory columns, keys, links, length limits) drives the
integrity audits in :mod:`cartwright.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
TOTAL = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "shop_users": _schema(
        ("user_id", STR), ("passwd", STR), ("created_at", TS), ("modified_at", TS)
    ),
    "products": _schema(
        ("product_id", LONG), ("price", LONG), ("description", STR),
        ("category", STR), ("created_at", TS), ("updated_at", TS),
    ),
    "shop_orders": _schema(
        ("order_id", LONG), ("status", STR), ("total_amount", TOTAL),
        ("created_at", TS), ("modified_at", TS), ("user_id", STR),
        ("payment_det_id", LONG),
    ),
    "order_lines": _schema(
        ("order_product_id", LONG), ("quantity", LONG), ("created_at", TS),
        ("updated_at", TS), ("order_id", LONG), ("product_id", LONG),
    ),
    "payment_methods": _schema(
        ("payment_id", LONG), ("pay_type", STR), ("account_num", STR),
        ("card_number", STR), ("cc_exp_date", STR), ("cc_code", STR),
        ("created_at", TS), ("modified_at", TS), ("user_id", STR),
    ),
    "payment_details": _schema(
        ("payment_det_id", LONG), ("status", STR), ("amount", LONG),
        ("created_at", TS), ("modified_at", TS), ("order_id", LONG),
        ("payment_id", LONG),
    ),
    "discounts": _schema(
        ("discount_id", LONG), ("description", STR), ("discount_type", STR),
        ("percent_value", LONG), ("amount", LONG), ("status", STR),
        ("start_on", TS), ("ends_on", TS), ("created_at", TS), ("modified_at", TS),
    ),
    "line_discounts": _schema(("orderproduct_id", LONG), ("discount_id", LONG)),
    "order_log": _schema(
        ("log_id", LONG), ("order_id", LONG), ("status", STR), ("msg", STR),
        ("reported", TS),
    ),
    "order_changes": _schema(
        ("seq", LONG), ("changed_at", TS), ("received_at", TS), ("order_id", LONG),
        ("sets_status", BOOL), ("status", STR), ("sets_total", BOOL),
        ("total_amount", TOTAL),
    ),
    "payment_changes": _schema(
        ("seq", LONG), ("changed_at", TS), ("received_at", TS),
        ("payment_det_id", LONG), ("status", STR),
    ),
    "discount_changes": _schema(
        ("seq", LONG), ("changed_at", TS), ("received_at", TS), ("discount_id", LONG),
        ("description", STR), ("discount_type", STR), ("percent_value", LONG),
        ("amount", LONG), ("status", STR), ("start_on", TS), ("ends_on", TS),
        ("modified_at", TS),
    ),
}

# The nine stored shop tables, in the order audits report them.
SHOP_TABLES = (
    "shop_users", "products", "shop_orders", "order_lines", "payment_methods",
    "payment_details", "discounts", "line_discounts", "order_log",
)
# The three change feeds that update the shop tables.
FEEDS = ("order_changes", "payment_changes", "discount_changes")

# Primary key columns per shop table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_users": ("user_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_lines": ("order_product_id",),
    "payment_methods": ("payment_id",),
    "payment_details": ("payment_det_id",),
    "discounts": ("discount_id",),
    "line_discounts": ("orderproduct_id", "discount_id"),
    "order_log": ("log_id",),
}

# Columns declared NOT NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "shop_users": ("user_id", "passwd", "created_at", "modified_at"),
    "products": ("product_id", "price", "category", "created_at", "updated_at"),
    "shop_orders": ("order_id",),
    "order_lines": ("order_product_id", "quantity", "created_at", "updated_at", "order_id"),
    "payment_methods": ("payment_id", "pay_type", "created_at", "modified_at"),
    "payment_details": (
        "payment_det_id", "status", "amount", "created_at", "modified_at", "order_id",
    ),
    "discounts": ("discount_id", "discount_type", "status", "start_on", "ends_on"),
    "line_discounts": ("orderproduct_id", "discount_id"),
    "order_log": ("order_id", "status", "msg", "reported"),
}

# Declared links: (child table, child column, parent table, parent key column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "payment_det_id", "payment_details", "payment_det_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("payment_methods", "user_id", "shop_users", "user_id"),
    ("payment_details", "order_id", "shop_orders", "order_id"),
    ("payment_details", "payment_id", "payment_methods", "payment_id"),
    ("line_discounts", "discount_id", "discounts", "discount_id"),
    ("line_discounts", "orderproduct_id", "order_lines", "order_product_id"),
)

# Columns declared unique besides the primary keys: the two sides of the
# one-to-one link between an order and its payment.
UNIQUE_LINKS: tuple[tuple[str, str], ...] = (
    ("shop_orders", "payment_det_id"),
    ("payment_details", "order_id"),
)

# Declared text limits in characters, per table and column.
CHAR_LIMITS: dict[str, dict[str, int]] = {
    "shop_users": {"user_id": 20, "passwd": 60},
    "products": {"description": 50, "category": 15},
    "shop_orders": {"status": 15, "user_id": 20},
    "payment_methods": {
        "pay_type": 15, "account_num": 25, "card_number": 19, "cc_exp_date": 14,
        "cc_code": 4, "user_id": 20,
    },
    "payment_details": {"status": 15},
    "discounts": {"description": 30, "discount_type": 15, "status": 15},
    "order_log": {"status": 15},
}
# Declared text limits in UTF-8 bytes, per table and column.
BYTE_LIMITS: dict[str, dict[str, int]] = {"order_log": {"msg": 150}}
# Decimal columns and the exclusive bound on their absolute value: decimal(10,2)
# keeps 8 digits before the point.
PRECISION_LIMITS: dict[str, dict[str, int]] = {"shop_orders": {"total_amount": 10 ** 8}}

# Fixed width of the blank-padded password column.
PASSWD_WIDTH = 60
