"""Small hand-built shop tables for exact expectations.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from cartwright.schema import SCHEMAS, SHOP_TABLES, FEEDS

T0 = dt.datetime(2024, 1, 1)


def _row(table: str, **values):
    """A full row of ``table``: given values, other columns a valid constant."""
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in values:
            out.append(values[field.name])
        elif field.dataType.simpleString() == "timestamp_ntz":
            out.append(T0)
        elif field.dataType.simpleString() == "string":
            out.append("x" * 3)
        elif field.dataType.simpleString() == "boolean":
            out.append(False)
        else:
            out.append(None)
    return tuple(out)


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write each table (missing ones empty) as ``folder/{name}.parquet``."""
    for name in SHOP_TABLES + FEEDS:
        data = [_row(name, **r) for r in rows.get(name, [])]
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def edge_tables() -> dict[str, list[dict]]:
    """NULL keys, a tied top price, a one-way payment link, an order without
    lines and values on the report thresholds."""
    def order(i, status, total, user, link):
        return dict(order_id=i, status=status,
                    total_amount=None if total is None else Decimal(total),
                    user_id=user, payment_det_id=link)

    def line(i, o, p, q):
        return dict(order_product_id=i, order_id=o, product_id=p, quantity=q)

    return {
        "shop_users": [dict(user_id=u, passwd="p" * 60) for u in "ABC"],
        "products": [
            dict(product_id=1, price=100, description="P1", category="X"),
            dict(product_id=2, price=500, description="P2", category="X"),
            dict(product_id=3, price=500, description="P3", category="Y"),
            dict(product_id=4, price=50, description="P4", category="Z"),
            dict(product_id=5, price=70, description="P5", category="W"),
        ],
        "shop_orders": [
            order(1, "PAID", 2200, "A", 11), order(2, "DELIVERED", 3000, "A", None),
            order(3, "INITIAL", None, "B", None), order(4, "PAID", 1100, None, 14),
            order(5, "INITIAL", 250, "B", None),
        ],
        "order_lines": [
            line(1, 1, 1, 2), line(2, 1, 2, 1), line(3, 1, 3, 3), line(4, 2, 3, 6),
            line(5, 4, 1, 11), line(6, 4, None, 12), line(7, 5, 4, 5),
        ],
        "payment_details": [
            dict(payment_det_id=11, status="PAID", amount=2200, order_id=1),
            dict(payment_det_id=12, status="UNPAID", amount=3000, order_id=2),
            dict(payment_det_id=14, status="IN_PROGRESS", amount=1100, order_id=4),
        ],
        "discounts": [
            dict(discount_id=1, percent_value=None, amount=100, status="ACTIVE",
                 discount_type="Temporary", start_on=T0, ends_on=T0 + dt.timedelta(days=5)),
            dict(discount_id=2, percent_value=20, amount=None, status="ACTIVE",
                 discount_type="Temporary", start_on=T0, ends_on=T0 + dt.timedelta(days=5)),
            dict(discount_id=4, percent_value=40, amount=None, status="INACTIVE",
                 discount_type="Temporary", start_on=T0, ends_on=T0 + dt.timedelta(days=5)),
        ],
        "line_discounts": [
            dict(orderproduct_id=1, discount_id=1), dict(orderproduct_id=1, discount_id=2),
            dict(orderproduct_id=3, discount_id=4), dict(orderproduct_id=4, discount_id=4),
        ],
    }
