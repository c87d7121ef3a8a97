"""Scheduled entry jobs: load the shop tables and publish the sales reports."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwright.operators import reports
from cartwright.plans import storage
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables
from cartwright.sources.tables import load_shop_tables as _load_shop_tables

# The published sales reports, each built with its default parameters.
SALES_REPORTS = {
    "user_order_summary": reports.user_order_summary,
    "category_price_volume": reports.category_price_volume,
    "product_sales": reports.product_sales,
    "order_max_price": reports.order_max_price,
    "order_max_price_all": reports.order_max_price_all,
    "top_price_buyers": reports.top_price_buyers,
    "users_above_avg_order": reports.users_above_avg_order,
    "discounted_products": reports.discounted_products,
    "avg_paid_price": reports.avg_paid_price,
    "high_value_users": reports.high_value_users,
    "line_order_spend": reports.line_order_spend,
    "top_products": reports.top_products,
    "category_revenue": reports.category_revenue,
}
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("report_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def load_shop_tables(spark: SparkSession, base: str) -> DataFrame:
    """Read the twelve shop tables and feeds with their declared schemas
    (failing on a mismatch), register them as views, and count their rows."""
    return _load_shop_tables(spark, base)


#: What the sales reports read of each table.
REPORT_COLUMNS = {
    "shop_users": ("user_id",),
    "products": ("product_id", "price", "description", "category"),
    "shop_orders": ("order_id", "status", "total_amount", "user_id", "payment_det_id"),
    "order_lines": ("order_product_id", "order_id", "product_id", "quantity"),
    "payment_details": ("payment_det_id", "order_id", "amount"),
    "line_discounts": ("orderproduct_id", "discount_id"),
    "discounts": ("discount_id", "percent_value"),
}


#: Tables that the reports join by order.
BY_ORDER = ("shop_orders", "order_lines", "payment_details")


def read_once(spark: SparkSession, db: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The columns of ``db`` that the sales reports need, stored under ``folder``,
    with what several reports derive beside them: the lines folded per order and product,
    the units per product and the highest price per order. What belongs to an order
    is stored by its id, so the reports join it without moving it again.

    Each table is read once, so all reports see the same state of it, also when
    it is replaced while they run.
    """
    shared = {name: storage.stored(db[name].select(*columns), os.path.join(folder, name),
                                   *["order_id"] * (name in BY_ORDER))
              for name, columns in REPORT_COLUMNS.items()}
    shared[reports.ORDER_PRODUCTS] = storage.stored(
        reports.fold_lines(shared["order_lines"]), os.path.join(folder, reports.ORDER_PRODUCTS),
        "order_id")
    shared[reports.PRODUCT_UNITS] = storage.stored(
        reports.units_per_product(shared), os.path.join(folder, reports.PRODUCT_UNITS))
    shared[reports.ORDER_PRICES] = storage.stored(
        reports.max_price_per_order(shared), os.path.join(folder, reports.ORDER_PRICES), "order_id")
    return shared


def write_reports(spark: SparkSession, db: Mapping[str, DataFrame], out: str) -> list[tuple[str, int]]:
    """Write every sales report over ``db`` to ``out/{report}``, each complete or
    not at all; return their names and numbers of rows."""
    published, run = [], os.path.join(out, f"_staging-{uuid.uuid4().hex}")
    try:
        shared = read_once(spark, db, os.path.join(run, "tables"))
        for name, build in SALES_REPORTS.items():
            staging = os.path.join(run, name)
            n_rows = storage.written(build(shared), staging)
            storage.rename(spark, staging, os.path.join(out, name))
            published.append((name, n_rows))
    finally:
        storage.remove_own(spark, run)
    return published


def publish_sales_reports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every sales report to its own folder ``out/{report}``.

    A folder that already holds a report is refused before any work. The tables
    are read once, and all reports come from that one state. A report is written
    to a staging folder and moved into place only once it is complete, so a
    failing report leaves no partial folder (and fails the job). Ordered
    reports are written from their sorted plan, so their part files follow
    the sort order.
    """
    out = out or new_work_dir(spark, "sales_reports")
    taken = [name for name in SALES_REPORTS if storage.exists(spark, os.path.join(out, name))]
    if taken:
        raise FileExistsError(f"{out} already holds {', '.join(taken)}")
    return spark.createDataFrame(write_reports(spark, Tables(spark, base), out), PUBLISHED_SCHEMA)
