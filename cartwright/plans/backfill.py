"""Backfill, derivation and table-change jobs over the shop tables.

Jobs that produce a new table state write it under a fresh folder of the
shared work area (or ``out``) and return it read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import backfill, changes, feeds, generate, integrity, reports
from cartwright.plans import storage
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables

AS_OF = "2025-01-01 00:00:00"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


class AuditFailed(RuntimeError):
    """A rebuilt table breaks the shop schema's constraints."""


def recompute_order_totals(spark: SparkSession, base: str, out: str | None = None
                           ) -> DataFrame:
    """Backfill order totals: write the new order snapshot, audit it against
    the tables it is linked with and write the audit beside it; return the snapshot."""
    db = Tables(spark, base)
    out = out or new_work_dir(spark, "recompute_order_totals")
    _write(backfill.recompute_order_totals(db), os.path.join(out, "shop_orders"))
    snapshot = spark.read.parquet(os.path.join(out, "shop_orders"))
    audited = {**{name: db[name] for name in db}, "shop_orders": snapshot}
    _write(integrity.audit_table(audited, "shop_orders"), os.path.join(out, "audit"))
    return snapshot


def users_above_avg_after_backfill(spark: SparkSession, base: str,
                                   out: str | None = None) -> DataFrame:
    """Rank owners on the recomputed totals, after writing that snapshot."""
    db = Tables(spark, base)
    out = out or new_work_dir(spark, "users_above_avg_after_backfill")
    _write(backfill.recompute_order_totals(db), os.path.join(out, "shop_orders"))
    snapshot = spark.read.parquet(os.path.join(out, "shop_orders"))
    return reports._users_above_average(snapshot)


def first_payment_method(spark: SparkSession, base: str) -> DataFrame:
    return backfill.first_payment_method(Tables(spark, base))


def derive_payment_details(spark: SparkSession, base: str, seed: int = 42,
                           as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Create one payment per order: write the rejects, audit the new payment
    table against the other tables, and write it only when the audit is
    clean; return it read back."""
    db = Tables(spark, base)
    out = out or new_work_dir(spark, "derive_payment_details")
    methods = new_work_dir(spark, "first_payment_method")
    _write(backfill.first_payment_method(db), methods)
    payments, rejects = backfill.derive_payment_details(
        db, seed, as_of, spark.read.parquet(methods))
    _write(rejects, os.path.join(out, "rejects"))
    staged = os.path.join(out, "_staged_payment_details")
    _write(payments, staged)
    written = spark.read.parquet(staged)
    audited = {**{name: db[name] for name in db}, "payment_details": written}
    # one row per violated constraint and row; expected empty
    problems = integrity.table_violations(audited, "payment_details").limit(20).collect()
    if problems:
        storage.remove_own(spark, staged)
        raise AuditFailed(f"derived payments break constraints: {problems}")
    final = os.path.join(out, "payment_details")
    storage.rename(spark, staged, final)
    return spark.read.parquet(final)


def link_order_payments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Copy payment ids onto their orders: write the new order snapshot and
    the orders no payment names; return the snapshot."""
    db = Tables(spark, base)
    orders, rejects = backfill.link_order_payments(db)
    out = out or new_work_dir(spark, "link_order_payments")
    _write(rejects, os.path.join(out, "orders_without_payment"))
    _write(orders, os.path.join(out, "shop_orders"))
    return spark.read.parquet(os.path.join(out, "shop_orders"))


def orders_without_payment(spark: SparkSession, base: str) -> DataFrame:
    return backfill.orders_without_payment(Tables(spark, base))


def assign_line_discounts(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return backfill.assign_line_discounts(Tables(spark, base), seed)


def mismatched_payment_links(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return changes.mismatched_payment_links(db["shop_orders"], db["payment_details"])


def linked_payment_details(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return changes.linked_payment_details(db["payment_details"], db["shop_orders"])


def lookup_by_key(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return changes.lookup_by_key(db["shop_orders"], db["order_changes"], "order_id")


def update_where(spark: SparkSession, base: str, status_from: str = "INITIAL",
                 status_to: str = "BLOCKED") -> DataFrame:
    orders = Tables(spark, base)["shop_orders"]
    return changes.update_where(orders, F.col("status") == status_from,
                                {"status": F.lit(status_to)})


def insert_rows(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    db = Tables(spark, base)
    return changes.insert_new_discounts(db["discounts"], db["discount_changes"], as_of)


def assign_ids(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    return changes.assign_ids(Tables(spark, base)["order_changes"], start)


def conform_to_schema(spark: SparkSession, base: str, table: str = "products") -> DataFrame:
    return changes.conform_to_schema(Tables(spark, base)[table], table)


def validate_change_feeds(spark: SparkSession, base: str) -> DataFrame:
    return feeds.validate_change_feeds(Tables(spark, base))


def generate_payment_methods(spark: SparkSession, base: str, seed: int = 42,
                             as_of: str = AS_OF) -> DataFrame:
    return generate.generate_payment_methods(Tables(spark, base)["shop_users"], seed, as_of)


def generate_orders(spark: SparkSession, base: str, seed: int = 42, as_of: str = AS_OF,
                    per_user: int = 10) -> DataFrame:
    return generate.generate_orders(Tables(spark, base)["shop_users"], seed, as_of, per_user)


def generate_order_lines(spark: SparkSession, base: str, seed: int = 42, as_of: str = AS_OF,
                         per_order: int = 3, max_product_id: int = 99) -> DataFrame:
    return generate.generate_order_lines(
        Tables(spark, base)["shop_orders"], seed, as_of, per_order, max_product_id
    )
