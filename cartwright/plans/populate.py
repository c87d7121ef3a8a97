"""A complete, consistent shop generated from accounts, catalogue and discounts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.ids import consecutive_ids, numeric_bucket
from cartwright.operators import backfill, generate, integrity
from cartwright.operators.changes import update_from
from cartwright.plans import storage
from cartwright.plans.backfill import AS_OF, AuditFailed
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables

GENERATED = ("payment_methods", "shop_orders", "order_lines", "payment_details", "line_discounts")


def populate_shop(spark: SparkSession, base: str, seed: int = 42, as_of: str = AS_OF,
                  per_user: int = 10, per_order: int = 3, out: str | None = None) -> DataFrame:
    """Give every account a means of payment, ``per_user`` orders of
    ``per_order`` lines and a payment for each order; link the lower half of
    the lines to one discount.

    The five tables are written side by side, their keys and links are checked,
    and only then do they appear in ``out``, which must be new. Returns one row
    per line with its order, payment and discount.
    """
    out = out or new_work_dir(spark, "shop")
    if storage.exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    given = Tables(spark, base)
    staging, drafts = f"{out.rstrip('/')}.staging-{uuid.uuid4().hex}", new_work_dir(spark, "drafts")

    def stored(df: DataFrame, name: str, folder: str = staging) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    db = {name: given[name] for name in ("shop_users", "products", "discounts")}
    try:
        methods = db["payment_methods"] = stored(
            generate.generate_payment_methods(db["shop_users"], seed, as_of), "payment_methods")
        db["shop_orders"] = stored(
            generate.generate_orders(db["shop_users"], seed, as_of, per_user), "orders", drafts)
        db["order_lines"] = stored(
            _lines_of_any_product(db, seed, as_of, per_order), "order_lines")
        orders = db["shop_orders"] = stored(
            backfill.recompute_order_totals(db), "priced_orders", drafts)
        payments, _ = backfill.derive_payment_details(
            db, seed, as_of, methods.select("user_id", "payment_id"))
        payments = db["payment_details"] = stored(payments, "payment_details")
        db["shop_orders"] = stored(
            update_from(orders, payments, ["order_id"], ["payment_det_id"]), "shop_orders")
        db["line_discounts"] = stored(backfill.assign_line_discounts(db, seed), "line_discounts")
        problems = integrity.key_violations(db, GENERATED).limit(20).collect()
        if problems:
            raise AuditFailed(f"generated tables break keys or links: {problems}")
        storage.rename(spark, staging, out)
    finally:
        storage.remove_own(spark, staging)
        storage.remove_own(spark, drafts)
    return shop_lines({name: spark.read.parquet(os.path.join(out, name)) for name in GENERATED})


def _lines_of_any_product(db, seed: int, as_of: str, per_order: int) -> DataFrame:
    """Order lines whose products are drawn evenly from the whole catalogue:
    a line draws a place in the catalogue, which is then looked up."""
    places = consecutive_ids(db["products"].select("product_id"), [F.col("product_id")],
                             numeric_bucket(F.col("product_id")), "_place")
    lines = generate.generate_order_lines(
        db["shop_orders"], seed, as_of, per_order, max(db["products"].count(), 1))
    return (lines.withColumnRenamed("product_id", "_place").join(places, "_place", "left")
            .select(*lines.columns))


def shop_lines(db) -> DataFrame:
    """Each order line with its order's account, total and payment and its discount."""
    orders = db["shop_orders"].select("order_id", "user_id", "total_amount", "payment_det_id")
    payments = db["payment_details"].select("payment_det_id", "amount", "payment_id")
    discounts = db["line_discounts"].withColumnRenamed("orderproduct_id", "order_product_id")
    return (
        db["order_lines"].join(orders.join(payments, "payment_det_id", "left"), "order_id")
        .join(discounts, "order_product_id", "left")
        .select("order_product_id", "order_id", "user_id", "product_id", "quantity",
                "total_amount", "payment_det_id", "amount", "payment_id", "discount_id")
    )
