"""The end-of-day job: from the day's changes to clean tables and fresh reports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import backfill, repair
from cartwright.plans import integrity, publish, rules, storage
from cartwright.schema import SCHEMAS, SHOP_TABLES
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables


def _apply_feeds(spark: SparkSession, db: Tables, start: DataFrame, steps: str, rejects: str
                 ) -> dict[str, DataFrame]:
    """The nine tables after the day's changes, which begin from the orders in ``start``.
    Changes that cannot be applied are kept under ``rejects``, with the reason."""
    discounts, cascade = os.path.join(steps, "discounts"), os.path.join(steps, "cascade")
    rules.apply_discount_changes(spark, db.base, discounts)
    changed = rules.cascade_tables(spark, db, cascade, start)
    unknown = db["payment_changes"].dropDuplicates(["seq"]).join(
        db["payment_details"], "payment_det_id", "left_anti")
    for name, rows in {
        "discount_changes": spark.read.parquet(os.path.join(discounts, "discount_change_rejects")),
        "order_changes": spark.read.parquet(os.path.join(cascade, "rejects")),
        "payment_changes": unknown.select(
            "seq", "payment_det_id", F.lit("unknown_payment").alias("reason")),
    }.items():
        rows.write.parquet(os.path.join(rejects, name))
    changed["discounts"] = spark.read.parquet(os.path.join(discounts, "discounts"))
    return {name: changed[name] if name in changed else db[name] for name in SHOP_TABLES}


def close_business_day(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply all change feeds, repair the tables, recompute the order totals and
    publish the sales reports from the result. Returns the final orders.

    ``out`` must not exist. It appears once everything is complete, with the
    folders ``tables`` (nine, free of violations), ``reports``, ``rejects``
    (changes that could not be applied) and ``quarantine`` (dropped rows and
    cleared values). If a step fails, nothing of it is left.
    """
    out = out or new_work_dir(spark, "business_day")
    if storage.exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    staging, steps = f"{out.rstrip('/')}.staging-{uuid.uuid4().hex}", new_work_dir(spark, "closing")
    tables, quarantine = os.path.join(staging, "tables"), os.path.join(staging, "quarantine")
    try:
        # The changes start from one row per order; its other rows end here.
        db = Tables(spark, base)
        first = storage.stored(repair.one_row_per_key(db["shop_orders"], "shop_orders"),
                               os.path.join(steps, "first_orders"), "order_id")
        kept = first.withColumn("_drop", F.lit(False))
        repeats = storage.stored(
            repair.repeated_keys(kept, "shop_orders"), os.path.join(steps, "repeated_orders"))
        repair.dropped_rows(db["shop_orders"], kept, repeats, "shop_orders").write.parquet(
            os.path.join(quarantine, "repeated_orders"))
        changed = _apply_feeds(
            spark, db, first.drop("_rows"), steps, os.path.join(staging, "rejects"))
        final, _ = integrity.repair_tables(
            spark, changed, os.path.join(steps, "assessed"), quarantine)
        final["shop_orders"] = storage.stored(
            backfill.with_fitting_totals(final), os.path.join(steps, "totals"), "order_id")
        found = integrity.write_checked(spark, final, tables).collect()
        if found:
            raise RuntimeError(f"the closed day still breaks constraints: {found}")
        # The rows just written, from where they are stored by key.
        publish.write_reports(spark, final, os.path.join(staging, "reports"))
        storage.rename(spark, staging, out)
    finally:
        storage.remove_own(spark, staging)
        storage.remove_own(spark, steps)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(os.path.join(out, "tables", "shop_orders"))
