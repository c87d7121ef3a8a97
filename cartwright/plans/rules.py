"""Change-feed jobs: read the shop tables and feeds under a folder and apply
the discount, order-audit and payment-propagation rules.

Jobs whose purpose is a new table state (a snapshot, an appended log or a
quarantine) write it under a fresh folder of the shared work area and return
the written result read back, so what a caller sees is what was stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import reports, rules
from cartwright.plans import storage
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables

AS_OF = "2025-01-01 00:00:00"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def validate_discounts(spark: SparkSession, base: str) -> DataFrame:
    return rules.validate_discounts(Tables(spark, base)["discount_changes"])


def discount_change_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rules.discount_change_rejects(Tables(spark, base)["discount_changes"])


def validate_discount_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return rules.validate_discount_catalogue(Tables(spark, base)["discounts"])


def apply_discount_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the new discount catalogue and the quarantined rejects under
    ``out`` (a fresh work folder by default); return the catalogue."""
    db = Tables(spark, base)
    catalogue, rejects = rules.apply_discount_changes(db["discounts"], db["discount_changes"])
    out = out or new_work_dir(spark, "apply_discount_changes")
    _write(rejects, os.path.join(out, "discount_change_rejects"))
    _write(catalogue, os.path.join(out, "discounts"))
    return spark.read.parquet(os.path.join(out, "discounts"))


def upsert_discounts(spark: SparkSession, base: str, as_of: str = AS_OF,
                     out: str | None = None) -> DataFrame:
    """Write the merged catalogue as a new snapshot and return it."""
    db = Tables(spark, base)
    merged = rules.upsert_discounts(db["discounts"], db["discount_changes"], as_of)
    out = out or new_work_dir(spark, "upsert_discounts")
    _write(merged, os.path.join(out, "discounts"))
    return spark.read.parquet(os.path.join(out, "discounts"))


def _replay_outputs(spark: SparkSession, db: Tables, feed: DataFrame, out: str,
                    start: DataFrame | None = None) -> dict[str, DataFrame]:
    """Classify ``feed`` against the stored orders once, write it as
    ``classified_changes`` and derive from that one table the new log rows,
    the appended order log, the quarantined changes and the new order
    snapshot. Returns the new log rows, the log and the orders as written.

    The orders' starting rows are stored by their id, so that only the changes are
    moved to them. ``start`` gives them where a job has already stored them.
    """
    steps = new_work_dir(spark, "starting_orders")
    try:
        if start is None:
            start = storage.stored(rules.starting_orders(db["shop_orders"]), steps, "order_id")
        return _replay_from(spark, start, db["order_log"], feed, out)
    finally:
        storage.remove_own(spark, steps)


def _replay_from(spark: SparkSession, start: DataFrame, log: DataFrame, feed: DataFrame,
                 out: str) -> dict[str, DataFrame]:
    _write(rules.classify_order_changes(rules.starting_orders(start, feed), feed),
           os.path.join(out, "classified_changes"))
    tagged = spark.read.parquet(os.path.join(out, "classified_changes"))
    new_rows = rules.number_log_rows(rules.audit_rows(rules.replay_classified(tagged)), log)
    _write(new_rows, os.path.join(out, "new_log_rows"))
    written = spark.read.parquet(os.path.join(out, "new_log_rows"))
    _write(rules.rejected_changes(tagged), os.path.join(out, "rejects"))
    return {
        "new_log_rows": written,
        "order_log": storage.stored(
            log.unionByName(written.drop("seq")), os.path.join(out, "order_log")),
        "shop_orders": storage.stored(
            rules.snapshot_after(start, tagged), os.path.join(out, "shop_orders"), "order_id"),
    }


def order_audit_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay the order feed: write the classified changes, the appended
    order log, the quarantined changes (``rejects``) and the new order
    snapshot under ``out``; return the new log rows."""
    db = Tables(spark, base)
    out = out or new_work_dir(spark, "order_audit_log")
    return _replay_outputs(spark, db, db["order_changes"], out)["new_log_rows"]


def apply_order_changes(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return rules.apply_order_changes(db["shop_orders"], db["order_changes"])


def order_change_rejects(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return rules.order_change_rejects(db["shop_orders"], db["order_changes"])


def propagate_payment_status(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return rules.propagate_payment_status(
        db["payment_details"], db["payment_changes"], db["shop_orders"]
    )


def payment_details_after_changes(spark: SparkSession, base: str) -> DataFrame:
    db = Tables(spark, base)
    return rules.payment_details_after_changes(db["payment_details"], db["payment_changes"])


def merged_order_feed(spark: SparkSession, db: Tables, out: str | None = None) -> DataFrame:
    """Write the merged feed of direct and payment-caused order updates to
    ``out/order_feed`` (a fresh work folder by default) and read it back.

    Written once because every later step reads it several times, and its
    measured size lets the optimizer narrow the order table to the orders it
    names before aggregating.
    """
    out = out or new_work_dir(spark, "order_feed")
    path = os.path.join(out, "order_feed")
    _write(rules.cascade_feed(db["payment_details"], db["payment_changes"],
                              db["shop_orders"], db["order_changes"]), path)
    return spark.read.parquet(path)


def payment_cascade(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the payment -> order -> audit chain. Writes under ``out`` the new
    payment snapshot, the merged feed of direct and payment-caused order
    updates (``order_feed``) and, as :func:`order_audit_log` does, the
    classified changes, the appended log, the quarantined changes and the new
    order snapshot; returns the new log rows."""
    out = out or new_work_dir(spark, "payment_cascade")
    return cascade_tables(spark, Tables(spark, base), out)["new_log_rows"]


def cascade_tables(spark: SparkSession, db: Tables, out: str,
                   start: DataFrame | None = None) -> dict[str, DataFrame]:
    """As :func:`payment_cascade`; returns the new log rows and the new state of
    payments, orders and log. ``start`` may give the orders' starting rows, stored by id."""
    payments = storage.stored(
        rules.payment_details_after_changes(db["payment_details"], db["payment_changes"]),
        os.path.join(out, "payment_details"), "payment_det_id")
    feed = merged_order_feed(spark, db, out)
    return {"payment_details": payments, **_replay_outputs(spark, db, feed, out, start)}


def payment_cascade_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order snapshot after the full payment-to-order cascade; the merged
    feed is written once to a fresh work folder."""
    db = Tables(spark, base)
    return rules.orders_after(db["shop_orders"], merged_order_feed(spark, db))


def category_revenue_after_cascade(spark: SparkSession, base: str,
                                   status: str = "PAID") -> DataFrame:
    """Revenue per category on the order snapshot after the cascade."""
    db = Tables(spark, base)
    orders = rules.orders_after(db["shop_orders"], merged_order_feed(spark, db))
    return reports._category_revenue(orders, db, status)
