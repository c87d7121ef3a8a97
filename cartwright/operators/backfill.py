"""Derivations and backfills that fill or repair one table from the others.

Each is a single set-based job (joins and aggregates), not a loop over rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.draws import choice, uniform_int
from cartwright.functions.ids import consecutive_ids, numeric_bucket
from cartwright.functions.joins import left_join_nullable
from cartwright.operators.changes import update_from
from cartwright.operators.rules import ORDER_COLUMNS, starting_orders

DB = Mapping[str, DataFrame]

# Statuses a derived payment is created with, equally likely.
DERIVED_PAYMENT_STATUSES = ["PAID", "UNPAID", "IN_PROGRESS"]
PAYMENT_COLUMNS = (
    "payment_det_id", "status", "amount", "created_at", "modified_at", "order_id",
    "payment_id",
)


def days_back(as_of: str, days) -> F.Column:
    """``as_of`` minus a whole number of days, time of day kept."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(days=days.cast("int"))


def order_totals(db: DB) -> DataFrame:
    """Per order id: sum of quantity x current price over lines of known
    products (each stored line row counts)."""
    lines = db["order_lines"].where(F.col("product_id").isNotNull())
    return (
        lines.select("order_id", "product_id", "quantity")
        .join(db["products"].select("product_id", "price"), "product_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("price")).alias("_total"))
    )


def recompute_order_totals(db: DB) -> DataFrame:
    """Every stored order row with ``total_amount`` recomputed from its lines;
    NULL (not 0, not the old value) when no line has a known product."""
    return db["shop_orders"].join(order_totals(db), "order_id", "left").select(
        "order_id", "status",
        F.col("_total").cast("decimal(10,2)").alias("total_amount"),
        *ORDER_COLUMNS[3:],
    )


def with_fitting_totals(db: DB) -> DataFrame:
    """As :func:`recompute_order_totals`, but a total too large for its column is
    NULL instead of an error."""
    value = F.col("quantity").cast("decimal(19,0)") * F.col("price").cast("decimal(19,0)")
    totals = (
        db["order_lines"].where(F.col("product_id").isNotNull())
        .join(db["products"].select("product_id", "price"), "product_id")
        .groupBy("order_id").agg(F.try_sum(value).try_cast("decimal(10,2)").alias("_total"))
    )
    return db["shop_orders"].join(totals, "order_id", "left").select(
        "order_id", "status", F.col("_total").alias("total_amount"), *ORDER_COLUMNS[3:])


def first_payment_method(db: DB) -> DataFrame:
    """Per non-NULL user id of the stored methods: the lowest payment id."""
    return (
        db["payment_methods"].where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.min("payment_id").alias("payment_id"))
    )


def derive_payment_details(db: DB, seed: int = 42, as_of: str = "2025-01-01 00:00:00",
                           methods: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One payment per order for its total rounded to whole units, paid with
    the owner's first stored method. Ids run 1, 2, ... in descending order id;
    status and creation day are seeded draws per order.

    Returns (payment_details, rejects); an order without a total or without an
    owner's method is a reject with ``reason`` 'no_total' or
    'no_payment_method'. ``methods`` may give the result of
    :func:`first_payment_method` as a stored table: Spark then splits the orders
    of a very busy account over several tasks.
    """
    methods = first_payment_method(db) if methods is None else methods
    latest = starting_orders(db["shop_orders"]).select("order_id", "user_id", "total_amount")
    candidates = left_join_nullable(latest, methods, "user_id")
    reason = (
        F.when(F.col("total_amount").isNull(), F.lit("no_total"))
        .when(F.col("payment_id").isNull(), F.lit("no_payment_method"))
    )
    tagged = candidates.withColumn("_reason", reason)
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "order_id", "user_id", F.col("_reason").alias("reason")
    )
    accepted = tagged.where(F.col("_reason").isNull())
    numbered = consecutive_ids(
        accepted, [F.col("order_id").desc()],
        numeric_bucket(F.col("order_id"), descending=True), "payment_det_id",
    )
    key = F.col("order_id")
    payments = numbered.select(
        "payment_det_id",
        choice(seed, key, "status", DERIVED_PAYMENT_STATUSES).alias("status"),
        F.round(F.col("total_amount"), 0).cast("long").alias("amount"),
        days_back(as_of, uniform_int(seed, key, "created_at", 1, 364)).alias("created_at"),
        F.lit(as_of).cast("timestamp_ntz").alias("modified_at"),
        "order_id", "payment_id",
    )
    return payments, rejects


def link_order_payments(db: DB) -> tuple[DataFrame, DataFrame]:
    """Copy onto every stored order row the id of the payment that names the
    order (the smallest if several); keep the stored link otherwise.
    Returns (orders, rejects) where rejects are the orders no payment names."""
    paying = db["payment_details"].groupBy("order_id").agg(
        F.min("payment_det_id").alias("payment_det_id")
    )
    orders = update_from(db["shop_orders"], paying, ["order_id"], ["payment_det_id"])
    return orders, orders_without_payment(db)


def orders_without_payment(db: DB) -> DataFrame:
    """Distinct orders no payment row names, with their stored link (the
    largest non-NULL value if the stored rows disagree)."""
    return (
        db["shop_orders"].groupBy("order_id").agg(F.max("payment_det_id").alias("payment_det_id"))
        .join(db["payment_details"].select("order_id"), "order_id", "left_anti")
    )


def assign_line_discounts(db: DB, seed: int = 42) -> DataFrame:
    """Link the floor(n/2) smallest distinct line ids (n = stored line rows)
    to one discount drawn once from ``seed``."""
    lines = db["order_lines"]
    half = lines.agg(F.floor(F.count(F.lit(1)) / 2)).scalar()
    chosen = db["discounts"].agg(
        F.min_by("discount_id", F.xxhash64(F.lit(seed), F.col("discount_id")))
    ).scalar()
    ids = lines.select("order_product_id").distinct()
    ranked = consecutive_ids(
        ids, [F.col("order_product_id")], numeric_bucket(F.col("order_product_id")), "_rank"
    )
    return ranked.where(F.col("_rank") <= half).select(
        F.col("order_product_id").alias("orderproduct_id"),
        chosen.cast("long").alias("discount_id"),
    )
