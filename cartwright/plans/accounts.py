"""Jobs on the worth, payment and history of orders and on the accounts behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import accounts
from cartwright.plans import rules
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables

LOG_COLUMNS = ("log_id", "order_id", "status", "msg", "reported")


def order_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Status history from the stored audit log and the messages that replaying
    the order feed adds to it."""
    stored = Tables(spark, base)["order_log"].select(*LOG_COLUMNS)
    added = rules.order_audit_log(spark, base).select(*LOG_COLUMNS)
    return accounts.order_status_history(stored.unionByName(added))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    return accounts.customer_retention(Tables(spark, base)["shop_orders"])


def net_order_totals(spark: SparkSession, base: str) -> DataFrame:
    return accounts.net_order_totals(Tables(spark, base))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return accounts.payment_reconciliation(Tables(spark, base))


def customer_segments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scored accounts. Their figures are written to ``out`` once (a fresh work
    folder by default), since each score reads them again."""
    out = out or new_work_dir(spark, "buying_accounts")
    accounts.buying_accounts(Tables(spark, base)).write.mode("errorifexists").parquet(out)
    return accounts.customer_segments(spark.read.parquet(out))


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    return accounts.linked_accounts(Tables(spark, base)["payment_methods"])
