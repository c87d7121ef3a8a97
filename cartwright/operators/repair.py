"""Rules that make damaged shop tables consistent again.

One row stays per primary key. A value that breaks its declared limits, or
names a row that does not exist, is cleared where its column is optional;
where it is mandatory, the row goes. An assessed table holds the rows that
stay per key, as stored, with three more columns: ``_rows``, how many stored rows
have the key, ``_drop`` and ``_cleared``, the names of the columns to clear.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.joins import left_join_nullable
from cartwright.operators.integrity import domain_checks, row_key
from cartwright.schema import NOT_NULL, PRIMARY_KEYS, SCHEMAS


def _needed(table: str) -> set[str]:
    """Columns without which a row cannot stay."""
    return set(NOT_NULL[table]) | set(PRIMARY_KEYS[table])


def one_row_per_key(df: DataFrame, table: str) -> DataFrame:
    """Per key the row with the greatest values in column order; of an order's
    rows, the latest one comes first. ``_rows`` counts the key's rows."""
    first, keys = ["modified_at"] if table == "shop_orders" else [], PRIMARY_KEYS[table]
    order = first + [c for c in df.columns if c not in (*first, *keys)]
    best = df.na.drop(subset=list(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(F.struct(*order)).alias("_best")] * bool(order))
    return best.select(
        *[c if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns], "_rows")


def assess(df: DataFrame, table: str, unmatched: Mapping[str, DataFrame]) -> DataFrame:
    """Assess ``table`` against its limits and, per linking column, the ``unmatched``
    values that name no repaired row. They are few, so stored ones are broadcast and
    the table is only moved once, by its key."""
    rows = one_row_per_key(df, table)
    faults = {c: [] for c in df.columns}
    for name, broken in domain_checks(table):
        faults[name.split(":")[1]].append(broken)
    for column, values in unmatched.items():
        lost = f"_lost_{column}"
        rows = left_join_nullable(rows, values.select(column, F.lit(True).alias(lost)), column)
        faults[column].append(F.col(lost).isNotNull())
    needed = _needed(table)
    drop = reduce(or_, [F.col(c).isNull() for c in needed] + [f for c in needed for f in faults[c]])
    cleared = [F.when(reduce(or_, found), F.lit(c)) for c, found in faults.items()
               if found and c not in needed]
    names = F.array_compact(F.array(*cleared)) if cleared else F.array().cast("array<string>")
    return rows.select(*df.columns, "_rows", drop.alias("_drop"), names.alias("_cleared"))


def one_payment_per_order(payments: DataFrame) -> DataFrame:
    """Assessed payments, of which only the smallest id of each order stays."""
    smallest = payments.where("NOT _drop").groupBy("order_id").agg(
        F.min("payment_det_id").alias("payment_det_id")).select(
        "payment_det_id", F.lit(True).alias("_first"))
    return payments.join(smallest, "payment_det_id", "left").select(
        *[c for c in payments.columns if c not in ("_drop", "_cleared")],
        F.col("_first").isNull().alias("_drop"), "_cleared")


def one_order_per_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Assessed orders, with links cleared that name no payment of the repaired
    ``payments`` or one that another order keeps: the order that the payment
    names, else the smallest order id."""
    named = payments.select("payment_det_id", F.col("order_id").alias("_named"))
    links = orders.where("NOT _drop AND payment_det_id IS NOT NULL").select(
        "order_id", "payment_det_id").join(named, "payment_det_id")
    keepers = links.groupBy("payment_det_id").agg(F.coalesce(
        F.max(F.when(F.col("order_id") == F.col("_named"), F.col("order_id"))),
        F.min("order_id")).alias("order_id")).select(
        "order_id", F.col("payment_det_id").alias("_kept"))
    lost = F.col("payment_det_id").isNotNull() & F.col("_kept").isNull()
    return orders.join(keepers, "order_id", "left").select(
        *[c for c in orders.columns if c != "_cleared"],
        F.when(lost, F.array_append("_cleared", F.lit("payment_det_id")))
        .otherwise(F.col("_cleared")).alias("_cleared"))


def repaired(assessed: DataFrame, table: str) -> DataFrame:
    """The rows that stay, with their faulty values cleared."""
    return assessed.where("NOT _drop").select(*[
        c if c in _needed(table) else F.when(~F.array_contains("_cleared", c), F.col(c)).alias(c)
        for c in SCHEMAS[table].fieldNames()])


def faulty_rows(assessed: DataFrame) -> DataFrame:
    """The assessed rows that differ from what is stored: all that :func:`repeated_keys`,
    :func:`dropped_rows` and :func:`cleared_values` need of an assessed table."""
    return assessed.where("_rows > 1 OR _drop OR size(_cleared) > 0")


def repeated_keys(assessed: DataFrame, table: str) -> DataFrame:
    """Keys of several stored rows, with the row that stays, if any, as ``_kept``."""
    row = F.struct(*SCHEMAS[table].fieldNames())
    return assessed.where("_rows > 1").select(
        *PRIMARY_KEYS[table], F.when(~F.col("_drop"), row).alias("_kept"))


def dropped_rows(df: DataFrame, assessed: DataFrame, repeated: DataFrame, table: str) -> DataFrame:
    """Stored rows that do not stay, each once, with ``row_key`` and ``n_rows``:
    how many copies of it go.

    A row that is alone with its key is taken from ``assessed``. The stored table is
    only searched for rows without a key and for :func:`repeated_keys`, which are few."""
    keys, columns = list(PRIMARY_KEYS[table]), SCHEMAS[table].fieldNames()
    alone = assessed.where("_drop AND _rows = 1").select(
        *columns, F.lit(1).cast("long").alias("n_rows"))
    no_key = df.where(reduce(or_, [F.col(c).isNull() for c in keys])).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("n_rows"))
    stays = F.col("_kept").isNotNull() & F.struct(*columns).eqNullSafe(F.col("_kept"))
    rest = df.join(repeated, keys).withColumn("_stays", stays.cast("long")).groupBy(*columns).agg(
        (F.count(F.lit(1)) - F.max("_stays")).alias("n_rows")).where("n_rows > 0")
    return alone.unionByName(no_key).unionByName(rest).withColumn("row_key", row_key(table))


def cleared_values(assessed: DataFrame, table: str) -> DataFrame:
    """``row_key, column, value`` of every cleared value of the rows that stay."""
    values = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
              for c in SCHEMAS[table].fieldNames()]
    return assessed.where("NOT _drop AND size(_cleared) > 0").select(
        row_key(table).alias("row_key"), "_cleared", F.inline(F.array(*values))).where(
        F.array_contains("_cleared", F.col("column"))).drop("_cleared")


def repair_report(table: str, dropped: DataFrame, cleared: DataFrame) -> DataFrame:
    """One row per key and action: ``table_name, row_key, action, n_rows``."""
    gone = dropped.groupBy("row_key").agg(F.sum("n_rows").alias("n_rows")).select(
        "row_key", F.lit("dropped").alias("action"), "n_rows")
    blank = cleared.select("row_key", F.concat(F.lit("cleared:"), "column").alias("action"),
                           F.lit(1).cast("long").alias("n_rows"))
    return gone.unionByName(blank).select(F.lit(table).alias("table_name"), "*")
