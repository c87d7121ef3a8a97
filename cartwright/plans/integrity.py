"""Integrity audit jobs and the checked snapshot writer."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwright.operators import integrity, repair
from cartwright.plans import storage
from cartwright.schema import FOREIGN_KEYS, PRIMARY_KEYS, SHOP_TABLES
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("constraint_name", T.StringType()),
    T.StructField("n_violations", T.LongType()),
])


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_not_null(Tables(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_primary_key(Tables(spark, base))


def check_unique_links(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_unique_links(Tables(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_foreign_keys(Tables(spark, base))


def check_domains(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_domains(Tables(spark, base))


def audit_constraints(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_constraints(Tables(spark, base))


def write_checked(spark: SparkSession, db, out: str) -> DataFrame:
    """Write the nine shop tables of ``db`` to ``out`` only if the integrity
    audit finds nothing; return the audit rows either way.

    ``out`` must not exist. The tables are first written side by side into a
    staging folder next to ``out`` and moved into place only when all nine
    are written and read back with the same row counts, so a failure leaves
    no partial snapshot.
    """
    if storage.exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    # one row per violated constraint: a short list, safe to hold on the driver
    found = integrity.audit_constraints(db).collect()
    if found:
        return spark.createDataFrame(found, AUDIT_SCHEMA)
    staging = f"{out.rstrip('/')}.staging-{uuid.uuid4().hex}"
    try:
        for name in SHOP_TABLES:
            path = os.path.join(staging, name)
            expected = storage.written(db[name], path)
            written = spark.read.parquet(path).count()
            if written != expected:
                raise RuntimeError(f"{name}: wrote {written} rows, expected {expected}")
        storage.rename(spark, staging, out)
    finally:
        storage.remove_own(spark, staging)
    return spark.createDataFrame([], AUDIT_SCHEMA)


def write_checked_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Audit the shop tables under ``base`` and snapshot them into ``out`` (a
    fresh work folder by default) only when they are clean."""
    return write_checked(spark, Tables(spark, base), out or new_work_dir(spark, "snapshot"))


# Every table after the tables that its links name. The link from orders to
# payments is judged once the payments are repaired.
REPAIR_ORDER = (
    "shop_users", "products", "payment_methods", "discounts", "shop_orders", "payment_details",
    "order_lines", "line_discounts", "order_log",
)


def repair_tables(spark: SparkSession, db: Mapping[str, DataFrame], steps: str, quarantine: str
                  ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The repaired tables of ``db``, and one row per repaired key and action.

    Assessed rows are stored by their keys under ``steps``, which the repaired tables
    read from.
    Dropped rows and cleared values are kept under ``quarantine``.
    """
    def by_key(df: DataFrame, table: str, step: str) -> DataFrame:
        return storage.stored(df, os.path.join(steps, step), *PRIMARY_KEYS[table])

    assessed, fixed, reports = {}, {}, []
    for table in REPAIR_ORDER:
        unmatched = {
            column: storage.stored(
                integrity.unmatched_values(db[table], column, fixed[parent], key),
                os.path.join(steps, "unmatched", table, column))
            for child, column, parent, key in FOREIGN_KEYS if child == table and parent in fixed}
        rows = by_key(repair.assess(db[table], table, unmatched), table, table)
        if table == "payment_details":
            rows = by_key(repair.one_payment_per_order(rows), table, "first_payments")
            orders = repair.one_order_per_payment(
                assessed["shop_orders"], repair.repaired(rows, table))
            assessed["shop_orders"] = by_key(orders, "shop_orders", "linked_orders")
            fixed["shop_orders"] = repair.repaired(assessed["shop_orders"], "shop_orders")
        assessed[table], fixed[table] = rows, repair.repaired(rows, table)
    for table in REPAIR_ORDER:
        # Rows with a fault are few: the quarantine is made from them alone.
        faulty = storage.stored(
            repair.faulty_rows(assessed[table]), os.path.join(steps, "faulty", table))
        # Stored, so that Spark knows how few they are and leaves the table where it is.
        repeated = storage.stored(
            repair.repeated_keys(faulty, table), os.path.join(steps, "repeated", table))
        reports.append(repair.repair_report(
            table,
            storage.stored(repair.dropped_rows(db[table], faulty, repeated, table),
                           os.path.join(quarantine, "dropped", table)),
            storage.stored(repair.cleared_values(faulty, table),
                           os.path.join(quarantine, "cleared", table))))
    return fixed, reduce(DataFrame.unionByName, reports)


def repair_shop_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Repair the nine shop tables and write them to ``out/tables`` once the
    audit finds nothing in them.

    Dropped rows and cleared values are kept under ``out/quarantine``. Returns
    one row per repaired key and action; untouched rows are absent.
    """
    out, steps = out or new_work_dir(spark, "repair_shop_tables"), new_work_dir(spark, "assessed")
    try:
        fixed, report = repair_tables(
            spark, Tables(spark, base), steps, os.path.join(out, "quarantine"))
        found = write_checked(spark, fixed, os.path.join(out, "tables")).collect()
        if found:
            raise RuntimeError(f"repaired tables still break constraints: {found}")
    finally:
        storage.remove_own(spark, steps)
    return report
