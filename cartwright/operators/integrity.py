"""Integrity audits: the shop schema's constraints checked as data-quality jobs.

Parquet tables enforce no keys, links or NOT NULL, so a bulk load or backfill
can break any of them. Each check returns the violating rows grouped as
``table_name, constraint_name, row_key, n_rows`` where ``row_key`` is the
row's primary key as text (composite keys joined by ',', NULL when the key is
NULL) and ``n_rows`` counts stored rows sharing that key and violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.schema import (
    BYTE_LIMITS, CHAR_LIMITS, FOREIGN_KEYS, NOT_NULL, PRECISION_LIMITS, PRIMARY_KEYS,
    SHOP_TABLES, UNIQUE_LINKS,
)

DB = Mapping[str, DataFrame]
VIOLATION_COLUMNS = ("table_name", "constraint_name", "row_key", "n_rows")


def row_key(table: str) -> Column:
    """The table's primary key as text; NULL if any part is NULL."""
    parts = [F.col(c).cast("string") for c in PRIMARY_KEYS[table]]
    if len(parts) == 1:
        return parts[0]
    joined = parts[0]
    for part in parts[1:]:
        joined = F.concat(joined, F.lit(","), part)
    return joined


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _row_checks(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Violations of per-row checks, from one scan of the table: every row
    carries the names of the checks it fails, exploded and counted."""
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(row_key(table).alias("row_key"), failed.alias("_failed"))
        .where(F.size("_failed") > 0)
        .select("row_key", F.explode("_failed").alias("constraint_name"))
        .groupBy("constraint_name", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table_name"), "constraint_name", "row_key", "n_rows")
    )


def not_null_checks(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, ())]


def domain_checks(table: str) -> list[tuple[str, Column]]:
    checks = [
        (f"length:{c}", F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False)))
        for c, limit in CHAR_LIMITS.get(table, {}).items()
    ]
    checks += [
        (f"length:{c}", F.coalesce(F.octet_length(F.col(c)) > limit, F.lit(False)))
        for c, limit in BYTE_LIMITS.get(table, {}).items()
    ]
    checks += [
        (f"precision:{c}", F.coalesce(F.abs(F.col(c)) >= bound, F.lit(False)))
        for c, bound in PRECISION_LIMITS.get(table, {}).items()
    ]
    return checks


def check_not_null(db: DB) -> DataFrame:
    """NULLs in columns the schema declares mandatory."""
    return _union([_row_checks(db[t], t, not_null_checks(t)) for t in SHOP_TABLES])


def check_domains(db: DB) -> DataFrame:
    """Text longer than its declared limit and totals beyond their precision."""
    tables = [t for t in SHOP_TABLES if domain_checks(t)]
    return _union([_row_checks(db[t], t, domain_checks(t)) for t in tables])


def _primary_key(db: DB, table: str) -> DataFrame:
    keys = PRIMARY_KEYS[table]
    missing = F.greatest(*(F.col(c).isNull() for c in keys)) if len(keys) > 1 else F.col(keys[0]).isNull()
    # Keys are counted as they are stored; only the broken ones become text.
    broken = db[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(
        missing | (F.col("_rows") > 1))
    return (
        broken.groupBy(row_key(table).alias("row_key")).agg(F.sum("_rows").alias("n_rows"))
        .select(F.lit(table).alias("table_name"), F.lit("pk").alias("constraint_name"),
                "row_key", "n_rows")
    )


def check_primary_key(db: DB) -> DataFrame:
    """Key values that are NULL or held by more than one stored row."""
    return _union([_primary_key(db, table) for table in SHOP_TABLES])


def _unique(db: DB, table: str, column: str) -> DataFrame:
    counted = (
        db[table].where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    return counted.select(
        F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("constraint_name"),
        F.col(column).cast("string").alias("row_key"), "n_rows",
    )


def check_unique_links(db: DB) -> DataFrame:
    """Non-NULL values repeated on either side of the order-payment link."""
    return _union([_unique(db, table, column) for table, column in UNIQUE_LINKS])


def unmatched_values(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that match no parent ``key``."""
    values = child.where(F.col(column).isNotNull()).select(column).distinct()
    return values.join(parent.select(F.col(key).alias(column)), column, "left_anti")


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key``.

    The child's distinct values are folded map-side first and only they meet
    the parent keys, so a value shared by a third of the child rows costs one
    row in the anti join; the (usually few) orphan values then select their
    rows.
    """
    return child.join(unmatched_values(child, column, parent, key), column, "left_semi")


def _foreign_key(db: DB, child: str, column: str, parent: str, key: str) -> DataFrame:
    bad = orphans(db[child], column, db[parent], key)
    return (
        bad.select(row_key(child).alias("row_key"))
        .groupBy("row_key").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(child).alias("table_name"),
                F.lit(f"fk:{column}").alias("constraint_name"), "row_key", "n_rows")
    )


def check_foreign_keys(db: DB) -> DataFrame:
    """Child rows whose non-NULL link matches no parent row (exact match)."""
    return _union([_foreign_key(db, *link) for link in FOREIGN_KEYS])


def table_violations(db: DB, table: str) -> DataFrame:
    """Violations whose subject is a row of ``table``: its own columns, key,
    unique link and outgoing links. Used to audit one rebuilt table before it
    is written, without re-auditing the others."""
    frames = [
        _row_checks(db[table], table, not_null_checks(table) + domain_checks(table)),
        _primary_key(db, table),
    ]
    frames += [_unique(db, t, c) for t, c in UNIQUE_LINKS if t == table]
    frames += [_foreign_key(db, *link) for link in FOREIGN_KEYS if link[0] == table]
    return _union(frames)


def key_violations(db: DB, tables: Iterable[str]) -> DataFrame:
    """Broken keys, unique links and outgoing links of ``tables``."""
    frames = [_primary_key(db, t) for t in tables]
    frames += [_unique(db, t, c) for t, c in UNIQUE_LINKS if t in tables]
    frames += [_foreign_key(db, *link) for link in FOREIGN_KEYS if link[0] in tables]
    return _union(frames)


def _n_orphans(db: DB, child: str, column: str, parent: str, key: str) -> DataFrame:
    """Number of child rows per value that matches no parent row. Rows are counted
    before the values meet the parents, so the child table is not moved for them."""
    values = db[child].where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return values.join(db[parent].select(F.col(key).alias(column)), column, "left_anti").select(
        F.lit(child).alias("table_name"), F.lit(f"fk:{column}").alias("constraint_name"), "n_rows")


def _per_constraint(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name", "constraint_name").agg(
        F.sum("n_rows").alias("n_violations")
    )


def audit_constraints(db: DB) -> DataFrame:
    """One row per violated (table, constraint) with the number of violating
    stored rows; empty for clean data. Row checks of a table share one scan."""
    frames = [_row_checks(db[t], t, not_null_checks(t) + domain_checks(t)) for t in SHOP_TABLES]
    keys = _union([*frames, check_primary_key(db), check_unique_links(db)]).drop("row_key")
    return _per_constraint(_union([keys, *[_n_orphans(db, *link) for link in FOREIGN_KEYS]]))


def audit_table(db: DB, table: str) -> DataFrame:
    """As :func:`audit_constraints`, for what a new state of ``table`` can
    break: its own rows and the links of other tables to them."""
    links = [_foreign_key(db, *link) for link in FOREIGN_KEYS if link[2] == table != link[0]]
    return _per_constraint(_union([table_violations(db, table), *links]))
