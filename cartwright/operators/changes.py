"""Table changes without update-in-place: every operator returns a new
DataFrame that a job writes as the next snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.ids import consecutive_ids, numeric_bucket
from cartwright.operators.rules import DISCOUNT_COLUMNS
from cartwright.schema import PASSWD_WIDTH


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Coerce rows to the declared column rules: the empty string becomes
    NULL in every text column, and in ``shop_users`` a password shorter than
    the fixed width is blank-padded to it (longer ones are kept whole for the
    audit to report)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.nullif(c, F.lit(""))
            if table == "shop_users" and field.name == "passwd":
                c = F.when(F.char_length(c) < PASSWD_WIDTH, F.rpad(c, PASSWD_WIDTH, " ")
                           ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def insert_rows(target: DataFrame, rows: DataFrame,
                defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Append ``rows`` to ``target``: a column the rows omit takes its default
    (or NULL); a column they supply keeps its value, NULL included."""
    defaults = defaults or {}
    filled = rows.select(*[
        (F.col(f.name) if f.name in rows.columns
         else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in target.schema.fields
    ])
    return target.unionByName(filled)


def insert_new_discounts(discounts: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """The catalogue plus every distinct submitted row of an id the catalogue
    lacks, as plain inserts; ``created_at`` takes its default ``as_of``."""
    new = (
        changes.dropDuplicates(["seq"])
        .join(discounts.select("discount_id"), "discount_id", "left_anti")
        .select(*[c for c in DISCOUNT_COLUMNS if c != "created_at"])
    )
    return insert_rows(
        discounts.select(*DISCOUNT_COLUMNS), new,
        {"created_at": F.lit(as_of).cast("timestamp_ntz")},
    )


def assign_ids(changes: DataFrame, start: int = 1) -> DataFrame:
    """Consecutive ids from ``start`` in ``seq`` order for the distinct seqs."""
    distinct = changes.select("seq").distinct()
    return consecutive_ids(
        distinct, [F.col("seq")], numeric_bucket(F.col("seq")), "change_id", start
    )


def update_where(df: DataFrame, predicate: Column,
                 assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on matching rows; every new value is computed from the
    row as it was (a NULL predicate does not match)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({
        name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()
    })


def update_from(df: DataFrame, patch: DataFrame, key: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` from the ``patch`` row of the same key (at most one per
    key); a matched NULL overwrites, an unmatched row keeps its values."""
    key = list(key)
    renamed = patch.select(
        *key, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = df.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ])


def lookup_by_key(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Stored rows of ``df`` whose ``on`` value appears in ``keys``, each once."""
    return df.join(keys.select(on), on, "left_semi")


def linked_payment_details(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments that some order's link points back to."""
    return payments.join(
        orders.where(F.col("payment_det_id").isNotNull()).select("payment_det_id"),
        "payment_det_id", "left_semi",
    )


def mismatched_payment_links(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct (order, link) pairs whose linked payment does not name the
    order back, with the order the payment does name (NULL if the payment is
    missing)."""
    links = (
        orders.where(F.col("payment_det_id").isNotNull())
        .select("order_id", "payment_det_id").distinct()
    )
    agreeing = payments.select("order_id", "payment_det_id")
    broken = links.join(agreeing, ["order_id", "payment_det_id"], "left_anti")
    named = payments.groupBy("payment_det_id").agg(F.min("order_id").alias("payment_order_id"))
    return broken.join(named, "payment_det_id", "left").select(
        "order_id", "payment_det_id", "payment_order_id"
    )
