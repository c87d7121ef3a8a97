"""Seeded generation, derived payments and gap-free ids: properties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cartwright.functions.ids import consecutive_ids, numeric_bucket, text_bucket
from cartwright.operators import backfill
from cartwright.sources.bundle import Tables
from tests.conftest import rows_of

AS_OF = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("width", [1, 7, 1 << 16])
def test_consecutive_ids_match_row_number(spark, width):
    rng = random.Random(3)
    keys = rng.sample(range(-10_000, 10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = rows_of(consecutive_ids(df, [F.col("k")], numeric_bucket(F.col("k"), width), "id", 10)
                  .orderBy("k"))
    assert [r[1] for r in got] == list(range(10, 510))
    assert [r[0] for r in got] == sorted(keys)


def test_text_ids_descending(spark):
    words = ["b", "ba", "a", "abc", "ab", "Z", "zz", "é", "b0", "\U0001F600", "\uffee"]
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(3)
    got = rows_of(consecutive_ids(
        df, [F.col("w").desc()], text_bucket(df, "w", 4, descending=True), "id"
    ).orderBy("id"))
    assert [r[0] for r in got] == sorted(words, reverse=True)


def test_derived_payments(spark, sf001):
    db = Tables(spark, sf001)
    payments, rejects = backfill.derive_payment_details(db, seed=11)
    rows = payments.collect()
    assert sorted(r.payment_det_id for r in rows) == list(range(1, len(rows) + 1))
    by_id = sorted(rows, key=lambda r: r.payment_det_id)
    assert [r.order_id for r in by_id] == sorted((r.order_id for r in rows), reverse=True)
    assert {r.status for r in rows} <= {"PAID", "UNPAID", "IN_PROGRESS"}
    assert {r.reason for r in rejects.collect()} <= {"no_total", "no_payment_method"}
    orders = db["shop_orders"].select("order_id").distinct().count()
    assert len(rows) + rejects.count() == orders


def test_line_discounts_take_lower_half(spark, sf0001):
    db = Tables(spark, sf0001)
    got = backfill.assign_line_discounts(db, seed=2).collect()
    n = db["order_lines"].count()
    ids = sorted(r.order_product_id for r in db["order_lines"].select("order_product_id")
                 .distinct().collect())
    assert sorted(r.orderproduct_id for r in got) == ids[: n // 2]
    assert len({r.discount_id for r in got}) == 1
    again = backfill.assign_line_discounts(db, seed=2).first().discount_id
    assert again == got[0].discount_id
