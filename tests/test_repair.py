"""Repaired and populated shops, products bought together, daily payments."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from cartwright.operators import repair, reports
from cartwright.operators.reference_sql import reference_sql
from cartwright.plans import integrity, populate
from cartwright.schema import SCHEMAS, SHOP_TABLES
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables
from cartwright.streaming import jobs
from tests.conftest import duck, norm, rows_of

DAY, LATER = datetime(2024, 1, 1), datetime(2024, 1, 2)
# Made-up rows, damaged on purpose.
DAMAGED = {
    "shop_users": [("ann", "x", DAY, DAY), ("b" * 21, "x", DAY, DAY)],
    "products": [(1, 5, "d" * 51, "toys", DAY, DAY), (2, 5, "pen", "c" * 16, DAY, DAY)],
    "shop_orders": [
        (1, "PAID", None, DAY, DAY, "ann", 10), (1, "OLD", None, DAY, None, "ann", 11),
        (2, "PAID", None, DAY, LATER, "b" * 21, 10), (3, "PAID", None, DAY, DAY, None, 99),
        (4, "PAID", None, DAY, DAY, None, 12), (5, "PAID", None, DAY, DAY, None, 12)],
    "order_lines": [(1, 1, DAY, DAY, 1, 1), (1, 1, DAY, DAY, 1, 1), (2, 1, DAY, DAY, 1, 2),
                    (3, 1, DAY, DAY, 77, 1)],
    "payment_methods": [(1, "CARD", None, None, None, None, DAY, DAY, "b" * 21)],
    "payment_details": [(10, "PAID", 5, DAY, DAY, 2, 1), (11, "PAID", 5, DAY, DAY, 2, 7),
                        (12, "PAID", 5, DAY, DAY, 3, 7), (13, "PAID", 5, DAY, DAY, 88, 1)],
    "discounts": [(1, "sale", "Basket", 5, None, "ON", DAY, LATER, DAY, DAY)],
    "line_discounts": [(1, 1), (1, 1), (3, 1), (1, 8)],
    "order_log": [(None, 1, "PAID", "no key", DAY), (1, 1, "PAID", "é" * 76, DAY),
                  (2, 1, "PAID", "kept", DAY)],
}
REPAIRS = [
    ("shop_users", "b" * 21, "dropped", 1),
    ("products", "1", "cleared:description", 1), ("products", "2", "dropped", 1),
    ("shop_orders", "1", "dropped", 1), ("shop_orders", "1", "cleared:payment_det_id", 1),
    ("shop_orders", "2", "cleared:user_id", 1), ("shop_orders", "3", "cleared:payment_det_id", 1),
    ("shop_orders", "5", "cleared:payment_det_id", 1),
    ("order_lines", "1", "dropped", 1), ("order_lines", "2", "cleared:product_id", 1),
    ("order_lines", "3", "dropped", 1),
    ("payment_methods", "1", "cleared:user_id", 1),
    ("payment_details", "11", "dropped", 1), ("payment_details", "12", "cleared:payment_id", 1),
    ("payment_details", "13", "dropped", 1),
    ("line_discounts", "1,1", "dropped", 1), ("line_discounts", "3,1", "dropped", 1),
    ("line_discounts", "1,8", "dropped", 1),
    ("order_log", None, "dropped", 1), ("order_log", "1", "dropped", 1),
]


def test_only_repeated_keys_are_looked_up_for_the_quarantine(spark):
    lines = spark.createDataFrame(DAMAGED["order_lines"], SCHEMAS["order_lines"])
    assessed = repair.assess(lines, "order_lines", {})
    repeated = repair.repeated_keys(assessed, "order_lines")
    assert [r["order_product_id"] for r in repeated.collect()] == [1]
    dropped = repair.dropped_rows(lines, assessed, repeated, "order_lines")
    assert rows_of(dropped.select("row_key", "n_rows")) == [("1", 1)]


def test_damaged_tables_are_repaired(spark, monkeypatch):
    base, out = new_work_dir(spark, "test-damaged"), new_work_dir(spark, "test-repaired")
    for name, rows in DAMAGED.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    searched, cleared_values = {}, repair.cleared_values

    def counted(rows, table):
        searched[table] = rows.count()
        return cleared_values(rows, table)

    monkeypatch.setattr(repair, "cleared_values", counted)
    assert norm(rows_of(integrity.repair_shop_tables(spark, base, out))) == norm(REPAIRS)
    # Rows without a fault are not searched for the quarantine.
    assert searched["discounts"] == 0 and searched["order_log"] == 1
    assert set(os.listdir(f"{out}/tables")) == set(SHOP_TABLES)
    links = spark.read.parquet(f"{out}/tables/shop_orders").select("order_id", "payment_det_id")
    assert norm(rows_of(links)) == norm([(1, None), (2, 10), (3, None), (4, 12), (5, None)])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repair_accounts_for_every_row(spark, request, folder):
    base, out = request.getfixturevalue(folder), new_work_dir(spark, "test-repaired")
    report = integrity.repair_shop_tables(spark, base, out)
    gone = dict(report.where("action = 'dropped'").groupBy("table_name").sum("n_rows").collect())
    db = Tables(spark, base)
    for name in SHOP_TABLES:
        kept = spark.read.parquet(f"{out}/tables/{name}").count()
        assert kept + gone.get(name, 0) == db[name].count(), name


def test_populated_shop_is_consistent_and_repeatable(spark, sf0001):
    out = new_work_dir(spark, "test-shop")
    rows = rows_of(populate.populate_shop(spark, sf0001, per_user=2, per_order=3, out=out))
    db = Tables(spark, sf0001)
    users, price = db["shop_users"].count(), dict(rows_of(db["products"].select("product_id", "price")))
    assert sorted(r[0] for r in rows) == list(range(1, 6 * users + 1))
    assert set(os.listdir(out)) == set(populate.GENERATED)
    totals = {}
    for r in rows:
        totals[r[1]] = totals.get(r[1], 0) + r[4] * price[r[3]]
    assert all(r[5] == r[7] == totals[r[1]] for r in rows)
    assert all(r[6] == 2 * users + 1 - r[1] and r[8] is not None for r in rows)
    assert {r[0] for r in rows if r[9] is not None} == set(range(1, 3 * users + 1))
    again = populate.populate_shop(spark, sf0001, per_user=2, per_order=3)
    assert norm(rows_of(again)) == norm(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_bought_together_equal_their_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {r[:3]: r[3] for r in duck(base).execute(
        reference_sql("products_bought_together")).fetchall()}
    for block in (reports.BASKET_BLOCK, 2):
        got = rows_of(reports.products_bought_together(Tables(spark, base), block))
        assert len(got) == len(want) and {r[:3]: r[3] for r in got} == pytest.approx(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_payments_equal_their_sql_also_when_restarted(spark, request, folder):
    base, out = request.getfixturevalue(folder), new_work_dir(spark, "test-daily")
    feed = new_work_dir(spark, "test-feed")
    changes = Tables(spark, base)["payment_changes"]
    want = duck(base).execute(reference_sql("daily_payments")).fetchall()
    for part in ("seq % 3 = 1", "seq % 3 <> 1", "seq % 5 = 0"):  # the last are copies
        changes.where(part).write.mode("append").parquet(feed)
        got = jobs.stream_daily_payments(spark, base, out, feed).select(
            "day", "status", "n_changes", "amount")
    assert want and norm(rows_of(got)) == norm(want)
    late = changes.where("received_at > changed_at + INTERVAL 2 DAYS").select("seq").distinct()
    assert spark.read.parquet(f"{out}/late").count() == late.count()
