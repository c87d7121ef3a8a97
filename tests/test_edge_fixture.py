"""The reports and the total backfill on a small worked example."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartwright.operators import backfill, reports
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables
from tests.conftest import norm, rows_of
from tests.fixtures import edge_tables, write_tables

D = Decimal


@pytest.fixture(scope="module")
def db(spark):
    folder = write_tables(spark, new_work_dir(spark, "edge"), edge_tables())
    return Tables(spark, folder)


def test_user_order_summary(db):
    assert rows_of(reports.user_order_summary(db)) == [("A", 2, 5200)]


def test_category_price_volume(db):
    assert norm(rows_of(reports.category_price_volume(db))) == [
        ("X", D("233.33"), 14), ("Y", D("500.00"), 9)]


def test_product_sales_in_order(db):
    assert rows_of(reports.product_sales(db)) == [(1, "P1", 13, 1300), (None, None, 12, None)]


def test_order_max_price_in_order(db):
    assert rows_of(reports.order_max_price(db)) == [(1, "A", 500), (2, "A", 500), (5, "B", 50)]


def test_order_max_price_all(db):
    assert norm(rows_of(reports.order_max_price_all(db))) == norm(
        [(1, "A", 500), (2, "A", 500), (3, "B", None), (4, None, 100), (5, "B", 50)])


def test_top_price_buyers_repeat_per_product(db):
    assert norm(rows_of(reports.top_price_buyers(db))) == [("A", 1), ("A", 1), ("A", 2)]


def test_users_above_avg_order(db):
    assert rows_of(reports.users_above_avg_order(db)) == [("A",)]


def test_discounted_products_keep_duplicates(db):
    assert rows_of(reports.discounted_products(db)) == [
        (3, 500, "P3", "Y", 40), (3, 500, "P3", "Y", 40)]


def test_avg_paid_price(db):
    assert norm(rows_of(reports.avg_paid_price(db))) == norm([
        (1, D("600.00")), (2, D("2200.00")), (3, D("616.67")), (4, None), (None, D("91.67"))])


def test_high_value_users_include_null_owner(db):
    assert norm(rows_of(reports.high_value_users(db))) == norm([("A",), (None,)])


def test_line_order_spend(db):
    assert norm(rows_of(reports.line_order_spend(db))) == norm([
        ("P1", D("2200.00"), 2200), ("P2", D("2200.00"), 2200), ("P3", D("2200.00"), 2200),
        ("P3", D("3000.00"), 3000), ("P1", D("1100.00"), 1100), (None, D("1100.00"), 1100),
        ("P4", D("250.00"), None)])


def test_top_products_in_order(db):
    assert rows_of(reports.top_products(db)) == [
        (1, "P1", 13), (3, "P3", 9), (4, "P4", 5), (2, "P2", 1)]


def test_category_revenue_in_order(db):
    assert rows_of(reports.category_revenue(db)) == [("X", 1800), ("Y", 1500), ("Z", 0)]


def test_recompute_order_totals(db):
    got = rows_of(backfill.recompute_order_totals(db).select("order_id", "total_amount"))
    assert norm(got) == norm([(1, D("2200.00")), (2, D("3000.00")), (3, None),
                              (4, D("1100.00")), (5, D("250.00"))])
