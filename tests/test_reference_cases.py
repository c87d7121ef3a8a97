"""The shop's manual trigger checks, as assertions on the batch rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwright.operators import rules
from cartwright.schema import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
LATER = T0 + dt.timedelta(days=5)


def discount_change(spark, seq, **values):
    base = dict(seq=seq, changed_at=T0 + dt.timedelta(minutes=seq), received_at=T0,
                discount_id=123, description="SOME DESCRIPTION", discount_type="OTHER",
                percent_value=0, amount=123, status="ACTIVE", start_on=T0, ends_on=LATER,
                modified_at=None)
    base.update(values)
    return tuple(base[f.name] for f in SCHEMAS["discount_changes"].fields)


@pytest.mark.parametrize("values, code", [
    (dict(percent_value=0, amount=-123), -20002),
    (dict(percent_value=-12, amount=0), -20002),
    (dict(percent_value=None, amount=None), -20002),
    (dict(percent_value=0, amount=0), -20002),
    (dict(percent_value=0, amount=123, start_on=LATER, ends_on=T0, status="INACTIVE"), -20004),
    (dict(percent_value=100, amount=None), None),
    (dict(percent_value=5, amount=-1), None),
    (dict(description=None), None),
    (dict(description=""), None),
    (dict(description="XX"), -20003),
    (dict(percent_value=123), -20001),
    (dict(start_on=T0, ends_on=T0 + dt.timedelta(hours=1)), None),
    (dict(start_on=T0, ends_on=T0), -20004),
])
def test_discount_rules(spark, values, code):
    rows = spark.createDataFrame([discount_change(spark, 1, **values)], SCHEMAS["discount_changes"])
    got = rules.validate_discounts(rows).select("error_code", "error_msg").first()
    assert got.error_code == code
    assert got.error_msg == rules.DISCOUNT_ERRORS.get(code)


def test_discount_updates_refresh_time_or_are_refused(spark):
    stored = spark.createDataFrame([(
        1, "New Year Discount", "Temporary", None, 250, "ACTIVE", T0, LATER, T0, T0,
    )], SCHEMAS["discounts"])
    changes = spark.createDataFrame([
        discount_change(spark, 1, discount_id=1, description="New Year Discount",
                        percent_value=None, amount=250),
        discount_change(spark, 2, discount_id=1, description="XX", percent_value=None,
                        amount=250),
        discount_change(spark, 3, discount_id=1, description="New Year Discount",
                        percent_value=123, amount=250),
    ], SCHEMAS["discount_changes"])
    catalogue, rejects = rules.apply_discount_changes(stored, changes)
    row = catalogue.first()
    assert row.discount_type == "OTHER"
    assert row.modified_at == T0 + dt.timedelta(minutes=1)
    assert row.created_at == T0
    assert sorted((r.seq, r.error_code) for r in rejects.collect()) == [(2, -20003), (3, -20001)]


def _order(spark, order_id, status, total, link=None):
    return spark.createDataFrame(
        [(order_id, status, Decimal(total), T0, T0, "U1", link)], SCHEMAS["shop_orders"]
    )


def _order_change(seq, order_id, status=None, total=None, sets_status=False, sets_total=False):
    return (seq, T0 + dt.timedelta(minutes=seq), T0, order_id, sets_status, status,
            sets_total, total)


def test_order_updates_are_logged(spark):
    orders = _order(spark, 1, "IN_PROCESS", 19020)
    changes = spark.createDataFrame([
        _order_change(1, 1, status="DISPATCHED", sets_status=True),
        _order_change(2, 1, total=Decimal(3000), sets_total=True),
        _order_change(3, 1, status="DISPATCHED", sets_status=True),
        _order_change(4, 1, total=Decimal("12.50"), sets_total=True),
        _order_change(5, 1, status="PAID", total=Decimal("0.50"), sets_status=True,
                      sets_total=True),
    ], SCHEMAS["order_changes"])
    log = spark.createDataFrame([(7, 9, "PAID", "m", T0)], SCHEMAS["order_log"])
    got = [(r.log_id, r.msg, r.status) for r in
           rules.order_audit_log(orders, changes, log).orderBy("seq").collect()]
    assert got == [
        (8, "Order: 1 changed status to: DISPATCHED", "DISPATCHED"),
        (9, "Order: 1 changed total amount to: 3000", "DISPATCHED"),
        (10, "Order: 1 was updated without a change", "DISPATCHED"),
        (11, "Order: 1 changed total amount to: 12.5", "DISPATCHED"),
        (12, "Order: 1 changed status to: PAID", "PAID"),
    ]


def test_null_status_and_unknown_orders_are_quarantined(spark):
    orders = _order(spark, 1, None, 10)
    changes = spark.createDataFrame([
        _order_change(1, 1, total=Decimal(5), sets_total=True),
        _order_change(2, 1, status="PAID", sets_status=True),
        _order_change(3, 1, status=None, sets_status=True),
        _order_change(4, 99, status="PAID", sets_status=True),
        _order_change(5, 1),
        _order_change(6, 1, total=None, sets_total=True),
    ], SCHEMAS["order_changes"])
    rejects = sorted((r.seq, r.reason) for r in rules.order_change_rejects(orders, changes).collect())
    assert rejects == [(1, "null_status"), (3, "null_status"), (4, "unknown_order")]
    snap = rules.apply_order_changes(orders, changes).first()
    # the total assigned NULL by seq 6 is applied; seq 1's total never was
    assert (snap.status, snap.total_amount) == ("PAID", None)
    log = rules.order_audit_log(orders, changes, orders.limit(0).selectExpr(
        "order_id as log_id", "order_id", "status", "status as msg", "created_at as reported"))
    assert [r.msg for r in log.orderBy("seq").collect()] == [
        "Order: 1 was updated without a change", "Order: 1 was updated without a change"]


def _cascade_status(spark, payment_statuses):
    orders = _order(spark, 5, "BLOCKED", 100, link=246)
    payments = spark.createDataFrame(
        [(246, "UNKNOWN", 100, T0, T0, 5, None)], SCHEMAS["payment_details"])
    changes = spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(minutes=i), T0, 246, s)
         for i, s in enumerate(payment_statuses)], SCHEMAS["payment_changes"])
    no_order_changes = spark.createDataFrame([], SCHEMAS["order_changes"])
    return rules.payment_cascade_orders(payments, changes, orders, no_order_changes).first().status


def test_payment_status_sets_order_status(spark):
    assert _cascade_status(spark, ["UNPAID"]) == "AWAIT_PAYMENT"
    assert _cascade_status(spark, ["UNPAID", "UNKNOWN"]) == "BLOCKED"
    assert _cascade_status(spark, ["IN_PROGRESS"]) == "IN_PROCESS"
    assert _cascade_status(spark, ["REFUNDED"]) == "BLOCKED"


def test_update_right_after_paid_does_not_propagate(spark):
    assert _cascade_status(spark, ["PAID"]) == "IN_PREPARATION"
    assert _cascade_status(spark, ["PAID", "UNKNOWN"]) == "IN_PREPARATION"
    # PAID is not final: the update after the skipped one propagates again
    assert _cascade_status(spark, ["PAID", "UNKNOWN", "UNPAID"]) == "AWAIT_PAYMENT"
