"""Payment-type mix and discount usage on a small worked example.

Every row here is made up for the tests. It holds a repeated discount link, a
copied order line, a linked line of a NULL and one of an unknown product, a
link to a missing line, a link to a discount outside the catalogue, an unused
discount, and payments with a NULL and an unknown method.
"""

from __future__ import annotations

import pytest

from cartwright.operators import reports
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables
from tests.conftest import rows_of
from tests.fixtures import T0, write_tables


@pytest.fixture(scope="module")
def db(spark):
    def line(i, p, q):
        return dict(order_product_id=i, order_id=1, product_id=p, quantity=q)

    def discount(i):
        return dict(discount_id=i, discount_type="Temporary", status="ACTIVE",
                    percent_value=10, start_on=T0, ends_on=T0)

    def payment(i, method, amount):
        return dict(payment_det_id=i, status="PAID", amount=amount, order_id=i,
                    payment_id=method)

    rows = {
        "products": [dict(product_id=1, price=100, category="X"),
                     dict(product_id=2, price=50, category="X")],
        "order_lines": [line(10, 1, 2), line(10, 1, 2), line(11, 2, 3), line(12, None, 4),
                        line(13, 9, 1)],
        "discounts": [discount(1), discount(2), discount(3)],
        "line_discounts": [
            dict(orderproduct_id=10, discount_id=1), dict(orderproduct_id=10, discount_id=1),
            dict(orderproduct_id=11, discount_id=1), dict(orderproduct_id=12, discount_id=2),
            dict(orderproduct_id=13, discount_id=2), dict(orderproduct_id=99, discount_id=2),
            dict(orderproduct_id=11, discount_id=7),
        ],
        "payment_methods": [dict(payment_id=1, pay_type="PAYPAL"),
                            dict(payment_id=2, pay_type="CARD")],
        "payment_details": [payment(1, 1, 10), payment(2, 1, 20), payment(3, 2, 5),
                            payment(4, None, 7), payment(5, 9, 3)],
    }
    return Tables(spark, write_tables(spark, new_work_dir(spark, "usage"), rows))


def test_discount_usage(db):
    assert rows_of(reports.discount_usage(db)) == [
        (1, "Temporary", 2, 5, 350),
        (2, "Temporary", 2, 5, 0),
        (3, "Temporary", 0, 0, 0),
    ]


def test_payment_method_mix(db):
    assert rows_of(reports.payment_method_mix(db)) == [
        ("CARD", 1, 5), ("PAYPAL", 2, 30), (None, 2, 10),
    ]
