"""Reports against their reference SQL, on the regular and the odd-rows tables."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest

from cartwright.operators import reports
from cartwright.operators.reference_sql import reference_sql
from cartwright.plans import reports as jobs
from tests.conftest import duck, norm, rows_of

COMPARED = [
    "user_order_summary", "category_price_volume", "product_sales", "order_max_price",
    "order_max_price_all", "top_price_buyers", "users_above_avg_order",
    "discounted_products", "high_value_users", "line_order_spend", "top_products",
    "category_revenue", "payment_method_mix", "discount_usage", "sales_cube",
]
# Sort key of each ordered report, as a function of one output row.
ORDERED = {
    "product_sales": lambda r: (r[0] is None, r[0] or 0),
    "order_max_price": lambda r: r[0],
    "top_products": lambda r: (-r[2], r[0]),
    "category_revenue": lambda r: r[0],
    "payment_method_mix": lambda r: (r[0] is None, r[0] or ""),
    "discount_usage": lambda r: r[0],
}


@pytest.mark.parametrize("name", COMPARED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, base))
    want = duck(base).execute(reference_sql(name)).fetchall()
    assert norm(got) == norm(want)
    if name in ORDERED:
        keys = [ORDERED[name](r) for r in got]
        assert keys == sorted(keys)


def _round_half_away(value: Fraction) -> Decimal:
    scaled = abs(value) * 100
    cents = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Decimal(-cents if value < 0 else cents).scaleb(-2)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_avg_paid_price_exact(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    pairs = con.execute(
        """SELECT p.product_id, pd.amount, l.quantity
           FROM order_lines l
           LEFT JOIN products p ON l.product_id = p.product_id
           LEFT JOIN payment_details pd ON l.order_id = pd.order_id"""
    ).fetchall()
    sums: dict = {}
    for pid, amount, quantity in pairs:
        total, count = sums.get(pid, (Fraction(0), 0))
        if amount is not None:
            total += Fraction(amount, quantity)
            count += 1
        sums[pid] = (total, count)
    want = {pid: (_round_half_away(t / c) if c else None) for pid, (t, c) in sums.items()}
    got = {r[0]: r[1] for r in jobs.avg_paid_price(spark, base).collect()}
    assert got == want


def test_approx_top_products_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        """SELECT p.product_id, SUM(l.quantity) FROM order_lines l
           JOIN products p ON l.product_id = p.product_id GROUP BY 1"""
    ).fetchall())
    n = sum(exact.values())
    got = rows_of(jobs.approx_top_products(spark, sf001, k=10))
    assert len(got) <= 10
    for pid, est in got:
        assert exact[pid] <= est <= exact[pid] + 0.001 * n
    kth = sorted(exact.values(), reverse=True)[9]
    chosen = {pid for pid, _ in got}
    for pid, q in exact.items():
        if q > kth + 0.001 * n:
            assert pid in chosen
    assert got == sorted(got, key=lambda r: (-r[1], r[0]))


def test_approx_user_order_summary_close(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in jobs.user_order_summary(spark, sf001).collect()}
    approx = {r[0]: (r[1], r[2]) for r in jobs.approx_user_order_summary(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for user, (n, total) in exact.items():
        assert abs(approx[user][0] - n) <= 0.1 * n
        assert approx[user][1] == total


def test_unknown_products_do_not_loosen_the_counts_of_top_products(spark):
    lines = [(i, 5_000_000 + i % 40_000, 2) for i in range(80_000)] + [(i, 1 + i % 4, 10) for i in range(400)]
    db = {"order_lines": spark.createDataFrame(lines, "order_product_id long, product_id long, quantity long"),
          "products": spark.createDataFrame([(i,) for i in range(1, 9)], "product_id long")}
    assert rows_of(reports.approx_top_products(db, k=3)) == [(1, 1000), (2, 1000), (3, 1000)]


def test_lines_of_quantity_zero_have_no_paid_price(spark):
    db = {"order_lines": spark.createDataFrame([(1, 7, 0), (1, 7, 4), (1, 8, 0)], "order_id long, product_id long, quantity long"),
          "payment_details": spark.createDataFrame([(1, 10)], "order_id long, amount long"),
          "products": spark.createDataFrame([(7,), (8,)], "product_id long")}
    assert sorted(map(tuple, reports.avg_paid_price(db).collect())) == [(7, Decimal("2.50")), (8, None)]
