"""Change-feed rules against their reference SQL."""

from __future__ import annotations

import pytest
from tests.conftest import norm, rows_of

COMPARED = [
    "validate_discounts", "discount_change_rejects", "validate_discount_catalogue",
    "apply_discount_changes", "upsert_discounts", "order_audit_log", "apply_order_changes",
    "order_change_rejects", "propagate_payment_status", "payment_details_after_changes",
    "payment_cascade", "payment_cascade_orders", "category_revenue_after_cascade",
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_starting_orders_named_by_feed(spark, request, folder):
    """Narrowing to the orders a feed names keeps exactly those starting rows."""
    from pyspark.sql import functions as F

    from cartwright.operators import rules
    from cartwright.sources.bundle import Tables

    db = Tables(spark, request.getfixturevalue(folder))
    orders, feed = db["shop_orders"], db["order_changes"]
    named = rules.starting_orders(orders, feed)
    full = rules.starting_orders(orders).join(
        feed.select("order_id").distinct(), "order_id", "left_semi")
    assert norm(rows_of(named)) == norm(rows_of(full))
    assert named.select("order_id").distinct().count() == named.count()
    assert named.where(F.col("order_id").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changed_order_state_matches_snapshot(spark, request, folder):
    """State rows read off the classified feed alone equal the snapshot rows
    of the orders that had an applied or NULL-status change."""
    from pyspark.sql import functions as F

    from cartwright.operators import rules
    from cartwright.sources.bundle import Tables

    db = Tables(spark, request.getfixturevalue(folder))
    orders, feed = db["shop_orders"], db["order_changes"]
    tagged = rules.classify_order_changes(rules.starting_orders(orders, feed), feed)
    state = rules.changed_order_state(tagged)
    processed = tagged.where(F.col("_kind").isin("applied", "null_status")).groupBy(
        "order_id").agg(F.max("seq").alias("last_seq"))
    want = rules.snapshot_after(rules.starting_orders(orders), tagged).join(
        processed, "order_id").select("order_id", "status", "total_amount", "last_seq")
    assert norm(rows_of(state)) == norm(rows_of(want))


def test_repeated_links_give_one_update_per_order(spark, odd):
    """A payment linked from a repeated order row still causes one order
    update per (change, order)."""
    from cartwright.operators import rules
    from cartwright.sources.bundle import Tables

    db = Tables(spark, odd)
    orders = db["shop_orders"]
    doubled = orders.unionByName(orders)
    got = rules.propagate_payment_status(
        db["payment_details"], db["payment_changes"], doubled)
    want = rules.propagate_payment_status(
        db["payment_details"], db["payment_changes"], orders)
    assert norm(rows_of(got)) == norm(rows_of(want))
    assert got.count() == got.dropDuplicates(["seq", "order_id"]).count()
