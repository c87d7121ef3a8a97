"""Backfills and table changes against their reference SQL."""

from __future__ import annotations

import pytest

from cartwright.operators.reference_sql import reference_sql
from cartwright.plans import backfill as jobs
from tests.conftest import duck, norm, rows_of

COMPARED = [
    "recompute_order_totals", "users_above_avg_after_backfill", "first_payment_method",
    "link_order_payments", "orders_without_payment", "mismatched_payment_links",
    "linked_payment_details", "lookup_by_key", "update_where", "insert_rows", "assign_ids",
    "conform_to_schema", "validate_change_feeds",
]


@pytest.mark.parametrize("name", COMPARED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, base))
    want = duck(base).execute(reference_sql(name)).fetchall()
    assert norm(got) == norm(want)
