"""Tables that jobs write beside the rows they return."""

from __future__ import annotations

import pytest

from cartwright.operators.reference_sql import reference_sql
from cartwright.plans import backfill, rules
from tests.conftest import duck, norm, rows_of

WRITTEN = [
    (rules.order_audit_log, {"shop_orders": "apply_order_changes", "rejects": "order_change_rejects",
                             "new_log_rows": "order_audit_log"}),
    (rules.payment_cascade, {"payment_details": "payment_details_after_changes",
                             "shop_orders": "payment_cascade_orders",
                             "new_log_rows": "payment_cascade"}),
    (backfill.link_order_payments, {"orders_without_payment": "orders_without_payment"}),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_new_order_totals_are_audited(spark, request, tmp_path, folder):
    base, out = request.getfixturevalue(folder), str(tmp_path / "out")
    backfill.recompute_order_totals(spark, base, out=out)
    con = duck(base)
    con.execute("DROP VIEW shop_orders")
    con.execute(f"CREATE VIEW shop_orders AS SELECT * FROM read_parquet('{out}/shop_orders/*.parquet')")
    found = con.execute(reference_sql("audit_constraints")).fetchall()
    about_orders = [r for r in found if r[0] == "shop_orders" or r[1] == "fk:order_id"]
    assert norm(rows_of(spark.read.parquet(f"{out}/audit"))) == norm(about_orders)
