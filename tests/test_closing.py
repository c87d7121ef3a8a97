"""The end-of-day job over whole tables, and when one of its steps fails."""

from __future__ import annotations

import os

import pytest
from cartwright.plans import closing, publish
from cartwright.session import new_work_dir
from tests.conftest import norm

TOTALS = """
SELECT order_id, CASE WHEN sum(quantity * price) < 100000000 THEN sum(quantity * price) END
FROM read_parquet('{0}/shop_orders/*.parquet')
LEFT JOIN (SELECT order_id, quantity, price FROM read_parquet('{0}/order_lines/*.parquet')
           JOIN read_parquet('{0}/products/*.parquet') USING (product_id)) USING (order_id)
GROUP BY order_id
"""


def test_failed_step_leaves_no_output(spark, sf0001, monkeypatch):
    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(publish, "write_reports", fail)
    out = new_work_dir(spark, "test-day")
    with pytest.raises(RuntimeError, match="made up"):
        closing.close_business_day(spark, sf0001, out)
    assert not [f for f in os.listdir(os.path.dirname(out)) if f.startswith(os.path.basename(out))]
