"""Integrity audits against their reference SQL, and the checked writer."""

from __future__ import annotations

import os

import pytest

from cartwright.operators.reference_sql import reference_sql
from cartwright.plans import integrity as jobs
from cartwright.session import new_work_dir
from tests.conftest import duck, norm, rows_of

COMPARED = [
    "check_not_null", "check_primary_key", "check_unique_links", "check_foreign_keys",
    "check_domains", "audit_constraints",
]


@pytest.mark.parametrize("name", COMPARED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, base))
    want = duck(base).execute(reference_sql(name)).fetchall()
    assert norm(got) == norm(want)


def test_dirty_tables_are_not_written(spark, sf0001):
    out = new_work_dir(spark, "test-snapshot")
    found = rows_of(jobs.write_checked_snapshot(spark, sf0001, out))
    assert found
    assert not os.path.exists(out)


def _clean_tables(spark, base):
    """The shop tables reduced to rows that satisfy every constraint."""
    from pyspark.sql import functions as F

    from cartwright.sources.bundle import Tables

    db = Tables(spark, base)
    users = db["shop_users"].where(
        (F.length("user_id") <= 20) & (F.length("passwd") <= 60)
    ).limit(5)
    orders = (db["shop_orders"].join(users.select("user_id"), "user_id", "left_semi")
              .dropDuplicates(["order_id"]).withColumn("payment_det_id", F.lit(None).cast("long")))

    def empty(name):
        return db[name].limit(0)

    return {
        "shop_users": users, "products": empty("products"), "shop_orders": orders,
        "order_lines": empty("order_lines"), "payment_methods": empty("payment_methods"),
        "payment_details": empty("payment_details"), "discounts": empty("discounts"),
        "line_discounts": empty("line_discounts"), "order_log": empty("order_log"),
    }


def test_clean_tables_are_written_once(spark, sf0001, monkeypatch):
    db = _clean_tables(spark, sf0001)
    out = new_work_dir(spark, "test-snapshot")
    counted, count = [], type(db["shop_orders"]).count
    with monkeypatch.context() as patch:
        patch.setattr(type(db["shop_orders"]), "count", lambda df: counted.append(df) or count(df))
        assert rows_of(jobs.write_checked(spark, db, out)) == []
    # Only the files are counted again, not the tables that they were written from.
    assert len(counted) == len(db) and not set(map(id, counted)) & set(map(id, db.values()))
    assert spark.read.parquet(os.path.join(out, "shop_orders")).count() == db["shop_orders"].count()
    with pytest.raises(FileExistsError):
        jobs.write_checked(spark, db, out)
