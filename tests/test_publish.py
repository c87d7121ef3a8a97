"""Jobs that publish tables and reports."""

from __future__ import annotations

import os

import pytest

from cartwright.operators import integrity, reports
from cartwright.plans import backfill, publish
from cartwright.session import new_work_dir
from cartwright.sources.bundle import Tables
from cartwright.sources.tables import SchemaMismatch, check_part_files, read_table
from tests.conftest import norm, rows_of


def test_reports_are_published_once(spark, odd):
    out = new_work_dir(spark, "test-publish")
    rows = publish.publish_sales_reports(spark, odd, out).collect()
    assert {r["report_name"] for r in rows} == set(publish.SALES_REPORTS) == set(os.listdir(out))
    for r in rows:
        assert spark.read.parquet(os.path.join(out, r["report_name"])).count() == r["n_rows"]
    with pytest.raises(FileExistsError):
        publish.publish_sales_reports(spark, odd, out)


def test_reports_of_one_shared_read_equal_those_of_the_tables(spark, odd):
    db = Tables(spark, odd)
    shared = publish.read_once(spark, db, new_work_dir(spark, "test-shared"))
    for name, build in publish.SALES_REPORTS.items():
        assert norm(rows_of(build(shared))) == norm(rows_of(build(db))), name


def test_lines_stored_by_order_are_not_moved_again(spark, sf0001):
    shared = publish.read_once(spark, Tables(spark, sf0001), new_work_dir(spark, "test-shared"))
    for grouped in (reports.fold_lines(shared["order_lines"]),
                    shared["payment_details"].groupBy("order_id").sum("amount")):
        assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert not [t.name for t in spark.catalog.listTables("default") if t.name.startswith("stored_")]


def test_reports_share_what_several_derive_from_the_lines(spark, sf0001):
    shared = publish.read_once(spark, Tables(spark, sf0001), new_work_dir(spark, "test-shared"))
    for name in ("category_price_volume", "product_sales", "top_products",
                 "order_max_price", "order_max_price_all"):
        read = {os.path.basename(os.path.dirname(f))
                for f in publish.SALES_REPORTS[name](shared).inputFiles()}
        assert read and not read & {"order_lines", reports.ORDER_PRODUCTS}, name


def test_each_table_is_read_once(spark, sf0001):
    """Reports come out although every table is gone after its first read."""
    class Once(dict):
        def __getitem__(self, name):
            return self.pop(name)

    db, out = Once(Tables(spark, sf0001)), new_work_dir(spark, "test-once")
    assert len(publish.write_reports(spark, db, out)) == len(publish.SALES_REPORTS)
    assert set(os.listdir(out)) == set(publish.SALES_REPORTS)


def test_loaded_tables_are_counted(spark, odd):
    counts = {r["table_name"]: r["n_rows"] for r in publish.load_shop_tables(spark, odd).collect()}
    assert len(counts) == 12
    assert all(read_table(spark, odd, name).count() == n for name, n in counts.items())


def test_failed_audit_publishes_no_payments(spark, sf0001, monkeypatch):
    out = new_work_dir(spark, "test-audit")
    written = backfill.derive_payment_details(spark, sf0001, out=out)
    assert written.count() > 0 and set(os.listdir(out)) == {"payment_details", "rejects"}
    broken = spark.createDataFrame([("payment_details", "made up for the test")], "a string, b string")
    monkeypatch.setattr(integrity, "table_violations", lambda *_: broken)
    again = new_work_dir(spark, "test-audit")
    with pytest.raises(backfill.AuditFailed):
        backfill.derive_payment_details(spark, sf0001, out=again)
    assert os.listdir(again) == ["rejects"]


def test_part_file_of_another_type_fails_the_load(spark, sf0001):
    base = new_work_dir(spark, "test-parts")
    products = read_table(spark, sf0001, "products")
    products.write.parquet(f"{base}/products.parquet")
    check_part_files(spark, base, ["products"])
    products.withColumn("price", products.price.cast("string")).write.mode("append").parquet(
        f"{base}/products.parquet")
    with pytest.raises(Exception, match="(?i)price|merg"):
        check_part_files(spark, base, ["products"])


@pytest.mark.parametrize("name", ["a.parquet", "part-00000.parquet", "zz.parquet"])
def test_part_file_without_a_declared_column_fails_the_load(spark, sf0001, name):
    folder = f"{new_work_dir(spark, 'test-parts')}/products.parquet"
    products = read_table(spark, sf0001, "products")
    products.repartition(3).write.parquet(folder)
    products.drop("price").coalesce(1).write.parquet(f"{folder}-short")
    short = next(f for f in os.listdir(f"{folder}-short") if f.endswith(".parquet"))
    os.link(f"{folder}-short/{short}", f"{folder}/{name}")
    with pytest.raises(SchemaMismatch, match=f"{name}: missing column price"):
        check_part_files(spark, os.path.dirname(folder), ["products"])
