"""Streams equal their batch twins, including after a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwright.operators.reference_sql import reference_sql
from cartwright.schema import SCHEMAS
from cartwright.session import new_work_dir
from cartwright.sources.tables import read_table
from cartwright.streaming import jobs, keyed
from tests.conftest import duck, norm, rows_of


@pytest.mark.parametrize("job", ["stream_order_audit_log"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_audit_log_equals_batch(spark, request, folder, job):
    base = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, job)(spark, base))
    want = [r[1:] for r in duck(base).execute(reference_sql("order_audit_log")).fetchall()]
    assert norm(got) == norm(want)


def test_state_is_kept_by_pages_of_neighbouring_ids(spark, sf001):
    """Python asks the state store once per page, so pages must be few."""
    out = new_work_dir(spark, "test-pages")
    keyed.run_orders(spark, sf001, out)
    orders = read_table(spark, sf001, "shop_orders").select("order_id").distinct().count()
    stored = spark.read.format("statestore").option("stateVarName", "current").load(
        os.path.join(out, "_checkpoints", "orders")).count()
    assert 100 * stored < orders
    assert keyed.current_state(spark, out, "orders").count() == orders


def test_results_read_the_state_of_orders_once(spark, sf0001, capsys):
    """Each read of a stream's state opens the whole store."""
    out = new_work_dir(spark, "test-reads")
    jobs.stream_order_snapshot(spark, sf0001, out).explain()
    assert capsys.readouterr().out.count("BatchScan StateTable") == 1
    keyed.current_log(spark, out, True).explain()
    assert "StateTable" not in capsys.readouterr().out


def _split_feed(spark, base, name, folder, parts):
    """Write feed ``name`` as ``parts`` files split by seq ranges, in order."""
    df = read_table(spark, base, name)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        piece = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part{i}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths, upto, folder):
    """Move the Parquet files of the first ``upto`` pieces into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{f}")):
                os.link(os.path.join(path, f), os.path.join(folder, f"{i}-{f}"))


@pytest.mark.parametrize("job", ["stream_order_audit_log"])
def test_out_of_order_change_is_diverted_as_late(spark, sf001, job):
    work = new_work_dir(spark, "test-late")
    feed = os.path.join(work, "feed")
    changes = read_table(spark, sf001, "order_changes")
    cut = changes.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    changes.where(F.col("seq") > cut).coalesce(1).write.parquet(os.path.join(work, "high"))
    changes.where(F.col("seq") <= cut).coalesce(1).write.parquet(os.path.join(work, "low"))
    _publish([os.path.join(work, "high")], 1, feed)
    out = os.path.join(work, "out")
    run = getattr(jobs, job)
    run(spark, sf001, out, feed)
    touched = {r[0] for r in keyed.current_state(spark, out, "orders")
               .where("last_seq IS NOT NULL").select("order_id").collect()}
    # the low seqs now arrive after higher seqs of the same orders
    for f in os.listdir(os.path.join(work, "low")):
        if f.endswith(".parquet"):
            os.link(os.path.join(work, "low", f), os.path.join(feed, "late-" + f))
    logs = run(spark, sf001, out, feed)
    late = keyed.outcomes(spark, out).where("kind = 'late'").select("seq", "order_id").collect()
    assert late
    assert all(r.seq <= cut and r.order_id in touched for r in late)
    second_logs = logs.where(F.col("seq") <= cut).collect()
    assert all(r.order_id not in touched for r in second_logs)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_discount_catalogue_equals_batch(spark, request, folder):
    from cartwright.operators import rules
    from cartwright.sources.bundle import Tables

    base = request.getfixturevalue(folder)
    out = new_work_dir(spark, "test-discount-stream")
    got = rows_of(jobs.stream_discount_catalogue(spark, base, out))
    db = Tables(spark, base)
    catalogue, rejects = rules.apply_discount_changes(db["discounts"], db["discount_changes"])
    assert norm(got) == norm(rows_of(catalogue))
    streamed = spark.read.parquet(os.path.join(out, "rejects")).dropDuplicates(["seq"])
    assert norm(rows_of(streamed)) == norm(rows_of(rejects))


def test_stream_discount_catalogue_late_rows_and_restart(spark, odd):
    """Higher seqs first, lower seqs later, then a restart: same catalogue."""
    from cartwright.operators import rules
    from cartwright.sources.bundle import Tables

    work = new_work_dir(spark, "test-discount-late")
    paths = _split_feed(spark, odd, "discount_changes", os.path.join(work, "dc"), 3)
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    _publish(list(reversed(paths)), 1, feed)
    jobs.stream_discount_catalogue(spark, odd, out, feed)
    _publish(list(reversed(paths)), 3, feed)
    got = rows_of(jobs.stream_discount_catalogue(spark, odd, out, feed))
    again = rows_of(jobs.stream_discount_catalogue(spark, odd, out, feed))
    db = Tables(spark, odd)
    want = rows_of(rules.apply_discount_changes(db["discounts"], db["discount_changes"])[0])
    assert norm(got) == norm(want)
    assert norm(again) == norm(want)


@pytest.mark.parametrize("form", ["{}", "file:{}"])
def test_feeds_held_as_folders_are_read_by_any_path(spark, odd, form):
    work = new_work_dir(spark, "test-folder-feed")
    feed = os.path.join(work, "order_changes.parquet")
    read_table(spark, odd, "order_changes").repartition(3).write.parquet(feed)
    got = rows_of(jobs.stream_order_audit_log(spark, odd, order_feed=form.format(feed)))
    want = [r[1:] for r in duck(odd).execute(reference_sql("order_audit_log")).fetchall()]
    assert want and norm(got) == norm(want)


def test_files_of_a_write_that_was_cut_off_are_not_read(spark, odd):
    """A stopped task leaves files that no finished micro-batch names."""
    out = new_work_dir(spark, "test-cut-off")
    got = norm(rows_of(jobs.stream_payment_cascade(spark, odd, out)))
    folder = os.path.join(out, "orders", "kind=applied")
    left = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.link(os.path.join(folder, left), os.path.join(folder, "left-" + left))
    assert norm(rows_of(jobs.stream_payment_cascade(spark, odd, out))) == got


def test_copies_of_older_changes_are_not_late(spark, odd):
    work = new_work_dir(spark, "test-copies")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    changes = read_table(spark, odd, "order_changes").coalesce(1)
    changes.write.parquet(feed)
    first = norm(rows_of(jobs.stream_order_audit_log(spark, odd, out, feed)))
    changes.write.mode("append").parquet(feed)
    assert norm(rows_of(jobs.stream_order_audit_log(spark, odd, out, feed))) == first
    assert keyed.outcomes(spark, out).where("kind = 'late'").count() == 0
