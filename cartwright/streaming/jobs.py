"""Streaming jobs: the change rules kept running as feeds arrive.

Each job reads its feed(s) as a stream with the declared schema, keeps its
progress in a checkpoint under ``out`` and appends to a file sink there. The
file sink commits each micro-batch exactly once, so stopping the job at any
point and starting it again with the same ``out`` neither loses nor repeats
output. ``availableNow`` runs process what has arrived and stop; a long-running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import rules
from cartwright.operators.rules import validate_discounts
from cartwright.plans import storage
from cartwright.session import new_work_dir
from cartwright.sources.tables import read_table, table_path
from cartwright.streaming import keyed
from cartwright.streaming.sources import feed_stream, run_to_sink

LOG_OUTPUT = ("seq", "order_id", "status", "msg", "reported")


def stream_validate_discounts(spark: SparkSession, base: str, out: str | None = None,
                              feed: str | None = None) -> DataFrame:
    """Check submitted discount rows as they arrive (no state); return the
    sink's rows."""
    out = out or new_work_dir(spark, "stream_validate_discounts")
    feed = feed or table_path(base, "discount_changes")
    checked = validate_discounts(feed_stream(spark, feed, "discount_changes"))
    return spark.read.parquet(run_to_sink(checked, out, "validated_discounts"))


def _write_updates(folder: str):
    """``foreachBatch`` function: store the rows that one micro-batch updated in
    the partition named by its batch id (a re-run batch replaces its own
    partition, so output stays exactly-once)."""
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
    return write


def newest_updates(spark: SparkSession, folder: str, *keys: str) -> DataFrame | None:
    """The newest stored row of every key; None before the first batch."""
    batches = storage.finished_batches(spark, folder)
    if not batches:
        return None
    rows = spark.read.option("basePath", folder).parquet(
        *(os.path.join(folder, f"batch_id={b}") for b in batches))
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest")).select(
        *keys, "_newest.*")


def discount_catalogue(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The stored catalogue with the newest emitted patch of every discount
    merged in (each emission holds the discount's whole aggregate so far)."""
    discounts = read_table(spark, base, "discounts")
    latest = newest_updates(spark, os.path.join(out, "patch"), "discount_id")
    return discounts if latest is None else rules.merge_discount_patch(discounts, latest)


def stream_discount_catalogue(spark: SparkSession, base: str, out: str | None = None,
                              feed: str | None = None, available_now: bool = True
                              ) -> DataFrame:
    """Keep the discount catalogue upserted with the accepted rows of the
    discount feed as they arrive; return the current catalogue.

    Rows breaking a discount rule are appended to ``rejects``. Accepted rows
    feed a streaming aggregation per discount (last row by seq, first
    acceptance time) held in the stream's state store, one row per discount
    however long the feed; each micro-batch writes the discounts it updated.
    Because the aggregates do not depend on arrival order, a late or replayed
    row gives the same catalogue as the batch rule. Rejects may repeat a
    replayed seq; read them deduplicated by seq.
    """
    out = out or new_work_dir(spark, "stream_discount_catalogue")
    feed = feed or table_path(base, "discount_changes")
    checked = feed_stream(spark, feed, "discount_changes").withColumn(
        "error_code", rules.discount_error_code())
    run_to_sink(checked.where(F.col("error_code").isNotNull())
                .select("seq", "discount_id", "error_code"),
                out, "rejects", available_now=available_now)
    patch = rules.discount_patch(checked.where(F.col("error_code").isNull()))
    writer = (
        patch.writeStream.outputMode("update")
        .foreachBatch(_write_updates(os.path.join(out, "patch")))
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "patch"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.trigger(processingTime="10 seconds").start()
    return discount_catalogue(spark, base, out)


def stream_daily_payments(spark: SparkSession, base: str, out: str | None = None,
                          feed: str | None = None, max_delay: timedelta = timedelta(days=2),
                          available_now: bool = True) -> DataFrame:
    """Keep the number and amount of payment status changes per day and status
    current as they arrive; return the counts so far.

    Changes received more than ``max_delay`` after they were made go to
    ``late`` instead. Copies of a change count once, however late they come, so
    the state store keeps the ``seq`` of every change.
    """
    out = out or new_work_dir(spark, "stream_daily_payments")
    changes = feed_stream(spark, feed or table_path(base, "payment_changes"), "payment_changes")
    late = F.col("received_at") > F.col("changed_at") + F.lit(max_delay)
    run_to_sink(changes.where(late).dropDuplicates(["seq"]), out, "late",
                available_now=available_now)
    amounts = read_table(spark, base, "payment_details").select("payment_det_id", "amount")
    daily = (
        changes.where(~late).dropDuplicates(["seq"]).join(amounts, "payment_det_id", "left")
        .groupBy(F.to_date("changed_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("n_changes"),
             F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    folder = os.path.join(out, "daily")
    writer = (
        daily.writeStream.outputMode("update").foreachBatch(_write_updates(folder))
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "daily"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.trigger(processingTime="10 seconds").start()
    counts = newest_updates(spark, folder, "day", "status")
    return spark.createDataFrame([], daily.schema) if counts is None else counts


def stream_order_audit_log(spark: SparkSession, base: str, out: str | None = None,
                           order_feed: str | None = None) -> DataFrame:
    """Audit messages of order updates as they arrive; late and rejected changes
    lie beside them in ``out/orders``."""
    out = out or new_work_dir(spark, "stream_order_audit_log")
    keyed.run_orders(spark, base, out, order_feed)
    return keyed.current_log(spark, out, False).select(*LOG_OUTPUT)


def stream_payment_cascade(spark: SparkSession, base: str, out: str | None = None,
                           order_feed: str | None = None,
                           payment_feed: str | None = None) -> DataFrame:
    """Audit messages of order updates and of payment-caused status changes
    as both feeds arrive."""
    out = out or new_work_dir(spark, "stream_payment_cascade")
    keyed.run_payments(spark, base, out, payment_feed)
    keyed.run_orders(spark, base, out, order_feed, with_payments=True)
    return keyed.current_log(spark, out, True).select(*LOG_OUTPUT)


def stream_order_snapshot(spark: SparkSession, base: str, out: str | None = None,
                          order_feed: str | None = None,
                          payment_feed: str | None = None) -> DataFrame:
    """Keep every order current from both feeds, in the stream's state; return
    the current table, read from there."""
    out = out or new_work_dir(spark, "stream_order_snapshot")
    keyed.run_payments(spark, base, out, payment_feed)
    keyed.run_orders(spark, base, out, order_feed, with_payments=True)
    return keyed.current_orders(spark, out, True)


def write_order_snapshot(spark: SparkSession, out: str, target: str) -> DataFrame:
    """Write the current orders of the streams in ``out`` to a new, previously
    absent table ``target``."""
    keyed.current_orders(spark, out, True).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
