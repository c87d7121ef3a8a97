"""The payment and order rules as keyed state: one record per page of payments or orders.

Two streams follow each other. The first keeps the status of every payment and
turns payment changes into order changes, which it appends to a table. The
second reads that table and the order feed, keeps every order's row, and appends
what each change did. A micro-batch therefore touches only the pages that it
names; the shop tables are read once, to fill the state at the start.

A page holds the rows of neighbouring ids as one text. Each access to the state
store from Python costs a call, so it is made per page instead of per row; Spark
packs rows into pages and unpacks what a page gives back.

Changes must be applied in the order of their ``seq``, but arrive in any order
and in two feeds. Each change waits in the state of its page under a timer set to
the lowest ``seq`` there. The watermark runs over ``seq`` too: it follows the feed that lags
behind, less the numbers that may still come late. When it passes a change, all
lower numbers are in, and the page applies them in order. Spark forgets how far each feed
was when a stream stops, so after a start changes wait until both feeds have
brought something new.

What still waits when a run ends is read back from the state and replayed by the
batch rules, so that the current log and orders miss nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cartwright.operators import rules
from cartwright.plans import storage
from cartwright.session import new_work_dir
from cartwright.sources.tables import read_table, table_path
from cartwright.streaming.sources import feed_stream, run_to_sink

#: How far behind the highest seq of its feed a change may arrive.
HELD_NUMBERS = 1000
#: A page holds the ids that are equal but for so many of their lowest bits.
PAGE_BITS = 9

_ORDER_CHANGE = ("seq long, order_id long, changed_at timestamp_ntz, sets_status boolean, "
                 "status string, sets_total boolean, total_amount decimal(10,2)")
_PAYMENT_CHANGE = "seq long, payment_det_id long, changed_at timestamp_ntz, status string"
_ORDER = ("order_id long, status string, total_amount decimal(10,2), created_at timestamp_ntz, "
          "modified_at timestamp_ntz, user_id string, payment_det_id long, last_seq long")
_PAYMENT = "payment_det_id long, status string, orders array<long>, last_seq long"
_ORDER_OUT = ("kind string, seq long, order_id long, changed_at timestamp_ntz, old_status string, "
              "new_status string, old_total decimal(10,2), new_total decimal(10,2)")
_PAYMENT_OUT = ("kind string, seq long, payment_det_id long, order_id long, "
                "changed_at timestamp_ntz, status string")


def _page(key: str) -> Column:
    return F.shiftright(key, PAGE_BITS).alias("page")


def _packed(df: DataFrame, fields: str) -> Column:
    """The named fields of a row as a list of texts."""
    def text(field: T.StructField) -> Column:
        column = F.col(field.name) if field.name in df.columns else F.lit(None)
        return F.to_json(column) if isinstance(field.dataType, T.ArrayType) else column.cast("string")

    return F.array(*map(text, T.StructType.fromDDL(fields)))


def _unpacked(df: DataFrame, rows: str, fields: str) -> DataFrame:
    """The rows that the text ``rows`` holds, as :func:`_packed` made them."""
    def value(place: int, field: T.StructField) -> Column:
        text = F.col("_row")[place]
        typed = (F.from_json(text, field.dataType) if isinstance(field.dataType, T.ArrayType)
                 else text.cast(field.dataType))
        return typed.alias(field.name)

    each = df.select(F.explode(F.from_json(rows, "array<array<string>>")).alias("_row"))
    return each.select(*(value(i, f) for i, f in enumerate(T.StructType.fromDDL(fields))))


class _InSequence(StatefulProcessor):
    """Hands the changes of a page to :meth:`apply` in the order of their seq.

    A page is a text of rows, each a list of texts that begins with its id and
    ends with the seq of its last change. A change begins with its seq and that id.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.current = handle.getValueState("current", "rows string")
        self.waiting = handle.getValueState("waiting", "rows string")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.current.update((initialState["rows"],))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = self.waiting.get()
        added = [json.loads(row["change"]) for row in rows]
        self.waiting.update((json.dumps((json.loads(held[0]) if held else []) + added),))
        self.handle.registerTimer(min(int(change[0]) for change in added))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = max(timerValues.getCurrentWatermarkInMs() - 1, expiredTimerInfo.getExpiryTimeInMs())
        held = self.waiting.get()
        changes = sorted(json.loads(held[0]) if held else [], key=lambda change: int(change[0]))
        ready = [change for change in changes if int(change[0]) <= passed]
        if not ready:
            return
        current = self.current.get()
        rows = {row[0]: row for row in (json.loads(current[0]) if current else [])}
        done = []
        for change in ready:
            row = rows.get(change[1])
            late = row is not None and row[-1] is not None and int(change[0]) < int(row[-1])
            done += self.apply(change, row, late)
        if rows:
            self.current.update((json.dumps(list(rows.values())),))
        rest = changes[len(ready):]
        if rest:
            self.waiting.update((json.dumps(rest),))
            self.handle.registerTimer(int(rest[0][0]))
        else:
            self.waiting.clear()
        yield Row(done=json.dumps(done))

    def close(self) -> None:
        pass


class _Payments(_InSequence):
    """Status of a payment and the orders that link to it."""

    def apply(self, change, payment, late) -> list[list]:
        (seq, key, changed_at, status), orders = change, []
        if payment is not None and not late:
            orders = json.loads(payment[2]) if payment[1] != "PAID" else []
            payment[1], payment[-1] = status, seq
        # Without an order the row still tells the next stream how far this one is.
        return [["late" if late else "caused", seq, key, order, changed_at, status]
                for order in orders or [None]]


class _Orders(_InSequence):
    """The row of an order, with the seq of its last change."""

    def apply(self, change, order, late) -> list[list]:
        seq, key, changed_at, sets_status, status, sets_total, total = change
        old_status, old_total = order[1:3] if order else (None, None)
        new_status = status if sets_status == "true" else old_status
        new_total = total if sets_total == "true" else old_total
        if late:
            kind, new_status, new_total = "late", status, total
        elif order is None:
            kind = "unknown_order"
        elif new_status is None:
            kind = "null_status"
            order[-1] = seq
        else:
            kind = "applied"
            order[1], order[2], order[-1] = new_status, new_total, seq
        return [[kind, seq, key, changed_at, old_status, new_status, old_total, new_total]]


def _numbered(changes: DataFrame, key: str, held: int) -> DataFrame:
    """``changes`` with a watermark that runs over their seq, taken as
    milliseconds. The filter names the watermark's column, so that it stays
    above it and rows without a key still move the watermark on."""
    turn = changes.withColumn("_turn", F.timestamp_millis("seq")).withWatermark(
        "_turn", f"{held} milliseconds")
    return turn.where(F.col(key).isNotNull() | F.col("_turn").isNull()).drop("_turn")


def _in_sequence(changes: DataFrame, change: str, start: DataFrame, row: str,
                 processor: _InSequence, out: str) -> DataFrame:
    """What ``processor`` makes of the stream ``changes``, with the rows of
    ``start`` as its first state."""
    key = T.StructType.fromDDL(row).fieldNames()[0]
    pages = start.groupBy(_page(key)).agg(
        F.to_json(F.collect_list(_packed(start, row))).alias("rows"))
    done = changes.select(_page(key), F.to_json(_packed(changes, change)).alias("change")).groupBy(
        "page").transformWithState(
        processor, "done string", "Append", "EventTime", pages.groupBy("page"))
    return _unpacked(done, "done", out)


def _state_session(spark: SparkSession) -> SparkSession:
    """A session for keyed state, whose store must be RocksDB."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def run_payments(spark: SparkSession, base: str, out: str, feed: str | None = None,
                 held: int = HELD_NUMBERS, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> None:
    """Keep payments current and append the order changes they cause to
    ``out/caused``."""
    session = _state_session(spark)
    links = rules.order_links(read_table(session, base, "shop_orders")).groupBy(
        "payment_det_id").agg(F.collect_set("order_id").alias("orders"))
    start = read_table(session, base, "payment_details").select("payment_det_id", "status").join(
        links, "payment_det_id", "left").withColumn("orders", F.coalesce("orders", F.array()))
    changes = feed_stream(session, feed or table_path(base, "payment_changes"), "payment_changes",
                          max_files_per_trigger).select(
        "seq", "changed_at", "payment_det_id", "status").dropDuplicates(["seq", "payment_det_id"])
    caused = _in_sequence(_numbered(changes, "payment_det_id", held), _PAYMENT_CHANGE,
                          start, _PAYMENT, _Payments(), _PAYMENT_OUT)
    run_to_sink(caused, out, "caused", available_now=available_now)


def run_orders(spark: SparkSession, base: str, out: str, feed: str | None = None,
               with_payments: bool = False, held: int = HELD_NUMBERS, available_now: bool = True,
               max_files_per_trigger: int | None = None) -> None:
    """Keep orders current and append what every change did to ``out/orders``,
    in a folder for each kind: applied, late, unknown_order or null_status."""
    session = _state_session(spark)
    changes = _numbered(
        feed_stream(session, feed or table_path(base, "order_changes"), "order_changes",
                    max_files_per_trigger).select(*rules.CHANGE_COLUMNS).dropDuplicates(
            ["seq", "order_id"]), "order_id", held)
    if with_payments:
        table = os.path.join(out, "caused")
        storage.make_folder(spark, table)
        caused = session.readStream.schema(_PAYMENT_OUT).parquet(table)
        order = F.when(F.col("kind") == "caused", F.col("order_id"))
        changes = changes.unionByName(_numbered(rules.as_order_changes(caused.withColumns(
            {"order_id": order, "status": rules.order_status_for_payment(F.col("status"))})),
            "order_id", 0))
    start = rules.starting_orders(read_table(session, base, "shop_orders"))
    done = _in_sequence(changes.where("sets_status OR sets_total"), _ORDER_CHANGE,
                        start, _ORDER, _Orders(), _ORDER_OUT)
    run_to_sink(done, out, "orders", partition_by="kind", available_now=available_now)


def _state(spark: SparkSession, out: str, name: str, variable: str) -> DataFrame:
    return spark.read.format("statestore").option("stateVarName", variable).load(
        os.path.join(out, "_checkpoints", name))


def current_state(spark: SparkSession, out: str, name: str,
                  named_by: DataFrame | None = None) -> DataFrame:
    """State of every row in the stream that appends to ``out/name``, or of those
    that ``named_by`` names; then only their pages are unpacked."""
    row = _ORDER if name == "orders" else _PAYMENT
    pages = _state(spark, out, name, "current")
    if named_by is None:
        return _unpacked(pages, "value.rows", row)
    key = T.StructType.fromDDL(row).fieldNames()[0]
    pages = pages.withColumn("page", F.col("key.page")).join(
        named_by.select(_page(key)), "page", "left_semi")
    return _unpacked(pages, "value.rows", row).join(named_by, key, "left_semi")


def _kept(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table of their own. The replay reads its input many times,
    and each read of a stream's state opens the whole store."""
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _waiting(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Changes that this stream holds back."""
    return _kept(_unpacked(_state(spark, out, name, "waiting"), "value.rows",
                           _ORDER_CHANGE if name == "orders" else _PAYMENT_CHANGE),
                 f"waiting_{name}")


def waiting_changes(spark: SparkSession, out: str, with_payments: bool) -> DataFrame:
    """Order changes that the streams in ``out`` hold back, with those that
    held payment changes will cause."""
    held = _waiting(spark, out, "orders").select(*rules.CHANGE_COLUMNS)
    if not with_payments:
        return held
    changes = _waiting(spark, out, "caused")
    payments = _kept(current_state(spark, out, "caused", changes), "waiting_payments")
    caused = rules.caused_order_updates(
        changes, payments.select("payment_det_id", F.col("status").alias("_stored_status")),
        payments.select("payment_det_id", F.explode("orders").alias("order_id")))
    return _kept(held.unionByName(rules.as_order_changes(caused)), "waiting_changes")


def _classified(spark: SparkSession, out: str, with_payments: bool) -> DataFrame:
    """The changes held back, classified against the orders that they name."""
    changes = waiting_changes(spark, out, with_payments)
    named = _kept(current_state(spark, out, "orders", changes), "waiting_orders")
    return _kept(rules.classify_order_changes(named, changes), "waiting_classified")


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """What every settled change did, by ``kind``."""
    return spark.read.schema(_ORDER_OUT).parquet(os.path.join(out, "orders"))


def current_log(spark: SparkSession, out: str, with_payments: bool) -> DataFrame:
    """Audit rows of all changes that have arrived, held ones included."""
    held = rules.replay_classified(_classified(spark, out, with_payments))
    settled = outcomes(spark, out).where("kind = 'applied'").select(*held.columns)
    return rules.audit_rows(settled.unionByName(held))


def current_orders(spark: SparkSession, out: str, with_payments: bool) -> DataFrame:
    """The order table after all changes that have arrived, from the state."""
    return rules.snapshot_after(current_state(spark, out, "orders").select(*rules.ORDER_COLUMNS),
                                _classified(spark, out, with_payments))
