"""Business rules applied to change feeds, as set-based Spark jobs.

Three rules govern changes to the shop tables:

* **Discount rules** -- a submitted discount row is refused with the first of
  four error codes it breaks; an accepted row gets a fresh modification time.
* **Order audit** -- every update that assigns an order's status or total
  writes one audit message describing what changed.
* **Payment propagation** -- a payment status change sets the status of the
  orders linked to the payment, unless the payment was PAID just before.

A feed is applied in ascending ``seq``. Instead of replaying row by row, each
change's "before" and "after" values come from running fills along ``seq``
(:mod:`cartwright.functions.scan`), which split busy keys across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.ids import consecutive_ids, numeric_bucket
from cartwright.functions.numeric import shortest_decimal_text
from cartwright.functions.scan import DEFAULT_CHUNK_WIDTH, last_assigned

# --- discount rules -------------------------------------------------------------

# Error codes and messages of the four discount rules, in the order they apply.
DISCOUNT_ERRORS = {
    -20001: "Discount percent_value cannot be greater than 100",
    -20002: "Discount must have a non-zero, positive value for amount or percent_value",
    -20003: "Discount type and description characters length cannot be less than 3",
    -20004: "Discount starting date cannot be after or on the same day as ending date",
}

DISCOUNT_COLUMNS = (
    "discount_id", "description", "discount_type", "percent_value", "amount", "status",
    "start_on", "ends_on", "created_at", "modified_at",
)
# Columns a submitted row replaces in the catalogue.
DISCOUNT_VALUES = (
    "description", "discount_type", "percent_value", "amount", "status", "start_on",
    "ends_on",
)


def _true(cond: Column) -> Column:
    """A condition that counts only when it is TRUE (NULL does not)."""
    return F.coalesce(cond, F.lit(False))


def _too_short(text: Column) -> Column:
    # the empty string counts as NULL, and NULL passes
    return _true(F.char_length(F.nullif(text, F.lit(""))) < 3)


def discount_error_code(row: Mapping[str, Column] | None = None) -> Column:
    """Code of the first discount rule the row breaks, NULL when it passes."""
    c = row or {name: F.col(name) for name in DISCOUNT_COLUMNS}
    percent, amount = c["percent_value"], c["amount"]
    return (
        F.when(_true(percent > 100), F.lit(-20001))
        .when(~_true(amount > 0) & ~_true(percent > 0), F.lit(-20002))
        .when(_too_short(c["discount_type"]) | _too_short(c["description"]), F.lit(-20003))
        .when(_true(c["start_on"] >= c["ends_on"]), F.lit(-20004))
        .cast("int")
    )


def discount_error_message(code: Column) -> Column:
    out = F.lit(None).cast("string")
    for value, text in reversed(list(DISCOUNT_ERRORS.items())):
        out = F.when(code == value, F.lit(text)).otherwise(out)
    return out


CHANGE_OUTPUT = (
    "seq", "changed_at", "discount_id", "description", "discount_type", "percent_value",
    "amount", "status", "start_on", "ends_on", "modified_at",
)


def validate_discounts(changes: DataFrame) -> DataFrame:
    """Every submitted row (copies kept) with ``error_code`` and ``error_msg``
    of the first rule it breaks; both NULL for a valid row. Stateless, so it
    runs unchanged on a stream."""
    code = discount_error_code()
    return changes.select(*CHANGE_OUTPUT).withColumn("error_code", code).withColumn(
        "error_msg", discount_error_message(F.col("error_code"))
    )


def discount_change_rejects(changes: DataFrame) -> DataFrame:
    """One row per distinct submitted ``seq`` that breaks a rule."""
    return (
        changes.dropDuplicates(["seq"])
        .select("seq", "discount_id", discount_error_code().alias("error_code"))
        .where(F.col("error_code").isNotNull())
    )


def validate_discount_catalogue(discounts: DataFrame) -> DataFrame:
    """Stored discounts that break a rule, with the first failing code."""
    return (
        discounts.select("discount_id", discount_error_code().alias("error_code"))
        .where(F.col("error_code").isNotNull())
        .withColumn("error_msg", discount_error_message(F.col("error_code")))
    )


def apply_discount_changes(discounts: DataFrame, changes: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Apply submitted full discount rows in ``seq`` order.

    Only rows that pass the rules are applied; each replaces the discount's
    values and sets ``modified_at`` to its ``changed_at``. A new id is inserted
    with ``created_at`` = the ``changed_at`` of its first accepted row. Because
    every row is a full row, the outcome per id is its last accepted row, so
    one aggregation replaces the replay. Returns (catalogue, rejects).
    """
    checked = changes.dropDuplicates(["seq"]).withColumn("error_code", discount_error_code())
    rejects = checked.where(F.col("error_code").isNotNull()).select(
        "seq", "discount_id", "error_code"
    )
    accepted = checked.where(F.col("error_code").isNull())
    return merge_discount_patch(discounts, discount_patch(accepted)), rejects


def discount_patch(accepted: DataFrame) -> DataFrame:
    """Per discount id of accepted full rows: ``_p``, its last row by ``seq``
    (values and ``changed_at``), and ``_first_at``, the ``changed_at`` of its
    first. Both are order-independent aggregates, so the same expression
    serves a batch and a streaming aggregation."""
    return accepted.groupBy("discount_id").agg(
        F.max_by(F.struct(*DISCOUNT_VALUES, "changed_at"), "seq").alias("_p"),
        F.min_by("changed_at", "seq").alias("_first_at"),
    )


def merge_discount_patch(discounts: DataFrame, patch: DataFrame) -> DataFrame:
    """The catalogue with :func:`discount_patch` rows merged in: patched ids
    take the patch's values and ``modified_at`` = its ``changed_at``; new ids
    are inserted with ``created_at`` = their first accepted ``changed_at``."""
    stored = discounts.select(*DISCOUNT_COLUMNS).withColumn("_stored", F.lit(True))
    merged = stored.join(patch.select("discount_id", "_p", "_first_at"), "discount_id", "full")
    has_patch = F.col("_p").isNotNull()
    return merged.select(
        "discount_id",
        *[F.when(has_patch, F.col("_p")[c]).otherwise(F.col(c)).alias(c)
          for c in DISCOUNT_VALUES],
        F.when(F.col("_stored"), F.col("created_at")).otherwise(F.col("_first_at"))
        .alias("created_at"),
        F.when(has_patch, F.col("_p.changed_at")).otherwise(F.col("modified_at"))
        .alias("modified_at"),
    )


def upsert_discounts(discounts: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """Merge each discount's latest submitted row into the catalogue without
    rule checks: matched ids take every submitted column (NULL overwrites),
    new ids are inserted with ``created_at`` = ``as_of``."""
    submitted = (*DISCOUNT_VALUES, "modified_at")
    patch = changes.groupBy("discount_id").agg(
        F.max_by(F.struct(*submitted), "seq").alias("_p")
    )
    stored = discounts.select(*DISCOUNT_COLUMNS).withColumn("_stored", F.lit(True))
    merged = stored.join(patch, "discount_id", "full")
    has_patch = F.col("_p").isNotNull()
    return merged.select(
        "discount_id",
        *[F.when(has_patch, F.col("_p")[c]).otherwise(F.col(c)).alias(c)
          for c in DISCOUNT_VALUES],
        F.when(F.col("_stored"), F.col("created_at"))
        .otherwise(F.lit(as_of).cast("timestamp_ntz")).alias("created_at"),
        F.when(has_patch, F.col("_p.modified_at")).otherwise(F.col("modified_at"))
        .alias("modified_at"),
    )


# --- order audit ------------------------------------------------------------------

ORDER_COLUMNS = (
    "order_id", "status", "total_amount", "created_at", "modified_at", "user_id",
    "payment_det_id",
)
CHANGE_COLUMNS = (
    "seq", "changed_at", "order_id", "sets_status", "status", "sets_total", "total_amount",
)
LOG_COLUMNS = ("log_id", "seq", "order_id", "status", "msg", "reported")


def starting_orders(orders: DataFrame, named_by: DataFrame | None = None) -> DataFrame:
    """One row per ``order_id``: the stored row with the latest ``modified_at``
    (NULL earliest), then the greatest status (NULL lowest).

    A max over a struct whose leading fields are the tie-breakers; structs
    order NULL fields first, which is the rule wanted. Folded map-side, so a
    repeated order costs nothing extra.

    With ``named_by`` (any frame with an ``order_id`` column, such as a change
    feed) only the orders it names are built: the stored rows are narrowed by
    a semi-join before the aggregate, so a small feed is broadcast into the
    scan and the order table is never shuffled whole.
    """
    if named_by is not None:
        orders = orders.join(named_by.select("order_id"), "order_id", "left_semi")
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "modified_at", "status")]
    best = orders.groupBy("order_id").agg(
        F.max(F.struct("modified_at", "status", *rest)).alias("_row")
    )
    return best.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


# Sequence number of an order's starting row, below every change.
BEFORE_ALL = -(2 ** 63)


def classify_order_changes(start: DataFrame, changes: DataFrame,
                           width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Tag each distinct (seq, order_id) change: ``_kind`` is 'noop' (assigns
    nothing, whatever its order), 'unknown_order', 'null_status' (would leave
    the status NULL) or 'applied'. Adds the order's starting status and total.

    Starting rows travel along the sequence as if they were each order's first
    change, so a busy order needs no join that would gather all its changes.
    Only the rows of ``start`` that the changes name are used, so ``start`` may
    be narrowed to them (``starting_orders(orders, changes)``)."""
    c = changes.select(*CHANGE_COLUMNS).dropDuplicates(["seq", "order_id"])
    first = start.select(
        F.lit(BEFORE_ALL).alias("seq"), "order_id",
        F.struct("status", "total_amount").alias("_start"),
    )
    # The status can only be NULL before an order's first valid status
    # assignment (assigning NULL is refused).
    filled = last_assigned(
        c.unionByName(first, allowMissingColumns=True), ["order_id"], "seq",
        {"_row": F.col("_start"), "_set": F.when(F.col("sets_status"), F.col("status"))}, width,
    ).where(F.col("_start").isNull())
    tagged = filled.select(
        *c.columns, F.col("_row_through.status").alias("_start_status"),
        F.col("_row_through.total_amount").alias("_start_total"),
        F.col("_row_through").isNotNull().alias("_known"), "_set_through",
    )
    has_status = F.col("_start_status").isNotNull() | F.col("_set_through").isNotNull()
    kind = (
        F.when(~F.col("sets_status") & ~F.col("sets_total"), F.lit("noop"))
        .when(~F.col("_known"), F.lit("unknown_order"))
        .when(F.col("sets_status") & F.col("status").isNull(), F.lit("null_status"))
        .when(~has_status, F.lit("null_status"))
        .otherwise(F.lit("applied"))
    )
    return tagged.withColumn("_kind", kind).drop("_known", "_set_through")


def order_change_rejects(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that cannot be applied, with ``reason`` 'unknown_order' or
    'null_status'."""
    return rejected_changes(classify_order_changes(starting_orders(orders, changes), changes))


def replay_order_changes(start: DataFrame, changes: DataFrame,
                         width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Applied changes with the order's status and total before and after.

    Columns: seq, changed_at, order_id, old_status, new_status, old_total,
    new_total. ``start`` has one row per order.
    """
    return replay_classified(classify_order_changes(start, changes), width)


def replay_classified(tagged: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """:func:`replay_order_changes` from an already classified feed (the
    output of :func:`classify_order_changes`)."""
    tagged = tagged.where(F.col("_kind") == "applied")
    filled = last_assigned(
        tagged, ["order_id"], "seq",
        {
            "_st": F.when(F.col("sets_status"), F.col("status")),
            "_tot": F.when(F.col("sets_total"), F.struct(F.col("total_amount").alias("v"))),
        },
        width,
    )

    def total(fill: str) -> Column:
        return F.when(F.col(fill).isNotNull(), F.col(fill)["v"]).otherwise(
            F.col("_start_total")
        )

    return filled.select(
        "seq", "changed_at", "order_id",
        F.coalesce(F.col("_st_before"), F.col("_start_status")).alias("old_status"),
        F.coalesce(F.col("_st_through"), F.col("_start_status")).alias("new_status"),
        total("_tot_before").alias("old_total"),
        total("_tot_through").alias("new_total"),
    )


def audit_message(order_id: Column, old_status: Column, new_status: Column,
                  old_total: Column, new_total: Column) -> Column:
    """Audit text of one applied order update (comparisons are not NULL-safe:
    a value appearing from NULL is not a change)."""
    prefix = F.concat(F.lit("Order: "), order_id.cast("string"))
    return (
        F.when(_true(old_status != new_status),
               F.concat(prefix, F.lit(" changed status to: "), new_status))
        .when(_true(old_total != new_total),
              F.concat(prefix, F.lit(" changed total amount to: "),
                       shortest_decimal_text(new_total)))
        .otherwise(F.concat(prefix, F.lit(" was updated without a change")))
    )


def audit_rows(replayed: DataFrame) -> DataFrame:
    """Log rows (without ``log_id``) of replayed changes."""
    return replayed.select(
        "seq", "order_id", F.col("new_status").alias("status"),
        audit_message(F.col("order_id"), F.col("old_status"), F.col("new_status"),
                      F.col("old_total"), F.col("new_total")).alias("msg"),
        F.col("changed_at").alias("reported"),
    )


def number_log_rows(rows: DataFrame, order_log: DataFrame,
                    width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Give new log rows ``log_id`` = max stored id + rank by (seq, order_id)."""
    start = order_log.agg(F.coalesce(F.max("log_id"), F.lit(0)) + 1).scalar()
    numbered = consecutive_ids(
        rows, [F.col("seq"), F.col("order_id")], numeric_bucket(F.col("seq"), width),
        "log_id", start,
    )
    return numbered.select(*LOG_COLUMNS)


def order_audit_log(orders: DataFrame, changes: DataFrame, order_log: DataFrame,
                    width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """New audit rows for every applied order update."""
    replayed = replay_order_changes(starting_orders(orders, changes), changes, width)
    return number_log_rows(audit_rows(replayed), order_log, width)


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Order snapshot after the feed: each order's starting row with status
    and total after its last applied change.

    The final values need no running fill: they are the status of the last
    applied status assignment and the total of the last applied total
    assignment, two per-order maxima.
    """
    return orders_after(orders, changes)


def orders_after(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Order snapshot after replaying the order feed ``feed``: the changes are
    classified against the orders they name only, then the last applied
    values are merged into every starting row."""
    tagged = classify_order_changes(starting_orders(orders, feed), feed)
    return snapshot_after(starting_orders(orders), tagged)


def rejected_changes(tagged: DataFrame) -> DataFrame:
    """Rejects of a classified feed: seq, order_id and ``reason``."""
    return tagged.where(F.col("_kind").isin("unknown_order", "null_status")).select(
        "seq", "order_id", F.col("_kind").alias("reason")
    )


def changed_order_state(tagged: DataFrame) -> DataFrame:
    """Status, total and last processed seq of every order with an applied or
    NULL-status change, from the classified feed alone (it carries each
    order's starting status and total)."""
    processed = tagged.where(F.col("_kind").isin("applied", "null_status"))
    applied = F.col("_kind") == "applied"
    last = processed.groupBy("order_id").agg(
        F.max_by("status", F.when(applied & F.col("sets_status"), F.col("seq"))).alias("_st"),
        F.max_by(F.struct(F.col("total_amount").alias("v")),
                 F.when(applied & F.col("sets_total"), F.col("seq"))).alias("_tot"),
        F.any_value("_start_status").alias("_start_status"),
        F.any_value("_start_total").alias("_start_total"),
        F.max("seq").alias("last_seq"),
    )
    return last.select(
        "order_id",
        F.coalesce(F.col("_st"), F.col("_start_status")).alias("status"),
        F.when(F.col("_tot").isNotNull(), F.col("_tot.v"))
        .otherwise(F.col("_start_total")).alias("total_amount"),
        "last_seq",
    )


def snapshot_after(start: DataFrame, tagged: DataFrame) -> DataFrame:
    applied = tagged.where(F.col("_kind") == "applied")
    last = applied.groupBy("order_id").agg(
        F.max_by("status", F.when(F.col("sets_status"), F.col("seq"))).alias("_st"),
        F.max_by(F.struct(F.col("total_amount").alias("v")),
                 F.when(F.col("sets_total"), F.col("seq"))).alias("_tot"),
    )
    return start.join(last, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("_st"), F.col("status")).alias("status"),
        F.when(F.col("_tot").isNotNull(), F.col("_tot.v"))
        .otherwise(F.col("total_amount")).alias("total_amount"),
        *ORDER_COLUMNS[3:],
    )


# --- payment propagation -----------------------------------------------------------

# Order status set by each new payment status; any other value blocks the order.
PAYMENT_TO_ORDER_STATUS = {
    "PAID": "IN_PREPARATION",
    "IN_PROGRESS": "IN_PROCESS",
    "UNPAID": "AWAIT_PAYMENT",
}
BLOCKED = "BLOCKED"


def order_status_for_payment(status: Column) -> Column:
    out = F.lit(BLOCKED)
    for payment, order in reversed(list(PAYMENT_TO_ORDER_STATUS.items())):
        out = F.when(status == payment, F.lit(order)).otherwise(out)
    return out


def order_links(orders: DataFrame) -> DataFrame:
    """(payment_det_id, order_id) pairs of the orders' payment links. A
    repeated order row repeats its pair; consumers deduplicate after joining,
    so the whole order table is never deduplicated."""
    return (
        orders.where(F.col("payment_det_id").isNotNull())
        .select("payment_det_id", "order_id")
    )


def caused_order_updates(changes: DataFrame, stored: DataFrame, links: DataFrame,
                         width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Order status updates from payment ``changes`` (seq, changed_at,
    payment_det_id, status), given each payment's status before the first of
    them in ``stored`` (payment_det_id, _stored_status): a change of a stored
    payment propagates unless the payment's previous status is PAID."""
    # Previous statuses are filled in before the payments are joined: after the
    # join, all changes of a busy payment would lie in one task.
    filled = last_assigned(changes, ["payment_det_id"], "seq", {"_ps": F.col("status")}, width)
    previous = F.coalesce(F.col("_ps_before"), F.col("_stored_status"))
    firing = filled.join(stored, "payment_det_id").where(~previous.eqNullSafe(F.lit("PAID")))
    # Join first, then drop the copies that repeated links make: every output
    # column is fixed by (seq, order_id). Only matched links are shuffled for
    # the deduplication, and a small set of firing changes is broadcast.
    return firing.join(links, "payment_det_id").select(
        "seq", "changed_at", "order_id", order_status_for_payment(F.col("status")).alias("status")
    ).dropDuplicates(["seq", "order_id"])


def propagate_payment_status(payments: DataFrame, changes: DataFrame, orders: DataFrame,
                             width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Order status updates caused by payment status changes.

    A change propagates unless the payment's previous status (stored, or of
    its previous change) is exactly PAID; it reaches every order whose link
    names the payment. Columns: seq, changed_at, order_id, status.
    """
    distinct = changes.dropDuplicates(["seq"]).select(
        "seq", "changed_at", "payment_det_id", "status")
    stored = payments.select("payment_det_id", F.col("status").alias("_stored_status"))
    return caused_order_updates(distinct, stored, order_links(orders), width)


def payment_details_after_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Payment snapshot: each payment's status from its highest-``seq`` change."""
    latest = changes.groupBy("payment_det_id").agg(F.max_by("status", "seq").alias("_new"))
    return payments.join(latest, "payment_det_id", "left").select(
        "payment_det_id",
        F.coalesce(F.col("_new"), F.col("status")).alias("status"),
        "amount", "created_at", "modified_at", "order_id", "payment_id",
    )


def as_order_changes(caused: DataFrame) -> DataFrame:
    """Caused status updates in the order feed's shape (status only)."""
    return caused.select(
        "seq", "changed_at", "order_id", F.lit(True).alias("sets_status"), "status",
        F.lit(False).alias("sets_total"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"),
    )


def cascade_feed(payments: DataFrame, payment_changes: DataFrame, orders: DataFrame,
                 order_changes: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """The order feed merged with the order updates that payment changes
    cause (status only, at the payment change's seq and time)."""
    caused = as_order_changes(propagate_payment_status(payments, payment_changes, orders, width))
    direct = order_changes.select(*CHANGE_COLUMNS).dropDuplicates(["seq"])
    return direct.unionByName(caused)


def payment_cascade(payments: DataFrame, payment_changes: DataFrame, orders: DataFrame,
                    order_changes: DataFrame, order_log: DataFrame,
                    width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Audit rows of the whole chain: payment changes -> order updates ->
    audit messages, together with the direct order updates."""
    feed = cascade_feed(payments, payment_changes, orders, order_changes, width)
    replayed = replay_order_changes(starting_orders(orders, feed), feed, width)
    return number_log_rows(audit_rows(replayed), order_log, width)


def payment_cascade_orders(payments: DataFrame, payment_changes: DataFrame,
                           orders: DataFrame, order_changes: DataFrame,
                           width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Order snapshot after the full payment-to-order cascade."""
    return orders_after(orders, cascade_feed(payments, payment_changes, orders,
                                             order_changes, width))


def cascade_rejects(payments: DataFrame, payment_changes: DataFrame, orders: DataFrame,
                    order_changes: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Changes of the merged feed that cannot be applied, with their reason."""
    feed = cascade_feed(payments, payment_changes, orders, order_changes, width)
    return rejected_changes(classify_order_changes(starting_orders(orders, feed), feed))
