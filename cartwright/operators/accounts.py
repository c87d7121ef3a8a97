"""What orders are worth, what was paid for them, how they moved from status to
status, which accounts come back, which are worth most and which belong together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.groups import connected_ids

MONEY = "decimal(38,2)"


def _valued_lines(db: Mapping[str, DataFrame]) -> DataFrame:
    """Stored lines of known products with their value at catalogue prices."""
    lines = db["order_lines"].where("product_id IS NOT NULL")
    return lines.join(db["products"].select("product_id", "price"), "product_id").select(
        "order_id", "order_product_id", (F.col("quantity") * F.col("price")).alias("value"))


def order_status_history(log: DataFrame) -> DataFrame:
    """Each order's status changes in order, with the time spent in each status.

    ``log`` holds audit messages; those about totals or without a change
    neither start nor end a status. The latest change has no end yet."""
    told = F.concat(F.lit("Order: "), F.col("order_id").cast("string"),
                    F.lit(" changed status to: "))
    in_time = Window.partitionBy("order_id").orderBy("reported", "log_id")
    changes = log.where(F.startswith("msg", told)).select(
        "order_id", F.row_number().over(in_time).cast("long").alias("position"), "log_id", "status",
        F.col("reported").alias("entered_at"), F.lead("reported").over(in_time).alias("left_at"))
    return changes.withColumn(
        "seconds_in_status", F.timestamp_diff("SECOND", "entered_at", "left_at"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """For each month of first orders, the share of its accounts that order
    again so many months later. Accounts are folded to their months first, so a
    busy account weighs no more than any other."""
    month = F.trunc(F.col("created_at").cast("date"), "MM")
    users = orders.where("user_id IS NOT NULL AND created_at IS NOT NULL").groupBy("user_id").agg(
        F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    later = users.select("cohort_month", F.explode("months").alias("month"))
    since = (12 * (F.year("month") - F.year("cohort_month"))
             + F.month("month") - F.month("cohort_month")).cast("int")
    counts = later.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_users"))
    cohort = F.max("n_users").over(Window.partitionBy("cohort_month"))  # all order in month 0
    return counts.withColumn("cohort_users", cohort).withColumn(
        "retention", F.col("n_users") / F.col("cohort_users"))


def net_order_totals(db: Mapping[str, DataFrame]) -> DataFrame:
    """Value of every order's lines, the discounts linked to them, and the rest.

    A discount takes off its percentage and its amount, once for each line it is
    linked to; together, discounts take off no more than the line's value."""
    def above_zero(column: str) -> Column:
        return F.sum(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)))

    off = (db["line_discounts"].distinct()
           .join(db["discounts"].select("discount_id", "percent_value", "amount"), "discount_id")
           .groupBy(F.col("orderproduct_id").alias("order_product_id"))
           .agg(above_zero("percent_value").alias("percent"), above_zero("amount").alias("amount")))
    value = F.col("value").cast("decimal(20,0)")
    taken = F.least(value * 100, value * F.coalesce("percent", F.lit(0))
                    + F.coalesce("amount", F.lit(0)) * 100).cast("decimal(28,0)")
    totals = (_valued_lines(db).join(off, "order_product_id", "left").groupBy("order_id").agg(
        F.sum(value).cast(MONEY).alias("gross_total"),
        (F.sum(taken) * F.expr("0.01BD")).cast(MONEY).alias("discount_total")))
    return db["shop_orders"].select("order_id").distinct().join(totals, "order_id", "left").select(
        "order_id", "gross_total", "discount_total",
        (F.col("gross_total") - F.col("discount_total")).cast(MONEY).alias("net_total"))


def payment_reconciliation(db: Mapping[str, DataFrame]) -> DataFrame:
    """Orders whose payments do not add up to the value of their lines: what is
    due, what was billed and what of it is paid."""
    value = _valued_lines(db).groupBy("order_id").agg(F.sum("value").alias("due"))
    due = db["shop_orders"].select("order_id").distinct().join(value, "order_id", "left")
    paid = F.when(F.col("status") == "PAID", F.col("amount")).otherwise(0)
    bills = db["payment_details"].groupBy("order_id").agg(
        F.sum("amount").alias("billed"), F.sum(paid).alias("paid"))
    return due.join(bills, "order_id", "full").where("NOT due <=> billed").select(
        "order_id", "due", "billed", F.coalesce("paid", F.lit(0)).alias("paid"),
        (F.coalesce("billed", F.lit(0)) - F.coalesce("due", F.lit(0))).alias("difference"))


def buying_accounts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per stored account with an order: its latest order's time, its number of
    orders and the sum of their payments."""
    orders = db["shop_orders"].where("user_id IS NOT NULL").groupBy("user_id", "order_id").agg(
        F.max("created_at").alias("at"))
    paid = db["payment_details"].groupBy("order_id").agg(F.sum("amount").alias("paid"))
    return orders.join(paid, "order_id", "left").groupBy("user_id").agg(
        F.max("at").alias("last_order_at"), F.count("order_id").alias("n_orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("spend"),
    ).join(db["shop_users"].select("user_id"), "user_id", "left_semi")


#: Ranges of values that are ranked apart from each other.
RANK_BINS = 200


def score_in_fifths(df: DataFrame, column: str, score: str) -> DataFrame:
    """``df`` with ``score``, from 1 to 5: one more than the fifths of all rows that
    have a lower value in ``column``, NULL being lowest.

    Rows are folded to their distinct values, which are counted through range by
    range. Only the four values at which the score rises are compared with rows.
    """
    everyone, known = df.agg(F.count(F.lit(1)), F.count(column)).first()
    steps = F.array(*(F.lit(i / RANK_BINS) for i in range(1, RANK_BINS)))
    bounds = df.agg(F.percentile_approx(column, steps, F.lit(10 * RANK_BINS))).scalar()

    def reached(limits: str, value: str) -> Column:
        return F.size(F.filter(limits, lambda limit: limit <= F.col(value)))

    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("bounds", bounds).select(
        "value", "n", reached("bounds", "value").alias("bin"))

    def before(order: str, *within: str) -> Column:
        rows = Window.partitionBy(*within).orderBy(order)
        return F.coalesce(F.sum("n").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    bins = values.groupBy("bin").agg(F.sum("n").alias("n")).select("bin", before("bin").alias("start"))
    lower = values.withColumn("inside", before("value", "bin")).join(bins, "bin").select(
        "value", (F.col("start") + F.col("inside") + (everyone - known)).alias("lower"))
    rises = lower.agg(F.array(*(
        F.min(F.when(5 * F.col("lower") >= fifth * everyone, F.col("value")))
        for fifth in range(1, 5)))).scalar()
    return df.withColumn("_rises", rises).withColumn(
        score, 1 + reached("_rises", column)).drop("_rises")


def customer_segments(accounts: DataFrame) -> DataFrame:
    """:func:`buying_accounts` with scores for how recently, how often and for how
    much each account ordered. Equal values get equal scores."""
    for column, score in (("last_order_at", "recency_score"), ("n_orders", "frequency_score"),
                          ("spend", "spend_score")):
        accounts = score_in_fifths(accounts, column, score)
    return accounts


def linked_accounts(methods: DataFrame) -> DataFrame:
    """Accounts that share a card or a bank account with others, directly or through
    others, with the smallest id and the size of their group.

    All holders of a number are linked to the first of them, so that a number with
    very many holders makes one link for each."""
    numbers = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("number"))
                        for kind in ("card_number", "account_num")))
    held = methods.where("user_id IS NOT NULL").select("user_id", F.inline(numbers)).where(
        "number <> ''").distinct()
    first = held.groupBy("kind", "number").agg(
        F.min("user_id").alias("a"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    found = connected_ids(held.join(first, ["kind", "number"]).select("a", F.col("user_id").alias("b")))
    groups = found.groupBy("root").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("n_accounts"))
    return found.join(groups, "root").select(F.col("id").alias("user_id"), "group_id", "n_accounts")
