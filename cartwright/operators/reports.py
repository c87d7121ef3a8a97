"""Sales and customer reports over the shop tables.

Every report takes a ``db`` mapping of table name to DataFrame. Plans follow
three rules that keep them fast on very large tables:

* order lines are aggregated per product (or per order) *before* they meet
  the catalogue, so the hot product is folded map-side instead of arriving in
  one join task;
* rows whose join key is NULL are spread over all partitions, since NULL keys
  never match but would all hash to one;
* means are computed exactly from integer sums and counts, never as doubles.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.joins import left_join_nullable
from cartwright.functions.numeric import round_ratio
from cartwright.operators.rules import starting_orders

DB = Mapping[str, DataFrame]


def _lines_with_product(db: DB) -> DataFrame:
    return db["order_lines"].where(F.col("product_id").isNotNull())


#: Tables of :func:`fold_lines`, :func:`units_per_product` and :func:`max_price_per_order`
#: that a job may store in ``db`` for several reports.
ORDER_PRODUCTS, PRODUCT_UNITS, ORDER_PRICES = "order_products", "product_units", "order_prices"


def fold_lines(lines: DataFrame) -> DataFrame:
    """Number of lines and units per order and product (NULL for none)."""
    return lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"))


def _sold(db: DB) -> DataFrame:
    """Rows whose ``n_lines`` and ``units`` add up to those of the order lines:
    the folded lines where a job stored them, else the lines themselves."""
    if ORDER_PRODUCTS in db:
        return db[ORDER_PRODUCTS]
    return db["order_lines"].select(
        "order_id", "product_id", F.lit(1).alias("n_lines"), F.col("quantity").alias("units"))


def units_per_product(db: DB) -> DataFrame:
    """Number of lines and units per product; lines without a product form one NULL group."""
    if PRODUCT_UNITS in db:
        return db[PRODUCT_UNITS]
    return _sold(db).groupBy("product_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"))


def _bought_pairs(db: DB) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the lines that name a product."""
    pairs = _sold(db).where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return pairs if ORDER_PRODUCTS in db else pairs.distinct()


def _payments_per_order(db: DB) -> DataFrame:
    """Per order id: summed payment amount and number of payment rows."""
    return db["payment_details"].groupBy("order_id").agg(
        F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_n_payments")
    )


def max_price_per_order(db: DB) -> DataFrame:
    """Per order id: the highest catalogue price among its lines' known products."""
    if ORDER_PRICES in db:
        return db[ORDER_PRICES]
    return (
        _bought_pairs(db).join(db["products"].select("product_id", "price"), "product_id")
        .groupBy("order_id")
        .agg(F.max("price").alias("max_price"))
    )


def _with_owner(db: DB, per_order: DataFrame) -> DataFrame:
    """Rows of ``per_order`` for every distinct (order_id, user_id) pair whose owner
    is a stored account. Orders come first: only those that are left meet the accounts."""
    orders = (
        db["shop_orders"].where(F.col("user_id").isNotNull())
        .select("order_id", "user_id").distinct()
    )
    return orders.join(per_order, "order_id").join(
        db["shop_users"].select("user_id"), "user_id", "left_semi")


def user_order_summary(db: DB) -> DataFrame:
    """Per account: distinct orders that have a payment row, and the summed
    amounts of all matching (order row, payment row) pairs.

    Payments are summed per order first; orders are then folded per
    (user, order) and per user, and only the per-user result meets the
    account table, so the reseller account with many orders is combined
    map-side rather than in one join task.
    """
    matched = (
        db["shop_orders"].where(F.col("user_id").isNotNull())
        .select("order_id", "user_id")
        .join(_payments_per_order(db), "order_id")
    )
    per_order = matched.groupBy("user_id", "order_id").agg(F.sum("_paid").alias("_paid"))
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("_paid").alias("total_amount"),
    )
    return per_user.join(db["shop_users"].select("user_id"), "user_id", "left_semi")


def approx_user_order_summary(db: DB, log_size: int = 12) -> DataFrame:
    """As :func:`user_order_summary`, but the order count is estimated from a
    HyperLogLog sketch of ``2 ** log_size`` registers (about 1.6 % standard
    error at 12), so one aggregation pass replaces the exact distinct count's
    extra shuffle. Sketches of accounts with few orders stay small."""
    matched = (
        db["shop_orders"].where(F.col("user_id").isNotNull())
        .select("order_id", "user_id")
        .join(_payments_per_order(db), "order_id")
    )
    per_user = matched.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_size)).cast("double")
        .alias("num_orders_approx"),
        F.sum("_paid").alias("total_amount"),
    )
    return per_user.join(db["shop_users"].select("user_id"), "user_id", "left_semi")


def category_price_volume(db: DB, quantity_above: int = 5) -> DataFrame:
    """Per category text: mean catalogue price over sold line rows (exact,
    2 places) and units sold, for categories selling more than
    ``quantity_above`` units."""
    per_product = units_per_product(db).where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("n_lines").alias("_lines"), F.col("units").alias("_units"))
    matched = per_product.join(
        db["products"].select("product_id", "price", "category"), "product_id"
    )
    per_category = matched.groupBy("category").agg(
        F.sum(F.col("price") * F.col("_lines")).alias("_price_sum"),
        F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("total_quantity"),
    )
    return per_category.where(F.col("total_quantity") > quantity_above).select(
        "category",
        round_ratio(F.col("_price_sum"), F.col("_lines"), 2).alias("avg_price"),
        "total_quantity",
    )


def product_sales(db: DB, quantity_above: int = 10) -> DataFrame:
    """Units and value per catalogue product, with all lines of unknown or
    missing products as one NULL group, sorted by product id (NULL last)."""
    per_product = units_per_product(db).select("product_id", F.col("units").alias("_units"))
    catalogue = db["products"].select(
        "product_id", F.col("product_id").alias("_pid"), "description", "price"
    )
    matched = left_join_nullable(per_product, catalogue, "product_id")
    grouped = matched.groupBy("_pid", "description").agg(
        F.sum("_units").alias("total_quantity"),
        F.sum(F.col("_units") * F.col("price")).alias("total_sales"),
    )
    return (
        grouped.where(F.col("total_quantity") > quantity_above)
        .select(F.col("_pid").alias("product_id"), "description", "total_quantity",
                "total_sales")
        .orderBy(F.asc_nulls_last("product_id"), F.asc_nulls_last("description"))
    )


def order_max_price(db: DB) -> DataFrame:
    """Highest catalogue price per (order, known owner), for orders with at
    least one line of a known product, sorted by order id."""
    return (
        _with_owner(db, max_price_per_order(db))
        .select("order_id", "user_id", "max_price")
        .orderBy("order_id", "user_id")
    )


def order_max_price_all(db: DB) -> DataFrame:
    """Every stored order row with the highest price among its lines' known
    products (NULL when there is none)."""
    return db["shop_orders"].select("order_id", "user_id").join(
        max_price_per_order(db), "order_id", "left"
    ).select(
        "order_id", "user_id", F.col("max_price").alias("most_expensive_product_price")
    )


def top_price_buyers(db: DB) -> DataFrame:
    """(account, order) once per distinct top-priced product in the order.

    The few products at the catalogue's highest price are found first; only
    their lines are joined further.
    """
    products = db["products"]
    top = products.agg(F.max("price")).scalar()
    top_products_ = products.where(F.col("price") == top).select("product_id")
    sold = _sold(db).select("order_id", "product_id")
    pairs = sold.join(top_products_, "product_id", "left_semi").distinct()
    return _with_owner(db, pairs).select("user_id", "order_id")


def users_above_avg_order(db: DB) -> DataFrame:
    """Owners whose summed order totals exceed the mean single-order total.

    The comparison ``sum > total / count`` is made as
    ``sum * count > total`` on decimals, so it is exact.
    """
    return _users_above_average(db["shop_orders"])


def _users_above_average(orders: DataFrame) -> DataFrame:
    priced = orders.where(F.col("total_amount").isNotNull())
    stats = priced.agg(
        F.struct(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    ).scalar()
    per_user = (
        priced.where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.sum("total_amount").alias("_sum"))
    )
    lhs = F.col("_sum").cast("decimal(38,2)") * stats.getField("n").cast("decimal(18,0)")
    return per_user.where(lhs > stats.getField("s")).select("user_id")


def discounted_products(db: DB, percent_above: int = 20) -> DataFrame:
    """One row per (product, line, link, discount) match whose discount
    percentage exceeds ``percent_above``; duplicates are kept."""
    qualifying = db["discounts"].where(F.col("percent_value") > percent_above).select(
        "discount_id", "percent_value"
    )
    links = db["line_discounts"].join(qualifying, "discount_id").select(
        F.col("orderproduct_id").alias("order_product_id"), "percent_value"
    )
    lines = _lines_with_product(db).select("order_product_id", "product_id")
    return (
        lines.join(links, "order_product_id")
        .join(db["products"].select("product_id", "price", "description", "category"),
              "product_id")
        .select("product_id", "price", "description", "category", "percent_value")
    )


@F.pandas_udf(T.DecimalType(38, 2))
def _exact_mean_of_ratios(terms: pd.Series) -> pd.Series:
    """Mean of ratios from (quantity, summed amount, number of ratios) terms,
    as an exact fraction, rounded half away from zero to 2 places."""
    from decimal import Decimal

    out = []
    for group in terms:
        total = Fraction(0)
        count = 0
        for term in group if group is not None else ():
            if term["amount"] is None or not term["n"]:
                continue
            total += Fraction(int(term["amount"]), int(term["quantity"]))
            count += int(term["n"])
        if count == 0:
            out.append(None)
            continue
        scaled = total * 100 / count
        magnitude = abs(scaled)
        cents = magnitude.numerator * 2 + magnitude.denominator
        cents //= 2 * magnitude.denominator
        if scaled < 0:
            cents = -cents
        out.append(Decimal(cents).scaleb(-2))
    return pd.Series(out, dtype=object)


def avg_paid_price(db: DB) -> DataFrame:
    """Per catalogue product (NULL for unknown or missing products), the mean
    over (line, payment) pairs of payment amount / line quantity, exact and
    rounded to 2 places; NULL when no line of the group has a payment. A line
    of quantity 0 has no ratio and counts like a line without a payment.

    Lines are folded per (product, quantity): a group's ratios with the same
    quantity share one denominator, so their sum is (sum of amounts) /
    quantity. Only the short list of distinct quantities per product reaches
    the exact-fraction step.
    """
    amounts = [F.sum("amount").alias("amount"), F.sum("n").alias("n")]
    folded = (
        db["order_lines"].select("order_id", "product_id", "quantity")
        .join(_payments_per_order(db), "order_id", "left")
        .select("product_id", "quantity",
                F.when(F.col("quantity") != 0, F.col("_paid")).alias("amount"),
                F.col("_n_payments").alias("n"))
        .groupBy("product_id", "quantity").agg(*amounts)
    )
    catalogue = db["products"].select("product_id", F.col("product_id").alias("_pid"))
    # Lines of unknown and of missing products meet in one group.
    per_quantity = left_join_nullable(folded, catalogue, "product_id").groupBy(
        "_pid", "quantity").agg(*amounts)
    per_product = per_quantity.groupBy("_pid").agg(
        F.collect_list(F.struct("quantity", "amount", "n")).alias("_terms")
    )
    return per_product.select(
        F.col("_pid").alias("product_id"),
        _exact_mean_of_ratios("_terms").alias("avg_price"),
    )


def high_value_users(db: DB, min_orders: int = 10, spend_above: int = 1000) -> DataFrame:
    """Owners (the NULL owner included) with at least ``min_orders`` order rows
    after following each order's own payment link, or linked payments summing
    above ``spend_above``."""
    orders = db["shop_orders"].select("user_id", "payment_det_id")
    payments = db["payment_details"].select("payment_det_id", "amount")
    matched = left_join_nullable(orders, payments, "payment_det_id")
    per_user = matched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_spend")
    )
    return per_user.where(
        (F.col("_n") >= min_orders) | (F.col("_spend") > spend_above)
    ).select("user_id")


def line_order_spend(db: DB) -> DataFrame:
    """Each line with its product's description, its order row's stored total
    and the summed payments of that order."""
    spend = db["payment_details"].groupBy("order_id").agg(F.sum("amount").alias("total_spent"))
    orders = db["shop_orders"].select("order_id", "total_amount").join(spend, "order_id", "left")
    lines = left_join_nullable(
        db["order_lines"].select("order_id", "product_id"),
        db["products"].select("product_id", F.col("description").alias("product_name")),
        "product_id",
    )
    return lines.join(orders, "order_id", "left").select(
        "product_name", "total_amount", "total_spent"
    )


def payment_method_mix(db: DB) -> DataFrame:
    """Per payment type: the number of stored payments and their summed
    amount. Payments whose method is missing or unknown form one NULL group.
    Sorted by type, NULL last.

    Payments are first folded per method id (map-side, so a method used by a
    third of all payments costs nothing extra), and only those per-method sums
    meet the method table.
    """
    per_method = db["payment_details"].groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")
    )
    typed = left_join_nullable(
        per_method, db["payment_methods"].select("payment_id", "pay_type"), "payment_id"
    )
    return (
        typed.groupBy("pay_type")
        .agg(F.sum("_n").alias("n_payments"), F.sum("_amount").alias("total_amount"))
        .orderBy(F.asc_nulls_last("pay_type"))
    )


def discount_usage(db: DB) -> DataFrame:
    """Per catalogue discount: how many distinct stored order lines link to
    it, their units and their value at current catalogue prices (lines of
    unknown products add units but no value). Unused discounts show zeros.
    Sorted by discount id.

    Repeated links and copied line rows count once. Linked lines are folded
    per (discount, product) before they meet the catalogue, so neither a
    discount holding most links nor a best-selling product lands in one join
    task.
    """
    links = db["line_discounts"].select(
        F.col("orderproduct_id").alias("order_product_id"), "discount_id"
    ).distinct()
    lines = db["order_lines"].select(
        "order_product_id", "quantity", "product_id"
    ).dropDuplicates(["order_product_id"])
    per_product = links.join(lines, "order_product_id").groupBy(
        "discount_id", "product_id"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"))
    priced = left_join_nullable(
        per_product, db["products"].select("product_id", "price"), "product_id"
    )
    used = priced.groupBy("discount_id").agg(
        F.sum("_n").alias("_n"), F.sum("_units").alias("_units"),
        F.sum(F.col("_units") * F.col("price")).alias("_value"),
    )
    return (
        db["discounts"].select("discount_id", "discount_type")
        .join(used, "discount_id", "left")
        .select(
            "discount_id", "discount_type",
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.col("_value"), F.lit(0)).cast("long").alias("sales_value"),
        )
        .orderBy("discount_id")
    )


def top_products(db: DB, k: int = 10) -> DataFrame:
    """The ``k`` catalogue products with the most units sold (ties by lower
    id), highest first."""
    return (
        units_per_product(db).where(F.col("product_id").isNotNull())
        .join(db["products"].select("product_id", "description"), "product_id")
        .select("product_id", "description", F.col("units").alias("total_quantity"))
        .orderBy(F.desc("total_quantity"), F.asc("product_id"))
        .limit(k)
    )


def category_revenue(db: DB, status: str = "PAID") -> DataFrame:
    """Revenue per sold category counting only lines of orders in ``status``
    (exact text); 0 for categories sold only otherwise; by category.

    Orders are reduced to one row per id carrying how many stored rows it has
    and how many of them are in ``status`` (a repeated order row multiplies
    its lines), so the line join is many-to-one.
    """
    return _category_revenue(db["shop_orders"], db, status)


def _category_revenue(orders: DataFrame, db: DB, status: str) -> DataFrame:
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("status") == status, 1).otherwise(0)).alias("_in_status"),
    )
    per_product = (
        _sold(db).where(F.col("product_id").isNotNull())
        .join(per_order, "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("units") * F.col("_in_status")).alias("_units"))
    )
    return (
        per_product.join(db["products"].select("product_id", "price", "category"),
                         "product_id")
        .groupBy("category")
        .agg(F.sum(F.col("_units") * F.col("price")).alias("revenue"))
        .orderBy("category")
    )


def sales_cube(db: DB) -> DataFrame:
    """Orders, buyers, units and sales by month, category and status, with every
    subtotal; a dimension summed over is NULL and its ``all_`` flag is set.

    An order has one month and one status, so it is counted once per category and
    once for all of them. Buyers are folded per cell before they are counted, so
    no cell gathers its orders or accounts in one task.
    """
    orders = starting_orders(db["shop_orders"]).select(
        "order_id", F.trunc(F.col("created_at").cast("date"), "MM").alias("month"), "status", "user_id")
    sums = [F.sum("units").alias("units"), F.sum("sales").alias("sales")]
    per_category = (
        _lines_with_product(db).dropDuplicates(["order_product_id"])
        .join(db["products"].select("product_id", "price", "category"), "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("sales"))
    )
    folded = per_category.join(orders, "order_id").groupBy("month", "status", "category", "user_id").agg(
        F.count(F.lit(1)).alias("n_orders"), *sums).withColumn("all_categories", F.lit(False))
    whole = per_category.groupBy("order_id").agg(*sums).join(orders, "order_id").groupBy(
        "month", "status", "user_id").agg(F.count(F.lit(1)).alias("n_orders"), *sums).withColumns(
        {"all_categories": F.lit(True), "category": F.lit(None).cast("string")})
    fixed = ["all_categories", "category", "user_id"]
    per_buyer = folded.unionByName(whole).groupingSets(
        [[*fixed, *dims] for dims in (["month", "status"], ["month"], ["status"], [])],
        *fixed, "month", "status",
    ).agg((F.grouping("month") == 1).alias("all_months"), (F.grouping("status") == 1).alias("all_statuses"),
          F.sum("n_orders").alias("n_orders"), *sums)
    return per_buyer.groupBy(
        "all_months", "all_categories", "all_statuses", "month", "category", "status",
    ).agg(F.sum("n_orders").alias("n_orders"), F.count("user_id").alias("n_buyers"), *sums)


# --- approximate top products -------------------------------------------------

def _frequent_items(counters: int):
    """Per-partition Misra-Gries summary of units per product.

    Keeps at most ``counters`` products; each reduction subtracts the
    (counters+1)-th largest count from the kept ones and drops the rest, which
    undercounts a product by at most units/(counters+1) in all.
    """
    def reduce(acc: pd.Series) -> pd.Series:
        if len(acc) <= counters:
            return acc
        ordered = acc.sort_values(ascending=False, kind="stable")
        kept = ordered.iloc[:counters] - int(ordered.iloc[counters])
        return kept[kept > 0]

    def run(batches):
        acc = pd.Series(dtype="int64")
        for batch in batches:
            part = batch.groupby("product_id")["quantity"].sum()
            acc = acc.add(part, fill_value=0).astype("int64")
            if len(acc) > 4 * counters:
                acc = reduce(acc)
        acc = reduce(acc)
        yield pd.DataFrame({"product_id": acc.index, "units": acc.values})

    return run


def approx_top_products(db: DB, k: int = 10, error: float = 0.001) -> DataFrame:
    """Best-selling products by units, with exact counts but a bounded error in
    which products are chosen.

    Each input partition ships only a fixed-size frequent-items summary
    instead of one partial sum per product, so the shuffle does not grow with
    the catalogue. A second pass over the lines counts the ``k`` chosen products
    alone. A product is missed only if it sold at most ``error`` / 2 of all units
    more than the last one chosen.
    """
    lines = _lines_with_product(db).select("product_id", "quantity")
    summary = lines.mapInPandas(_frequent_items(int(2 / error)), "product_id long, units long")
    chosen = (
        summary.groupBy("product_id").agg(F.sum("units").alias("units"))
        .join(db["products"].select("product_id"), "product_id", "left_semi")
        .orderBy(F.desc("units"), F.asc("product_id")).limit(k)
    )
    return (
        lines.join(F.broadcast(chosen.select("product_id")), "product_id")  # k rows
        .groupBy("product_id").agg(F.sum("quantity").alias("est_quantity"))
        .orderBy(F.desc("est_quantity"), F.asc("product_id"))
    )


# Products of one order that a single comparison of two blocks takes.
BASKET_BLOCK = 1000


def products_bought_together(db: DB, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of known products with at least one common order: how many orders
    hold both, and how many times more that is than chance (``lift``).

    Orders meet themselves on the order id. The products of a very large order
    are cut into blocks, and every two blocks meet in a key of their own.
    """
    baskets = _lines_with_product(db).select("order_id", "product_id").distinct().join(
        db["products"].select("product_id"), "product_id", "left_semi")
    blocks = baskets.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks")).where("_blocks > 1")
    cut = baskets.join(blocks, "order_id", "left").na.fill(1, ["_blocks"]).withColumn(
        "_own", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = cut.select("order_id", F.col("product_id").alias("product_a"),
                      F.col("_own").alias("_i"), others.alias("_j"))
    right = cut.select("order_id", F.col("product_id").alias("product_b"),
                       others.alias("_i"), F.col("_own").alias("_j"))
    pairs = left.join(right, ["order_id", "_i", "_j"]).where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_a")),
                   "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_b")),
              "product_b")
        .select("product_a", "product_b", "n_orders",
                (F.col("n_orders").cast("double") * orders / (F.col("_a").cast("double") * F.col("_b")))
                .alias("lift"))
    )
