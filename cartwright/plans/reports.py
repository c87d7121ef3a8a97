"""Report jobs: read the shop tables under a folder and build one report.

Each function takes ``(spark, base)`` where ``base`` holds the tables as
``{name}.parquet``, and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import reports
from cartwright.sources.bundle import Tables


def user_order_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_order_summary(Tables(spark, base))


def approx_user_order_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_user_order_summary(Tables(spark, base))


def category_price_volume(spark: SparkSession, base: str, quantity_above: int = 5) -> DataFrame:
    return reports.category_price_volume(Tables(spark, base), quantity_above)


def product_sales(spark: SparkSession, base: str, quantity_above: int = 10) -> DataFrame:
    return reports.product_sales(Tables(spark, base), quantity_above)


def order_max_price(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_max_price(Tables(spark, base))


def order_max_price_all(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_max_price_all(Tables(spark, base))


def top_price_buyers(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_price_buyers(Tables(spark, base))


def users_above_avg_order(spark: SparkSession, base: str) -> DataFrame:
    return reports.users_above_avg_order(Tables(spark, base))


def discounted_products(spark: SparkSession, base: str, percent_above: int = 20) -> DataFrame:
    return reports.discounted_products(Tables(spark, base), percent_above)


def avg_paid_price(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_paid_price(Tables(spark, base))


def high_value_users(spark: SparkSession, base: str, min_orders: int = 10,
                     spend_above: int = 1000) -> DataFrame:
    return reports.high_value_users(Tables(spark, base), min_orders, spend_above)


def line_order_spend(spark: SparkSession, base: str) -> DataFrame:
    return reports.line_order_spend(Tables(spark, base))


def top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_products(Tables(spark, base), k)


def approx_top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.approx_top_products(Tables(spark, base), k)


def category_revenue(spark: SparkSession, base: str, status: str = "PAID") -> DataFrame:
    return reports.category_revenue(Tables(spark, base), status)


def payment_method_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_method_mix(Tables(spark, base))


def discount_usage(spark: SparkSession, base: str) -> DataFrame:
    return reports.discount_usage(Tables(spark, base))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return reports.products_bought_together(Tables(spark, base))


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_cube(Tables(spark, base))
