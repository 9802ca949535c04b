"""Jobs over the payment provider's attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import cleaning, history, payments
from ordermill.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_table(spark, data_dir, "order_feed"))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and method: attempts, successes, captured money and failure rate."""
    return payments.method_mix(_payments(spark, data_dir))


def payment_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose payments disagree with their status."""
    return payments.order_mismatches(_clean(spark, data_dir), _payments(spark, data_dir))


def payments_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments naming an order never seen in the feed."""
    return payments.payments_without_order(_payments(spark, data_dir), read_table(spark, data_dir, "order_feed"))


def daily_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: paid revenue against money captured."""
    return payments.daily_reconciliation(_clean(spark, data_dir), _payments(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge references reported on more than one payment row."""
    return payments.duplicate_charges(_payments(spark, data_dir))


def payment_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and for how long each order's status disagreed with its payments."""
    return payments.status_conflicts(history.version_history(read_table(spark, data_dir, "order_feed")), _payments(spark, data_dir))
