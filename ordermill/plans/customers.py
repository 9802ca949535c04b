"""Jobs joining clean orders to the customer change feed and the province list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import cleaning, customers
from ordermill.sources.tables import read_table


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_table(spark, data_dir, "order_feed"))


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_updates")


def customer_dim_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per customer, newest change winning."""
    return customers.current_profiles(_updates(spark, data_dir))


def customer_dim_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile history with validity intervals."""
    return customers.profile_history(_updates(spark, data_dir))


def orders_with_profile_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with the province and segment valid when each was created."""
    return customers.orders_with_profile_asof(
        _clean(spark, data_dir), customers.profile_history(_updates(spark, data_dir))
    )


def cancellation_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean orders cancelled per current segment."""
    return customers.cancellation_rate_by_segment(
        _clean(spark, data_dir), customers.current_profiles(_updates(spark, data_dir))
    )


def segment_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers per province and segment."""
    return customers.segment_revenue_by_province(
        _clean(spark, data_dir),
        customers.current_profiles(_updates(spark, data_dir)),
        read_table(spark, data_dir, "provinces"),
    )


def top_segment_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the segment with the highest revenue."""
    provinces = read_table(spark, data_dir, "provinces")
    by_province = customers.segment_revenue_by_province(
        _clean(spark, data_dir), customers.current_profiles(_updates(spark, data_dir)), provinces
    )
    return customers.top_segment_per_province(by_province, provinces)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose customer has no profile."""
    return customers.orphan_orders(_clean(spark, data_dir), _updates(spark, data_dir))


def customer_history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile history as it was known at any past moment."""
    return customers.profile_history_as_known(_updates(spark, data_dir))
