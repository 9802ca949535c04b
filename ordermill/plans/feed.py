"""Jobs over the drop feed loaded as one batch: dedup, validation, rejects, raw-line checks,
version history and the serving marts built from the clean orders.

The feed is one row per physical line (``file_name``, ``line_no``) with the seven order
fields as text. Every job here reads it whole and lets Spark prune the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleaning, history, marts, quality
from ordermill.sources.tables import read_table

FEED = "order_feed"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(feed_lines(spark, data_dir))


def dedup_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each order; ties go to the first line in file order."""
    return cleaning.latest_valid_versions(feed_lines(spark, data_dir)).select(
        *cleaning.FEED_COLUMNS, *cleaning.LINE_KEY
    )


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated order with the rules it breaks."""
    return cleaning.validated_orders(feed_lines(spark, data_dir)).select(
        *cleaning.FEED_COLUMNS, *cleaning.LINE_KEY, "reasons", "is_dirty"
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fact rows of a whole-feed load."""
    return _clean(spark, data_dir)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects of a whole-feed load, bad-cursor lines included, with reasons."""
    return cleaning.rejected_orders(feed_lines(spark, data_dir)).select(
        *cleaning.LINE_KEY, *cleaning.FEED_COLUMNS, "reasons"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per rule; a row with two reasons counts under both."""
    return quality.reason_counts(cleaning.rejected_orders(feed_lines(spark, data_dir)))


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: distinct lines delivered, rejects traced to it, and their share."""
    lines = feed_lines(spark, data_dir)
    return quality.rejects_by_file(lines, cleaning.rejected_orders(lines))


def sample_rejects_for_review(spark: SparkSession, data_dir: str, k: int = 20, seed: int | None = None) -> DataFrame:
    """Up to ``k`` uniformly drawn rejects per rule, for manual review."""
    return quality.sample_per_reason(cleaning.rejected_orders(feed_lines(spark, data_dir)), k, seed)


def incremental_filter_since(spark: SparkSession, data_dir: str, watermark: str = "2026-06-30 23:59:59") -> DataFrame:
    """Distinct lines whose valid cursor is strictly after ``watermark``."""
    lines = cleaning.with_cursor(feed_lines(spark, data_dir).select("file_name", "line_no", "order_id", "updated_at"))
    newer = lines.where(F.col("cursor") > F.lit(watermark).cast("timestamp_ntz"))
    return cleaning.distinct_lines(newer).select("file_name", "line_no", "order_id", "cursor")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark a whole-feed load would store, and how many valid lines it covers."""
    lines = cleaning.with_cursor(feed_lines(spark, data_dir).select(*cleaning.LINE_KEY, "updated_at"))
    valid = cleaning.distinct_lines(lines.where(F.col("cursor").isNotNull()).select(*cleaning.LINE_KEY, "cursor"))
    return valid.agg(F.max("cursor").alias("watermark"), F.count(F.lit(1)).cast("bigint").alias("lines_counted"))


def monitor_freshness(spark: SparkSession, data_dir: str, watermark: str = "2026-12-15 00:00:00") -> DataFrame:
    """Stored watermark beside the newest raw change, with the count of lines still waiting."""
    lines = cleaning.with_cursor(feed_lines(spark, data_dir).select(*cleaning.LINE_KEY, "updated_at"))
    return quality.freshness(lines, watermark)


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery date, lines a daily incremental load would skip as late."""
    return quality.late_arrivals(feed_lines(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: lines holding null, '' or 'N/A'."""
    return quality.missing_value_profile(feed_lines(spark, data_dir))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored more than once, with their copy count."""
    return quality.redelivered(feed_lines(spark, data_dir).select(*cleaning.LINE_KEY))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines missing order_id, customer_id or amount; one row per missing column."""
    return quality.missing_columns(feed_lines(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values outside paid, cancelled and pending, with the lines carrying each."""
    return quality.unaccepted_values(feed_lines(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order versions (order_id, updated_at) stored more than once."""
    return quality.duplicate_keys(feed_lines(spark, data_dir).select("order_id", "updated_at"), ["order_id", "updated_at"])


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each order, numbered in change order."""
    return history.version_history(feed_lines(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the status moves from one value to another between versions."""
    return history.status_transitions(history.version_history(feed_lines(spark, data_dir)))


def order_time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order that reached paid: time from first version to first paid version."""
    return history.time_to_payment(history.version_history(feed_lines(spark, data_dir)))


def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order count and revenue over clean orders, ascending by date."""
    return marts.sort_by_date(marts.daily_summary(_clean(spark, data_dir)))


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day order count and revenue for every calendar day."""
    return marts.rolling_revenue(marts.daily_summary(_clean(spark, data_dir)), 7)


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue against the calendar day before."""
    return marts.day_over_day(marts.daily_summary(_clean(spark, data_dir)))


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month rows, a subtotal per year and a grand total."""
    return marts.monthly_rollup(_clean(spark, data_dir))


def channel_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day and sales channel."""
    return marts.grouped_revenue(_clean(spark, data_dir), ["order_date", "channel"])


def status_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day and order status."""
    return marts.grouped_revenue(_clean(spark, data_dir), ["order_date", "status"], revenue_name="amount")


def customer_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, revenue, first and last order date."""
    return marts.customer_lifetime(_clean(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked."""
    return marts.top_customers(marts.customer_lifetime(_clean(spark, data_dir)), k)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with a clean order."""
    return marts.dim_customers(_clean(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-order cohorts and their activity in later months."""
    return marts.cohort_retention(_clean(spark, data_dir))


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact order count and estimated distinct customers."""
    return marts.approx_daily_customers(_clean(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile order value."""
    return marts.approx_value_quantiles(_clean(spark, data_dir))
