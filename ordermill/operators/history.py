"""How orders move: every delivered version in change order, and what follows from it.

Versions are partitioned by ``order_id``; an order has a handful of versions, so each
window partition is small even when a customer or a day is hot. Only lines without an order id
are many, and those are partitioned by day as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.parsing import is_missing
from ordermill.operators.cleaning import FILE_ORDER, distinct_lines, with_cursor


def version_history(lines: DataFrame) -> DataFrame:
    """One row per distinct line with a valid cursor, numbered per order by cursor, then
    file order; ``prev_status`` is the status of the version before and ``is_latest`` marks
    the version that deduplication keeps.

    Lines without an order id form one "order" that grows with the feed. They are numbered day by day;
    a table with one row per day then tells each day where to start and what came before it.
    """
    versions = with_cursor(distinct_lines(lines.select("order_id", "status", "updated_at", *FILE_ORDER)))
    versions = versions.where(F.col("cursor").isNotNull()).withColumn("_day", F.when(is_missing("order_id"), F.to_date("cursor")))
    place = F.struct("cursor", *FILE_ORDER)
    days = versions.where(F.col("_day").isNotNull()).groupBy("order_id", "_day").agg(F.count(F.lit(1)).alias("n"), F.max_by(F.struct("status"), place).alias("last"))
    by_day = Window.partitionBy("order_id").orderBy("_day")
    days = F.broadcast(
        days.select(
            F.col("order_id").alias("_id"), F.col("_day").alias("_d"), F.lag("last").over(by_day)["status"].alias("_status_before"),
            F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"), F.lead("_day").over(by_day).isNotNull().alias("_continues"),
        )
    )
    order = [F.col("cursor").asc(), *[F.col(c).asc() for c in FILE_ORDER]]
    latest_first = [F.col("cursor").desc(), *[F.col(c).asc() for c in FILE_ORDER]]
    group = Window.partitionBy("order_id", "_day")
    number = F.row_number().over(group.orderBy(*order))
    numbered = versions.select(
        "order_id", "_day", number.alias("_no"), *FILE_ORDER, "status", "cursor",
        F.lag("status").over(group.orderBy(*order)).alias("_prev"), (F.row_number().over(group.orderBy(*latest_first)) == 1).alias("_last"),
    )
    return numbered.join(days, F.col("order_id").eqNullSafe(F.col("_id")) & (F.col("_day") == F.col("_d")), "left").select(
        "order_id",
        (F.col("_no") + F.coalesce("_before", F.lit(0))).cast("int").alias("version_no"),
        *FILE_ORDER,
        "status",
        F.col("cursor").alias("changed_at"),
        F.when(F.col("_no") == 1, F.col("_status_before")).otherwise(F.col("_prev")).alias("prev_status"),
        (F.col("_last") & ~F.coalesce("_continues", F.lit(False))).alias("is_latest"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count of each (from_status, to_status) pair between consecutive versions; null is a
    value of its own, so grouping keeps null groups apart from ''."""
    return (
        history.where(F.col("version_no") > 1)
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def time_to_payment(history: DataFrame, paid: str = "paid") -> DataFrame:
    """Per order that reached ``paid`` (exact text): first version time, first paid time,
    the seconds between and how many versions came strictly before the first paid one.

    The first paid time is spread to every version by an unordered window on ``order_id``,
    the partitioning the history already has, so the count of earlier versions is a plain
    conditional count in the same aggregation: no version list is gathered per order.
    """
    paid_at = F.min(F.when(F.col("status") == paid, F.col("changed_at"))).over(Window.partitionBy("order_id"))
    per_order = (
        history.withColumn("_paid_at", paid_at)
        .where(F.col("_paid_at").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("changed_at").alias("first_seen_at"),
            F.first("_paid_at").alias("paid_at"),
            F.count_if(F.col("changed_at") < F.col("_paid_at")).alias("_before"),
        )
    )
    return per_order.select(
        "order_id",
        "first_seen_at",
        "paid_at",
        F.timestamp_diff("SECOND", F.col("first_seen_at"), F.col("paid_at")).cast("bigint").alias("seconds_to_pay"),
        F.col("_before").cast("int").alias("versions_before_paid"),
    )
