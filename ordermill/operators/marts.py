"""Serving marts over clean, typed order rows.

Revenue sums stay in decimal, so totals are exact and do not depend on partitioning.
All statuses count, cancelled and pending included; days without an order have no row
unless a calendar is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "decimal(28,2)"


def daily_summary(orders: DataFrame, date_col: str = "order_date", amount_name: str = "total_amount") -> DataFrame:
    """Per day: order count and exact revenue. Partial and final hash aggregate."""
    return orders.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast(REVENUE).alias(amount_name)
    )


def sort_by_date(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Ascending by date, the serving order."""
    return df.orderBy(date_col)


def grouped_revenue(orders: DataFrame, keys, orders_name="orders", revenue_name="revenue") -> DataFrame:
    """Order count and exact revenue per group of ``keys``."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(orders_name), F.sum("amount").cast(REVENUE).alias(revenue_name)
    )


def calendar_days(daily: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every calendar date from the first to the last date of ``daily``.

    The range is derived from a one-row aggregate and exploded on an executor; it holds
    one row per calendar day, so it is bounded by the span of dates, not by data volume.
    """
    bounds = daily.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(date_col)
    )


def rolling_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day order count and revenue for every calendar day.

    Days without orders are filled with zeros first, so a row-based frame equals a
    calendar-based one. The day table is bounded by the calendar (a few thousand rows),
    which is why a single ordered window over it is acceptable.
    """
    cal = calendar_days(daily)
    filled = cal.join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("day_orders"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(REVENUE).alias("day_amount"),
    )
    w = Window.orderBy("order_date").rowsBetween(-(days - 1), 0)
    return filled.select(
        "order_date",
        "day_orders",
        "day_amount",
        F.sum("day_orders").over(w).cast("bigint").alias(f"orders_{days}d"),
        F.sum("day_amount").over(w).cast("decimal(38,2)").alias(f"amount_{days}d"),
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each day's revenue against the calendar day before (a gap is not bridged)."""
    prev = daily.select(
        F.date_add("order_date", 1).alias("order_date"), F.col("total_amount").alias("prev_amount")
    )
    change = (F.col("total_amount") - F.col("prev_amount")).cast("decimal(29,2)")
    return daily.select("order_date", "total_amount").join(prev, "order_date", "left").select(
        "order_date",
        "total_amount",
        "prev_amount",
        change.alias("change"),
        F.when(F.col("prev_amount") != 0, change.cast("double") / F.col("prev_amount").cast("double")).alias(
            "change_ratio"
        ),
    )


def monthly_rollup(orders: DataFrame) -> DataFrame:
    """Month rows, a subtotal per year and a grand total, from one ``ROLLUP`` aggregate."""
    agg = (
        orders.withColumn("year", F.year("order_date"))
        .withColumn("month", F.month("order_date"))
        .rollup("year", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast(REVENUE).alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return agg.select(
        level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"), "orders", "revenue"
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, first and last order date. Partial aggregation
    keeps a hot customer (a guest account) from overloading one task."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(REVENUE).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers(lifetime: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties to the smaller customer_id.

    ``orderBy().limit(k)`` plans as a ``TakeOrderedAndProject``: each task keeps its own
    top k and only those reach the final merge, so no global sort of all customers.
    """
    top = lifetime.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "orders", "revenue")


def dim_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers having an order, exact text."""
    return orders.select("customer_id").distinct()


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month and how many order again k months later.

    Customer-months are deduplicated first (partial aggregation), the cohort month joins
    back per customer, and the cohort sizes are a small per-month table.
    """
    cm = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = cm.join(first, "customer_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    active = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact order count and a HyperLogLog++ estimate of distinct customers."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
    )


def approx_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: order count and approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), with
    rank error at most n / accuracy; it returns one of the group's own values.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "order_date",
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def revenue_restatements(staging: DataFrame) -> DataFrame:
    """Every change of a day's order count or revenue by a daily run that merged its rows into the fact.

    A staging row enters the fact if its ``updated_at`` is greater than that of all earlier rows of its
    order. It adds to its own day and takes the row it replaces away from that row's day. These signed
    changes are summed per day and run, so no fact is rebuilt per run; a running sum gives the totals.
    """
    by_batch = Window.partitionBy("order_id").orderBy("batch_id")
    so_far = F.max("updated_at").over(by_batch.rowsBetween(Window.unboundedPreceding, -1))
    entered = staging.withColumn("_before", so_far).where(F.col("_before").isNull() | (F.col("updated_at") > F.col("_before")))
    run = [F.col("batch_id").alias("batch_id"), F.col("batch_date").alias("delivery_date")]
    part = lambda day, amount, sign: F.struct(day.alias("order_date"), F.lit(sign).alias("n"), (sign * amount).cast(REVENUE).alias("amount"))
    replaced = F.lag(F.struct("order_date", "amount")).over(by_batch)
    changes = (
        entered.withColumn("_old", replaced)
        .select(*run, F.explode(F.array(part(F.col("order_date"), F.col("amount"), 1), part(F.col("_old.order_date"), F.col("_old.amount"), -1))).alias("c"))
        .where("c.order_date IS NOT NULL")
    )
    per_run = (
        changes.groupBy("c.order_date", "batch_id", "delivery_date")
        .agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("change"))
        .where((F.col("n") != 0) | (F.col("change") != 0))
    )
    # One row per day and run that touched it: bounded by the calendar.
    by_run = Window.partitionBy("order_date").orderBy("batch_id")
    return per_run.select(
        "order_date",
        F.row_number().over(by_run).alias("revision"),
        "delivery_date",
        F.sum("n").over(by_run).alias("count"),
        F.sum("change").over(by_run).cast(REVENUE).alias("total_amount"),
        F.col("change").cast("decimal(29,2)").alias("change"),
    )


def compare_daily(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Two daily summaries side by side per date present on either side (a missing side is
    zero orders and 0.00), with the differences left minus right."""
    l = left.select("order_date", F.col("count").alias("_lc"), F.col("total_amount").alias("_la"))
    r = right.select("order_date", F.col("count").alias("_rc"), F.col("total_amount").alias("_ra"))
    j = l.join(r, "order_date", "full_outer")
    lc, la = F.coalesce("_lc", F.lit(0)).cast("bigint"), F.coalesce("_la", F.lit(0)).cast(REVENUE)
    rc, ra = F.coalesce("_rc", F.lit(0)).cast("bigint"), F.coalesce("_ra", F.lit(0)).cast(REVENUE)
    return j.select(
        "order_date",
        lc.alias(f"{left_name}_orders"),
        la.alias(f"{left_name}_amount"),
        rc.alias(f"{right_name}_orders"),
        ra.alias(f"{right_name}_amount"),
        (lc - rc).cast("bigint").alias("gap_orders"),
        (la - ra).cast("decimal(29,2)").alias("gap_amount"),
    )
