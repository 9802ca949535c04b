"""Data-quality checks over raw lines and over the orders fact.

Each check returns the failing rows (or one summary row), so an empty result means the
check passed. Checks that share an input are computed in a single aggregate, so a suite
scans its input once.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.parsing import MISSING_SENTINELS, delivery_date, is_missing, parse_timestamp
from ordermill.operators.cleaning import FEED_COLUMNS, LINE_KEY, distinct_lines

ACCEPTED_STATUSES = ("paid", "cancelled", "pending")


def missing_columns(lines: DataFrame, required: Sequence[str] = ("order_id", "customer_id", "amount")) -> DataFrame:
    """One row per distinct line and per required column that is missing on it.

    The failed column names are built as an array and exploded, so the input is read once.
    """
    failed = F.array_compact(F.array(*[F.when(is_missing(c), F.lit(c)) for c in required]))
    return (
        distinct_lines(lines.select(*LINE_KEY, *required))
        .select(*LINE_KEY, F.explode(failed).alias("column_name"))
    )


def unaccepted_values(lines: DataFrame, column: str = "status", accepted: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact text), with the number of distinct
    lines carrying each."""
    return (
        distinct_lines(lines.select(*LINE_KEY, column))
        .where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row, with their counts; null is a value."""
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def redelivered(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lines stored more than once, with the number of stored copies."""
    return lines.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def missing_value_profile(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Per column: distinct lines, and how many hold null, exactly '' and exactly 'N/A'.

    All counts come from one aggregate over the distinct lines, then the single wide row
    is unpivoted to one row per column.
    """
    empty, na = MISSING_SENTINELS
    d = distinct_lines(lines.select(*LINE_KEY, *columns))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c) == empty).alias(f"{c}__empties"),
            F.count_if(F.col(c) == na).alias(f"{c}__na"),
        ]
    wide = d.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__empties").alias("empties"),
                    F.col(f"{c}__na").alias("na"),
                )
                for c in columns
            ]
        )
    )
    return wide.select("lines", stacked.alias("s")).select(
        "s.column_name", F.col("lines").cast("bigint"), F.col("s.nulls").cast("bigint").alias("nulls"),
        F.col("s.empties").cast("bigint").alias("empties"), F.col("s.na").cast("bigint").alias("na"),
    )


def grain(rows: DataFrame, key: str = "order_id", stage: str | None = None) -> DataFrame:
    """Row count beside the exact count of distinct non-null keys, and whether they agree."""
    out = rows.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("unique_orders")
    ).select(
        F.col("total_rows").cast("bigint"),
        F.col("unique_orders").cast("bigint"),
        (F.col("total_rows") == F.col("unique_orders")).alias("grain_ok"),
    )
    return out if stage is None else out.select(F.lit(stage).alias("stage"), "*")


def reconciliation(fact: DataFrame, serving: DataFrame) -> DataFrame:
    """The fact's revenue beside the serving table's total; equal, or both null, matches.

    Two one-row aggregates side by side; the cross join is of two single rows.
    """
    f = fact.agg(F.sum("amount").cast("decimal(28,2)").alias("fact_total"))
    s = serving.agg(F.sum("total_amount").cast("decimal(28,2)").alias("serving_total"))
    return f.crossJoin(s).select(
        "fact_total", "serving_total", F.col("fact_total").eqNullSafe(F.col("serving_total")).alias("matches")
    )


def table_parity(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of each side missing from the other, as multisets, tagged with their side."""
    return (
        left.exceptAll(right).select(F.lit("left_only").alias("side"), "*")
        .unionByName(right.exceptAll(left).select(F.lit("right_only").alias("side"), "*"))
    )


def fact_check_suite(fact: DataFrame, serving: DataFrame, accepted: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """All fact checks as one row each: (check_name, failures, passed).

    The per-row checks and the grain come from one pass over the fact; duplicate keys and
    accepted values need one more grouping each, and reconciliation a one-row aggregate of
    the serving table.
    """
    per_row = fact.agg(
        F.count_if(F.col("order_id").isNull()).alias("not_null_order_id"),
        F.count_if(F.col("customer_id").isNull()).alias("not_null_customer_id"),
        F.count_if(F.col("amount").isNull()).alias("not_null_amount"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("grain"),
        F.sum("amount").cast("decimal(28,2)").alias("fact_total"),
    )
    dups = duplicate_keys(fact.select("order_id").where(F.col("order_id").isNotNull()), ["order_id"]).agg(
        F.count(F.lit(1)).alias("duplicate_keys")
    )
    bad = (
        fact.where(F.col("status").isNotNull() & ~F.col("status").isin(*accepted))
        .select("status").distinct().agg(F.count(F.lit(1)).alias("accepted_status"))
    )
    total = serving.agg(F.sum("total_amount").cast("decimal(28,2)").alias("serving_total"))
    wide = per_row.crossJoin(dups).crossJoin(bad).crossJoin(total).withColumn(
        "reconciliation", F.when(F.col("fact_total").eqNullSafe(F.col("serving_total")), 0).otherwise(1)
    )
    names = ["not_null_order_id", "not_null_customer_id", "not_null_amount", "duplicate_keys",
             "accepted_status", "grain", "reconciliation"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failures")) for n in names])
    )
    return wide.select(stacked.alias("s")).select("s.check_name", "s.failures").withColumn(
        "passed", F.col("failures") == 0
    )


def reason_counts(rejects: DataFrame) -> DataFrame:
    """Per reason that occurs: how many rejected rows carry it."""
    return (
        rejects.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def rejects_by_file(lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per file: distinct lines, rejects traced to it and their share (0 when none)."""
    per_file = distinct_lines(lines.select(*LINE_KEY)).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    rejected = rejects.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("rejected"))
    return per_file.join(rejected, "file_name", "left").select(
        "file_name",
        "lines",
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        (F.coalesce(F.col("rejected"), F.lit(0)) / F.col("lines")).cast("double").alias("reject_share"),
    )


def sample_per_reason(rejects: DataFrame, k: int = 20, seed: int | None = None) -> DataFrame:
    """``min(k, n)`` rejects per reason, every row equally likely.

    Each (reason, line) gets a pseudo-random key from a seeded hash of its identity, so a
    recomputed task draws the same keys. ``row_number() <= k`` plans with a group limit
    on the map side, so at most ``k`` rows per reason and task are shuffled.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    exploded = rejects.select(
        F.explode("reasons").alias("reason"), "file_name", "line_no", "order_id", "reasons"
    ).withColumn("_key", F.xxhash64(F.lit(seed), "reason", *LINE_KEY))
    w = Window.partitionBy("reason").orderBy("_key", *LINE_KEY)
    return (
        exploded.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("reason", "file_name", "line_no", "order_id", "reasons")
    )


def freshness(lines_with_cursor: DataFrame, watermark: str) -> DataFrame:
    """Stored watermark, the newest valid cursor and distinct lines strictly after it."""
    wm = F.lit(watermark).cast("timestamp_ntz")
    valid = distinct_lines(lines_with_cursor.where(F.col("cursor").isNotNull()).select(*LINE_KEY, "cursor"))
    return valid.agg(
        F.max("cursor").alias("source_max"), F.count_if(F.col("cursor") > wm).cast("bigint").alias("pending_lines")
    ).select(wm.alias("watermark"), "source_max", "pending_lines", (F.col("pending_lines") > 0).alias("is_stale"))


def watermark_before_each_date(valid_lines: DataFrame) -> DataFrame:
    """Per delivery date: the greatest valid cursor among lines delivered on earlier dates.

    The per-date maxima are one row per delivery date (bounded by the calendar, not by the
    data), so the running maximum over them is a small single-partition window.
    """
    per_date = valid_lines.groupBy("delivery_date").agg(F.max("cursor").alias("_day_max"))
    w = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    return per_date.select("delivery_date", F.max("_day_max").over(w).alias("watermark_before"))


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per delivery date, distinct lines whose valid cursor is at or below the watermark the
    earlier deliveries left, the oldest such cursor and the lag behind that watermark."""
    valid = lines.select(*LINE_KEY, delivery_date("file_name").alias("delivery_date"), parse_timestamp("updated_at").alias("cursor"))
    valid = valid.where(F.col("cursor").isNotNull())
    # One row per delivery date, so lines are judged where they are read; only late ones are shuffled.
    before = F.broadcast(watermark_before_each_date(valid))
    late = distinct_lines(valid.join(before, "delivery_date").where(F.col("cursor") <= F.col("watermark_before")))
    return late.groupBy("delivery_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_lines"),
        F.min("cursor").alias("oldest_late_cursor"),
        F.max("watermark_before").alias("_wm"),
    ).select(
        "delivery_date",
        "late_lines",
        "oldest_late_cursor",
        F.timestamp_diff("SECOND", F.col("oldest_late_cursor"), F.col("_wm")).cast("bigint").alias("max_lag_seconds"),
    )
