"""Payment-provider attempts checked against orders.

Payments are reduced to one row per order before they meet the orders, so the join is
one-to-one on order_id and a heavily charged order cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.parsing import is_missing

REVENUE = "decimal(28,2)"
SUCCEEDED = "succeeded"


def captures_per_order(payments: DataFrame) -> DataFrame:
    """Per order_id: money captured by succeeded attempts (0.00 if none) and whether any succeeded."""
    ok = F.col("status") == SUCCEEDED
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)).cast(REVENUE).alias("captured"),
        F.max(ok.cast("int")).alias("_has_capture"),
    ).select("order_id", "captured", (F.col("_has_capture") == 1).alias("has_capture"))


def method_mix(payments: DataFrame) -> DataFrame:
    """Per month and method: attempts, successes, captured money, failures and failure rate."""
    ok = F.col("status") == SUCCEEDED
    return payments.groupBy(
        F.trunc(F.to_date("attempted_at"), "month").alias("month"), "method"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(ok).cast("bigint").alias("succeeded"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)).cast(REVENUE).alias("captured"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
    ).withColumn("failure_rate", (F.col("failed") / F.col("attempts")).cast("double"))


def order_mismatches(orders: DataFrame, payments: DataFrame, paid: str = "paid") -> DataFrame:
    """Orders whose payment state disagrees with their status (exclusive issues)."""
    cap = captures_per_order(payments)
    j = orders.select("order_id", "status", "amount").join(cap, "order_id", "left")
    has = F.coalesce(F.col("has_capture"), F.lit(False))
    captured = F.coalesce(F.col("captured"), F.lit(0).cast(REVENUE))
    is_paid = F.coalesce(F.col("status") == paid, F.lit(False))
    issue = (
        F.when(is_paid & ~has, "paid_without_payment")
        .when(~is_paid & has, "captured_not_paid")
        .when(is_paid & has & (captured != F.col("amount")), "amount_mismatch")
    )
    return j.select("order_id", "status", "amount", captured.alias("captured"), issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def payments_without_order(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Payments naming an order_id that no feed line carries (exact text)."""
    known = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return payments.join(known, "order_id", "left_anti").select(
        "payment_id", "order_id", "attempted_at", "status", "amount"
    )


def daily_reconciliation(orders: DataFrame, payments: DataFrame, paid: str = "paid") -> DataFrame:
    """Per order date: paid orders, their revenue, money captured for them and the difference."""
    cap = captures_per_order(payments).select("order_id", "captured")
    paid_orders = orders.where(F.col("status") == paid).select("order_id", "order_date", "amount")
    j = paid_orders.join(cap, "order_id", "left")
    out = j.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("paid_orders"),
        F.sum("amount").cast(REVENUE).alias("paid_revenue"),
        F.coalesce(F.sum("captured"), F.lit(0)).cast(REVENUE).alias("captured"),
    )
    return out.withColumn("difference", (F.col("captured") - F.col("paid_revenue")).cast("decimal(29,2)"))


def duplicate_charges(payments: DataFrame) -> DataFrame:
    """Charge references on two or more payment rows, with their payment ids and orders.

    References are counted first; only the repeated ones are gathered into id lists, and
    each list holds the rows of one reference.
    """
    refs = payments.where(F.col("provider_ref").isNotNull())
    repeated = refs.groupBy("provider_ref").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        refs.join(repeated.select("provider_ref"), "provider_ref", "left_semi")
        .groupBy("provider_ref")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.sort_array(F.collect_list("payment_id")).alias("payment_ids"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
    )


def status_conflicts(history: DataFrame, payments: DataFrame, paid: str = "paid") -> DataFrame:
    """When an order's status disagreed with its payments, from the history of its versions.

    An order is charged from its first succeeded payment on. A status stands until the next change, and of
    versions with the same change time the first counts. Each status is cut where the charge falls into it;
    neighbouring pieces with the same issue then form one row. The last piece of an order has no end.
    """
    by_version = Window.partitionBy("order_id").orderBy("version_no")
    by_time = Window.partitionBy("order_id").orderBy("start")
    charges = payments.where(F.col("status") == SUCCEEDED).groupBy("order_id").agg(F.min("attempted_at").cast("timestamp_ntz").alias("charged_at"))
    versions = history.where(~is_missing("order_id")).select("order_id", "version_no", "status", F.col("changed_at").alias("start"))
    first = versions.withColumn("_before", F.lag("start").over(by_version)).where(F.col("_before").isNull() | (F.col("_before") < F.col("start")))
    spans = first.withColumn("end", F.lead("start").over(by_time)).join(charges, "order_id", "left")

    is_paid = F.coalesce(F.col("status") == paid, F.lit(False))
    until = F.least("end", "charged_at")  # leaves out nulls: both mean never
    uncharged = F.struct(F.col("start"), until.alias("end"), F.when(is_paid, "paid_without_payment").alias("issue"))
    charged = F.struct(F.greatest("start", "charged_at").alias("start"), F.col("end"), F.when(~is_paid, "captured_not_paid").alias("issue"))
    pieces = F.array_compact(
        F.array(
            F.when(F.col("charged_at").isNull() | (F.col("charged_at") > F.col("start")), uncharged),
            F.when(F.col("charged_at").isNotNull() & (F.col("end").isNull() | (F.col("charged_at") < F.col("end"))), charged),
        )
    )
    issues = spans.select("order_id", F.inline(pieces))
    turns = issues.withColumn("_first", F.row_number().over(by_time) == 1).withColumn("_same", F.col("issue").eqNullSafe(F.lag("issue").over(by_time)))
    turns = turns.where(F.col("_first") | ~F.col("_same")).withColumn("ended_at", F.lead("start").over(by_time))
    return turns.where(F.col("issue").isNotNull()).select(
        "order_id", "issue", F.col("start").alias("started_at"), "ended_at",
        F.timestamp_diff("SECOND", F.col("start"), F.col("ended_at")).cast("bigint").alias("seconds"),
    )
