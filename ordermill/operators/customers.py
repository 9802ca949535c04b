"""Customer dimensions from the profile change feed, and joins of orders to them.

The change feed has a few rows per customer, so windows partitioned by customer are small.
Orders are skewed by customer (a guest account holds a large share), so order-side work
is aggregated per customer before any join where the result allows it; where each order
must keep its own row (as-of enrichment, orphans), the join is left to adaptive
execution, which splits an oversized customer partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["full_name", "email", "phone", "province_code", "segment"]
PROFILE_COLUMNS = ["customer_id", *ATTRIBUTES, "updated_at", "ingested_at", "source"]


def _preference() -> list:
    """Tie order after updated_at: later ingestion, then the greater values, nulls lowest."""
    return [
        F.col("updated_at").desc(),
        F.col("ingested_at").desc(),
        *[F.col(c).desc_nulls_last() for c in ["source", "province_code", "segment", "email", "phone", "full_name"]],
    ]


def current_profiles(updates: DataFrame) -> DataFrame:
    """Type 1 dimension: per customer the preferred row (newest change; ties by ingestion
    time, then by values). A late row with an old ``updated_at`` never wins."""
    w = Window.partitionBy("customer_id").orderBy(*_preference())
    return (
        updates.select(*PROFILE_COLUMNS)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def profile_history(updates: DataFrame) -> DataFrame:
    """Type 2 dimension: one row per distinct profile version with its validity interval.

    Per (customer, updated_at) the preferred row stands; a row whose attributes equal the
    previous version's (null equal to null) is folded into it.
    """
    per_time = Window.partitionBy("customer_id", "updated_at").orderBy(*_preference())
    one = updates.select(*PROFILE_COLUMNS).withColumn("_r", F.row_number().over(per_time)).where(F.col("_r") == 1)
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    same = None
    for a in ATTRIBUTES:
        eq = F.col(a).eqNullSafe(F.lag(a).over(w))
        same = eq if same is None else same & eq
    changed = one.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    kept = changed.where(F.col("_first") | ~F.col("_same"))
    valid_to = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at"))
    return kept.select(
        "customer_id", *ATTRIBUTES, F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def orders_with_profile_asof(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the province and segment of the profile version valid at its creation.

    Equi-join on customer_id with the interval as an extra condition; per customer there
    are only a few versions, so each order matches at most one.
    """
    h = history.select(
        F.col("customer_id").alias("_cid"), "valid_from", "valid_to", "province_code", "segment"
    )
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (F.col("valid_from") <= F.col("created_at"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_at")))
    )
    return orders.join(h, cond, "left").select(
        "order_id", "customer_id", "order_date", "amount", "province_code", "segment"
    )


def per_customer_totals(orders: DataFrame) -> DataFrame:
    """Per customer: orders, cancelled orders and revenue; the map-side combine shrinks a hot
    customer to one row per task before the shuffle."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.sum("amount").alias("revenue"),
    )


def cancellation_rate_by_segment(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of orders cancelled per segment of the customer's current profile."""
    per_cust = per_customer_totals(orders)
    seg = profiles.select("customer_id", "segment")
    return (
        per_cust.join(seg, "customer_id", "left")
        .groupBy("segment")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("cancelled").cast("bigint").alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("orders").cast("double"))
    )


def segment_revenue_by_province(orders: DataFrame, profiles: DataFrame, provinces: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per (province, segment) of current profiles.

    Orders are first reduced to one row per customer, so the joins are customer-to-customer
    and a customer counts once in ``customers``. Spark broadcasts the
    province list as long as it is small.
    """
    per_cust = per_customer_totals(orders)
    prof = profiles.select(
        "customer_id", "segment", F.upper(F.trim(F.col("province_code"))).alias("_pcode")
    )
    prov = provinces.select(F.col("province_code").alias("_known"))
    enriched = (
        per_cust.join(prof, "customer_id", "left")
        .join(prov, F.col("_pcode") == F.col("_known"), "left")
        .select("customer_id", "orders", "revenue", "segment", F.col("_known").alias("province_code"))
    )
    return enriched.groupBy("province_code", "segment").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
    )


def top_segment_per_province(by_province: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per province the segment with the highest revenue; ties to the alphabetically first."""
    w = Window.partitionBy("province_code").orderBy(F.col("revenue").desc(), F.col("segment").asc())
    best = (
        by_province.where(F.col("province_code").isNotNull() & F.col("segment").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
    )
    return best.join(provinces, "province_code").select(
        "province_code", "province_name", "region", "segment", "revenue", "orders"
    )


def orphan_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders whose customer_id matches no profile row (exact text)."""
    known = updates.select("customer_id").distinct()
    return orders.join(known, "customer_id", "left_anti").select("order_id", "customer_id", "amount", "order_date")


def profile_history_as_known(updates: DataFrame) -> DataFrame:
    """Every state that the type 2 dimension has had: its versions, each with the time it was recorded.

    ``recorded_from`` is when a version came to stand with these attributes and this validity, ``recorded_to``
    when a newer or late change ended that (null: it still stands). The dimension is computed for each
    customer at each moment a change of theirs was ingested, which takes rows in the square of a customer's
    changes; these are few, while customers are many. Changes that repeat a row are left out first.
    """
    rows = updates.select(*PROFILE_COLUMNS).distinct()
    by_moment = Window.partitionBy("customer_id").orderBy("moment")
    moments = rows.select("customer_id", F.col("ingested_at").alias("moment")).distinct()
    moments = moments.select("customer_id", "moment", F.row_number().over(by_moment).alias("number"), F.lead("moment").over(by_moment).alias("next"))
    known = rows.join(moments, "customer_id").where(F.col("ingested_at") <= F.col("moment"))
    at_moment = F.struct("customer_id", "moment", "number", "next").alias("customer_id")
    versions = profile_history(known.select(at_moment, *PROFILE_COLUMNS[1:])).select("customer_id.*", *ATTRIBUTES, "valid_from", "valid_to")

    # Consecutive moments with the same version have the same difference of both numbers.
    version = ["customer_id", *ATTRIBUTES, "valid_from", "valid_to"]
    run = F.col("number") - F.row_number().over(Window.partitionBy(*version).orderBy("number"))
    return (
        versions.withColumn("run", run)
        .groupBy(*version, "run")
        .agg(F.min("moment").alias("recorded_from"), F.max_by(F.struct("next"), "number")["next"].alias("recorded_to"))
        .drop("run")
    )
