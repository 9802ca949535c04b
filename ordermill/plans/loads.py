"""Load jobs with state: incremental runs into staging, daily replays, backfills, the fact
table built from staging and the checks that compare builds.

Each job keeps its state in a fresh folder under the session's checkpoint directory, so
runs never share or overwrite each other's output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleaning, facts, marts, quality, repairs
from ordermill.operators import incremental as inc
from ordermill.sources.tables import read_table
from ordermill.workspace import fresh_dir

FACT_TABLE = "orders_fact"
RUN_COLUMNS = ["batch_id", "kind", "watermark", "validated", "clean", "dirty", "set_aside"]


class StopBeforeCommit(RuntimeError):
    """Raised by a ``before_commit`` hook to stop a run between its writes and its commit."""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def _store(spark: SparkSession, job: str) -> inc.LoadStore:
    return inc.LoadStore(fresh_dir(spark, job))


def replayed_store(spark: SparkSession, data_dir: str, job: str = "replay") -> inc.LoadStore:
    """A store holding the feed loaded as daily incremental runs in delivery order."""
    store = _store(spark, job)
    inc.run_loads(spark, _lines(spark, data_dir), store, by_date=True)
    return store


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run over the whole feed from empty state; the committed run record."""
    store = _store(spark, "incremental")
    return inc.run_loads(spark, _lines(spark, data_dir), store).select(*RUN_COLUMNS)


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed replayed as one incremental run per delivery date; one record per run."""
    store = replayed_store(spark, data_dir)
    return inc.read_runs(spark, store).select(
        "batch_id", "delivery_date", "validated", "clean", "dirty", "skipped", "set_aside", "watermark"
    )


def rerun_idempotence_check(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Loads the same feed ``runs`` times into one fresh store and reports, per run, the
    order ids it appended, staging rows after it and order ids repeated in staging.

    Every figure is derived from the final store: staging rows carry their batch id, so the
    state after run k is the rows with batch_id <= k.
    """
    store = _store(spark, "rerun")
    for _ in range(runs):
        inc.run_loads(spark, _lines(spark, data_dir), store)
    run_ids = inc.read_runs(spark, store).select(F.col("batch_id").alias("run"))
    staging = inc.read_staging(spark, store).select("order_id", "batch_id")
    # Each staging row meets the runs at or after its batch: a fan-out of at most ``runs``.
    after = staging.join(F.broadcast(run_ids), F.col("batch_id") <= F.col("run"))
    per_key = after.groupBy("run", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max((F.col("batch_id") == F.col("run")).cast("int")).alias("_new")
    )
    per_run = per_key.groupBy("run").agg(
        F.sum("_new").cast("bigint").alias("new_keys"),
        F.sum("_rows").cast("bigint").alias("total_rows"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("duplicate_keys"),
    )
    return run_ids.join(per_run, "run", "left").select(
        F.col("run").cast("int").alias("run"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["new_keys", "total_rows", "duplicate_keys"]],
    )


def crash_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after its writes and before its commit, then retried; the state after."""
    store = _store(spark, "crash")

    def stop():
        raise StopBeforeCommit("stopped after the data writes, before the commit")

    try:
        inc.run_loads(spark, _lines(spark, data_dir), store, before_commit=stop)
    except StopBeforeCommit:
        pass
    inc.run_loads(spark, _lines(spark, data_dir), store)
    staging = inc.read_staging(spark, store).agg(
        F.count(F.lit(1)).cast("bigint").alias("staging_rows"),
        F.count_distinct("order_id").cast("bigint").alias("staging_orders"),
    )
    runs = inc.read_runs(spark, store).agg(
        F.count(F.lit(1)).cast("bigint").alias("committed_batches"), F.max_by("watermark", "batch_id").alias("watermark")
    )
    return runs.crossJoin(staging).select("committed_batches", "staging_rows", "staging_orders", "watermark")


def backfill_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incremental load followed by a full backfill from the default watermark; staging as
    readers see it afterwards (only batches from the backfill onward)."""
    store = _store(spark, "backfill")
    inc.run_loads(spark, _lines(spark, data_dir), store)
    inc.run_loads(spark, _lines(spark, data_dir), store, kind=inc.FULL)
    return inc.read_staging(spark, store).select(*facts.FACT_COLUMNS)


def raw_to_serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental load, then the daily serving table rebuilt from all of staging and
    written as CSV with a header; returns the serving rows in date order."""
    store = _store(spark, "serving")
    inc.run_loads(spark, _lines(spark, data_dir), store)
    serving = marts.daily_summary(inc.read_staging(spark, store))
    path = f"{store.root}/serving/daily_orders_summary"
    serving.select("order_date", "count", "total_amount").repartition(1).write.mode("overwrite").csv(path, header=True)
    schema = "order_date date, count bigint, total_amount decimal(28,2)"
    return marts.sort_by_date(spark.read.schema(schema).csv(path, header=True))


def _fact(spark: SparkSession, store: inc.LoadStore) -> DataFrame:
    fact, _ = facts.refresh_fact(spark, inc.read_staging(spark, store), FACT_TABLE, f"{store.root}/fact")
    return fact


def fact_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders fact rebuilt from the staging of daily runs, one row per order."""
    return _fact(spark, replayed_store(spark, data_dir))


def fact_daily_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and revenue read from the fact table by name through SQL."""
    _fact(spark, replayed_store(spark, data_dir))
    return spark.sql(
        f"SELECT order_date, count(*) AS count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount "
        f"FROM {FACT_TABLE} GROUP BY order_date ORDER BY order_date"
    )


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count against distinct orders, for staging and for the fact."""
    store = replayed_store(spark, data_dir)
    staging = inc.read_staging(spark, store)
    return quality.grain(staging, stage="staging").unionByName(quality.grain(_fact(spark, store), stage="fact"))


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact revenue beside the total of the daily serving table built from staging."""
    store = replayed_store(spark, data_dir)
    serving = marts.daily_summary(inc.read_staging(spark, store))
    return quality.reconciliation(_fact(spark, store), serving)


def check_table_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-feed daily summary against the daily summary of the fact of daily runs."""
    left = marts.daily_summary(cleaning.clean_orders(_lines(spark, data_dir)))
    right = marts.daily_summary(_fact(spark, replayed_store(spark, data_dir)))
    return quality.table_parity(left, right)


def late_row_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, whole-feed revenue against revenue built by daily runs."""
    full = marts.daily_summary(cleaning.clean_orders(_lines(spark, data_dir)))
    replay = marts.daily_summary(_fact(spark, replayed_store(spark, data_dir)))
    return marts.compare_daily(full, replay, "full", "replay")


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact kept current by merging daily runs' clean rows by order id; merging the
    same batches again leaves it unchanged."""
    store = replayed_store(spark, data_dir)
    fact_store = facts.FactStore(f"{store.root}/merged_fact")
    facts.merge_into_fact(spark, fact_store, inc.read_staging(spark, store))
    return facts.merge_into_fact(spark, fact_store, inc.read_staging(spark, store))


def late_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact of daily runs after the orders with late lines were reloaded and replaced in it."""
    store = replayed_store(spark, data_dir)
    fact = facts.FactStore(f"{store.root}/fact_store")
    facts.merge_into_fact(spark, fact, inc.read_staging(spark, store))
    return repairs.repair_late_orders(spark, _lines(spark, data_dir), store, fact)


def bad_run_rollback(spark: SparkSession, data_dir: str, first: date = date(2026, 11, 1), last: date = date(2026, 11, 7)) -> DataFrame:
    """The fact of daily runs after those of a bad week were taken back."""
    store = replayed_store(spark, data_dir)
    fact = facts.FactStore(f"{store.root}/fact_store")
    facts.merge_into_fact(spark, fact, inc.read_staging(spark, store))
    return repairs.roll_back_runs(spark, store, fact, first, last)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a daily run changed a day's order count or revenue."""
    return marts.revenue_restatements(inc.read_staging(spark, replayed_store(spark, data_dir)))


def orders_never_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders that no daily run loaded clean, with the fate of their lines."""
    store = replayed_store(spark, data_dir)
    return repairs.orders_never_loaded(spark, _lines(spark, data_dir), store, _fact(spark, store))


def backfill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that a full reload of the feed would add to, change in or remove from the fact of daily runs."""
    return repairs.compare_orders(_fact(spark, replayed_store(spark, data_dir)), cleaning.clean_orders(_lines(spark, data_dir)))


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of daily runs rewritten into few files; staging as read afterwards."""
    store = replayed_store(spark, data_dir)
    facts.compact_staging(spark, store)
    return inc.read_staging(spark, store).select(*inc.STAGING_COLUMNS)


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    path, cleaned = fresh_dir(spark, "publish"), fresh_dir(spark, "publish-clean")
    # Written once, so that the feed is cleaned once and not again for each publication.
    cleaning.clean_orders(_lines(spark, data_dir)).write.parquet(cleaned)
    clean = spark.read.parquet(cleaned)
    facts.publish_partitioned(clean, path)
    facts.publish_partitioned(clean, path)
    last_month = clean.agg(F.max(F.trunc("order_date", "month"))).first()[0]
    if last_month is not None:
        facts.publish_partitioned(clean.where(F.trunc("order_date", "month") == F.lit(last_month)), path)
    return spark.read.parquet(path).select(*facts.FACT_COLUMNS)


def partitioned_serving_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders published partitioned by order date, republished whole, then with one
    month's dates republished alone; the table read back."""
    return _published(spark, data_dir)


def fact_daily_serving_partitioned(spark: SparkSession, data_dir: str, first: date = date(2026, 7, 1), last: date = date(2026, 12, 31)) -> DataFrame:
    """Daily count and revenue of a range of dates, both included, from the published fact. The filter is
    on the partition column, so folders of other dates are not read."""
    return marts.sort_by_date(marts.daily_summary(_published(spark, data_dir).where(F.col("order_date").between(first, last))))


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact checks over a whole-feed load, computed in one job and written as a report
    for the next step to read; returns the report as read back."""
    fact = cleaning.clean_orders(_lines(spark, data_dir))
    path = f"{fresh_dir(spark, 'quality')}/report"
    quality.fact_check_suite(fact, marts.daily_summary(fact)).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
