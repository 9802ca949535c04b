"""The orders fact table built from staging: full refresh, incremental merge, compaction
of staging and date-partitioned publishing.

Staging may hold an order several times (once per batch that loaded it clean); the fact
keeps one row per order, the version with the greatest ``updated_at``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.incremental import STAGING_COLUMNS, STAGING_SCHEMA, LoadStore, _read_or_empty

FACT_COLUMNS = ["order_id", "customer_id", "amount", "status", "created_at", "updated_at", "channel", "order_date"]


def latest_per_order(staging: DataFrame) -> DataFrame:
    """Per order_id the staging row with the greatest updated_at; equal times go to the
    earliest batch, which loaded that version first. ``row_number() = 1`` keeps one row
    per order and task before the shuffle, so a hot key is cut down map-side."""
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc(), F.col("batch_id").asc())
    return staging.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> int:
    """Drops table ``name``, rewrites its files at ``path`` and registers it again, so SQL
    can read it by name. Returns the number of rows written, counted during the write."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("path", path).saveAsTable(name)
    return int(obs.get["rows"])


def refresh_fact(spark: SparkSession, staging: DataFrame, name: str, path: str) -> tuple[DataFrame, int]:
    """Rebuilds the fact table from all visible staging rows; returns it and its row count."""
    rows = replace_table(spark, latest_per_order(staging).select(*FACT_COLUMNS), name, path)
    return spark.table(name), rows


FACT_SCHEMA = T.StructType([f for f in STAGING_SCHEMA.fields if f.name in FACT_COLUMNS])
CHANGE_SCHEMA = T.StructType([*FACT_SCHEMA, T.StructField("removed", T.BooleanType()), T.StructField("version", T.LongType())])
COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("last_batch_id", T.LongType()), T.StructField("changes_only", T.BooleanType())]
)


class FactStore:
    """A fact kept current by merging and by replacing single orders.

    A merge writes the whole fact as a new version. Replacing orders writes only these, as a version of
    changes on top of the last whole one; the next merge folds them in. A commit record, appended after the
    data, names each version and the last batch it includes.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/commits"

    def version_path(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def changes_path(self, version: int) -> str:
        return f"{self.root}/changes/version={version}"

    def commit(self, spark: SparkSession, version: int, last_batch_id: int, changes_only: bool = False) -> None:
        spark.createDataFrame([(version, last_batch_id, changes_only)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits)


def fact_parts(spark: SparkSession, store: FactStore) -> tuple[DataFrame, DataFrame, int, int]:
    """(rows as last merged, orders changed since, version, last merged batch id). Of an order changed
    more than once only the newest change is returned."""
    commits = _read_or_empty(spark, store.commits, COMMIT_SCHEMA).orderBy("version").collect()
    version, last = max(((c["version"], c["last_batch_id"]) for c in commits), default=(0, 0))
    whole = max((c["version"] for c in commits if not c["changes_only"]), default=0)
    base = spark.read.parquet(store.version_path(whole)) if whole else spark.createDataFrame([], FACT_SCHEMA)
    paths = [store.changes_path(c["version"]) for c in commits if c["version"] > whole]
    changes = spark.createDataFrame([], CHANGE_SCHEMA)
    if paths:
        w = Window.partitionBy("order_id").orderBy(F.desc("version"))
        found = spark.read.option("basePath", f"{store.root}/changes").schema(CHANGE_SCHEMA).parquet(*paths)
        changes = found.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return base, changes.drop("version"), version, last


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact with its changed orders replaced or removed."""
    kept = base.join(changes.select("order_id"), "order_id", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(changes.where(~F.col("removed")).select(*FACT_COLUMNS))


def current_fact(spark: SparkSession, store: FactStore) -> tuple[DataFrame, int, int]:
    """(fact rows, version, last merged batch id); an empty fact at version 0 at first."""
    base, changes, version, last = fact_parts(spark, store)
    return apply_changes(base, changes), version, last


def replace_orders(spark: SparkSession, store: FactStore, changes: DataFrame) -> DataFrame:
    """Replaces the fact rows of the given orders, or removes them where ``removed`` is true. Only these rows
    are written; they are returned as written."""
    _, _, version, last = fact_parts(spark, store)
    changes.select(*FACT_COLUMNS, "removed").write.mode("overwrite").parquet(store.changes_path(version + 1))
    store.commit(spark, version + 1, last, changes_only=True)
    return spark.read.parquet(store.changes_path(version + 1))


def merge_into_fact(spark: SparkSession, store: FactStore, staging: DataFrame) -> DataFrame:
    """Upserts the clean rows of batches not merged yet into the fact, by order_id.

    An order not in the fact is inserted; a present one is replaced only by a strictly
    greater updated_at, so replaying a batch changes nothing and nothing is deleted. Rows
    of several runs are first reduced per order (greatest updated_at, ties to the earlier
    batch), which gives the same result as merging the runs one by one. The merge is a
    full outer join of two tables keyed by order_id, written as a new version; the commit
    record is appended only after the data is written.
    """
    fact, version, last = current_fact(spark, store)
    incoming = staging.where(F.col("batch_id") > last)
    top = incoming.agg(F.max("batch_id").alias("b")).first()["b"]
    if top is None:
        return fact
    new = latest_per_order(incoming).select(*[F.col(c).alias(f"n_{c}") for c in FACT_COLUMNS])
    j = fact.join(new, fact["order_id"] == new["n_order_id"], "full_outer")
    take_new = F.col("order_id").isNull() | (
        F.col("n_order_id").isNotNull() & (F.col("n_updated_at") > F.col("updated_at"))
    )
    merged = j.select(*[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in FACT_COLUMNS])
    merged.write.mode("overwrite").parquet(store.version_path(version + 1))
    store.commit(spark, version + 1, int(top))
    return spark.read.parquet(store.version_path(version + 1))


def compact_staging(spark: SparkSession, store: LoadStore, rows_per_file: int = 1_000_000) -> str:
    """Rewrites the visible staging batches into about ``rows / rows_per_file`` files and
    swaps them in by appending a layout record; returns the new folder.

    The rewrite goes to a new folder, so readers keep reading the old files until the
    layout record appears; the record is one small file, so the switch is atomic. Batch
    ids and batch dates are kept as columns, and nothing is deleted.
    """
    from ordermill.operators import incremental as inc

    visible = inc.read_staging(spark, store)
    rows = (
        inc.read_runs(spark, store)
        .join(inc.visible_batches(spark, store, "clean"), "batch_id", "left_semi")
        .agg(F.sum("clean"))
        .first()[0]
        or 0
    )
    upto = visible.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return ""
    files = max(1, -(-int(rows) // rows_per_file))
    target = f"{store.root}/compacted/gen-{uuid.uuid4().hex[:12]}"
    visible.select(*STAGING_COLUMNS, "batch_id").repartition(files).write.parquet(target)
    spark.createDataFrame([(target, int(upto))], "path string, upto_batch bigint").coalesce(1).write.mode(
        "append"
    ).parquet(f"{store.root}/layout")
    return target


def publish_partitioned(df: DataFrame, path: str, partition_col: str = "order_date") -> None:
    """Writes ``df`` partitioned by ``partition_col``, replacing only the partitions that
    occur in ``df`` and keeping all others. Rows are gathered by partition first, so each
    has few files."""
    df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
