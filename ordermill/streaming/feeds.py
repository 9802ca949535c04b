"""Streaming jobs over drop-feed lines and customer changes arriving as files.

Each job reads a landing folder with ``readStream`` (new files become new micro-batches,
``maxFilesPerTrigger`` bounds a batch) and folds every batch into a state table with
``foreachBatch``. The state is what the batch jobs compute over the whole input, and it
is order-insensitive: the latest version per order under a total preference order, or
the preferred profile per customer. So the final state equals the batch result whatever
the batch split, and replays after a restart are skipped by the commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.parsing import order_date, parse_amount, parse_timestamp
from ordermill.operators import marts, quality
from ordermill.operators import incremental as inc
from ordermill.operators.cleaning import (
    BAD_CURSOR,
    FEED_COLUMNS,
    LINE_KEY,
    dedup_latest,
    distinct_lines,
    validate,
    with_cursor,
)
from ordermill.operators.customers import PROFILE_COLUMNS, current_profiles
from ordermill.streaming.state import StateTable, run_to_end

LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)
#: A version is judged and its values are parsed once, when its line arrives. The texts are not needed
#: after that, and each batch sorts and writes the whole state, so they aren't kept.
VERSION_SCHEMA = T.StructType(
    [
        *(f for f in LINE_SCHEMA.fields if f.name in ("order_id", *LINE_KEY)),
        T.StructField("cursor", T.TimestampNTZType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("order_date", T.DateType()),
        T.StructField("money", T.DecimalType(18, 2)),
    ]
)
PROFILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS[:6]]
    + [
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)
SERVING_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
    ]
)


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """The landing folder's parquet files as a stream, at most ``files_per_batch`` per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class FeedStreamStore:
    """State of the feed stream: latest version per order, bad-cursor lines and the
    daily serving table, each a versioned table under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.versions = StateTable(f"{self.root}/latest_versions", VERSION_SCHEMA)
        self.bad_lines = StateTable(f"{self.root}/bad_cursor_lines", LINE_SCHEMA)
        self.serving = StateTable(f"{self.root}/daily_serving", SERVING_SCHEMA)
        self.checkpoint = f"{self.root}/_checkpoint"


def _fold_feed_batch(spark: SparkSession, store: FeedStreamStore):
    def handle(batch: DataFrame, batch_id: int) -> None:
        version, done = store.versions.last_commit(spark)
        if batch_id <= done:
            return
        lines = with_cursor(batch.select(*LINE_SCHEMA.fieldNames()))
        # Only each order's latest line of the batch is judged and can replace the stored version.
        # Its change time is valid, or it would have no cursor.
        arrived = validate(dedup_latest(lines), timestamps=["created_at"]).withColumns({"order_date": order_date(parse_timestamp("created_at")), "money": parse_amount("amount")})
        latest = dedup_latest(store.versions.read(spark, version).unionByName(arrived.select(*VERSION_SCHEMA.fieldNames())))
        bad = distinct_lines(
            store.bad_lines.read(spark, version).unionByName(
                lines.where(F.col("cursor").isNull()).select(*LINE_SCHEMA.fieldNames())
            )
        )
        nxt = version + 1
        store.versions.write(spark, latest, nxt)
        store.bad_lines.write(spark, bad, nxt)
        clean = store.versions.read(spark, nxt).where(F.size("reasons") == 0).select("order_date", F.col("money").alias("amount"))
        store.serving.write(spark, marts.daily_summary(clean), nxt)
        # The versions table's log commits all three tables of this batch.
        store.bad_lines.commit(spark, nxt, batch_id)
        store.serving.commit(spark, nxt, batch_id)
        store.versions.commit(spark, nxt, batch_id)

    return handle


def run_feed_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> FeedStreamStore:
    """Folds all files now in ``landing`` into the feed stream state under ``root``."""
    store = FeedStreamStore(root)
    run_to_end(read_landing(spark, landing, LINE_SCHEMA, files_per_batch), _fold_feed_batch(spark, store), store.checkpoint)
    return store


def serving_now(spark: SparkSession, store: FeedStreamStore) -> DataFrame:
    """The daily serving table as of the last committed batch."""
    version, _ = store.versions.last_commit(spark)
    return store.serving.read(spark, version)


def reject_counts_now(spark: SparkSession, store: FeedStreamStore) -> DataFrame:
    """Per rule, how many current rejects carry it: dirty latest versions and bad-cursor lines."""
    version, _ = store.versions.last_commit(spark)
    dirty = store.versions.read(spark, version).where(F.size("reasons") > 0).select("reasons")
    bad = store.bad_lines.read(spark, version).select(F.array(F.lit(BAD_CURSOR)).alias("reasons"))
    return quality.reason_counts(dirty.unionByName(bad))


def run_file_loads(spark: SparkSession, landing: str, store: inc.LoadStore, checkpoint: str, files_per_batch: int = 1) -> None:
    """Each micro-batch of drop files runs the incremental load, one run per delivery date,
    into ``store``. A batch already committed (its stream batch id is in the run log) is
    skipped on replay."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = inc.read_runs(spark, store).where(F.col("source_batch") == batch_id).limit(1).count()
        if done:
            return
        inc.run_loads(spark, batch.select(*LINE_KEY, *FEED_COLUMNS), store, by_date=True, source_batch=batch_id)

    run_to_end(read_landing(spark, landing, LINE_SCHEMA, files_per_batch), handle, checkpoint)


def run_profile_upserts(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> StateTable:
    """Merges each micro-batch of customer changes into the current-profile table: a row
    replaces the stored one only if the type 1 preference ranks it higher."""
    table = StateTable(f"{root.rstrip('/')}/current_profiles", PROFILE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, done = table.last_commit(spark)
        if batch_id <= done:
            return
        merged = current_profiles(table.read(spark, version).unionByName(batch.select(*PROFILE_SCHEMA.fieldNames())))
        table.write(spark, merged, version + 1)
        table.commit(spark, version + 1, batch_id)

    run_to_end(read_landing(spark, landing, PROFILE_SCHEMA, files_per_batch), handle, f"{root.rstrip('/')}/_checkpoint")
    return table
