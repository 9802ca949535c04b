"""Incremental loading with a stored watermark: staging, rejects and a run log.

A load store is a folder with three tables:

* ``staging`` - clean typed rows with their ``batch_id``, one folder per load attempt;
* ``rejects`` - rejected lines with their reasons, laid out the same way;
* ``runs``    - one row per committed run: batch id, the attempt that wrote it, kind,
  delivery date, the watermark stored after the run and its counts.

Batches taken back later are listed in ``withdrawn``, which readers of staging leave out.

A load attempt writes its rows once into a new folder ``attempt=<id>`` and appends its run
records last; that append is the commit. Readers only see (attempt, batch) pairs that have a
run record, from the latest ``full`` run onward, so an attempt that stops before the
commit leaves files nobody reads, and its retry writes a fresh folder under the same batch
numbers. Nothing is overwritten or renamed per batch, which keeps the commit cheap on
object stores, and a task lost mid-write is simply rerun by Spark.

Daily runs are computed together: each run's watermark is the greater of the previous
watermark and the newest cursor it considered, so the watermark before delivery date D is
the running maximum of the per-date maxima of all earlier dates. That turns a sequence of
runs into one set-based job (one scan for the watermarks, one scan and one shuffle to load) whose
result is exactly that of running them one after another.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.parsing import DEFAULT_WATERMARK, delivery_date
from ordermill.operators.cleaning import (
    BAD_CURSOR,
    FEED_COLUMNS,
    FILE_ORDER,
    LINE_KEY,
    rejection_reasons,
    typed_orders,
    with_cursor,
)

INCREMENTAL = "incremental"
FULL = "full"

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("validated", T.LongType()),
        T.StructField("clean", T.LongType()),
        T.StructField("dirty", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("set_aside", T.LongType()),
        T.StructField("source_batch", T.LongType()),
    ]
)
WITHDRAWN_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
STAGING_COLUMNS = [
    "order_id", "customer_id", "amount", "status", "created_at", "updated_at", "channel", "order_date", "batch_date",
]
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)
REJECT_COLUMNS = [*LINE_KEY, *FEED_COLUMNS, "reasons"]


class LoadStore:
    """Paths of one load store under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging"
        self.rejects = f"{self.root}/rejects"
        self.runs = f"{self.root}/runs"
        self.withdrawn = f"{self.root}/withdrawn"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_runs(spark: SparkSession, store: LoadStore) -> DataFrame:
    """The committed run records (empty before the first commit)."""
    return _read_or_empty(spark, store.runs, RUNS_SCHEMA)


def run_summary(spark: SparkSession, store: LoadStore) -> tuple[int, str]:
    """(last committed batch id or 0, stored watermark text or the default)."""
    row = read_runs(spark, store).agg(
        F.max("batch_id").alias("last"), F.max_by("watermark", "batch_id").alias("wm")
    ).first()
    last = row["last"] or 0
    wm = row["wm"].strftime("%Y-%m-%d %H:%M:%S") if row["wm"] is not None else DEFAULT_WATERMARK
    return last, wm


def visible_batches(spark: SparkSession, store: LoadStore, side: str = "clean") -> DataFrame:
    """(batch_id, attempt) pairs readers may see: committed, not withdrawn, from the latest full
    run onward, with rows on ``side``. One row per run, so it stays small next to the data it
    selects."""
    withdrawn = _read_or_empty(spark, store.withdrawn, WITHDRAWN_SCHEMA)
    runs = read_runs(spark, store).join(F.broadcast(withdrawn), "batch_id", "left_anti")
    full_from = runs.where(F.col("kind") == FULL).agg(F.max("batch_id").alias("_from"))
    return (
        runs.crossJoin(full_from)
        .where((F.col("batch_id") >= F.coalesce(F.col("_from"), F.lit(0))) & (F.col(side) > 0))
        .select("batch_id", "attempt")
    )


LAYOUT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("upto_batch", T.LongType())])


def read_staging(spark: SparkSession, store: LoadStore) -> DataFrame:
    """Staging as readers see it: rows of visible batches only, with ``batch_id``.

    If staging was compacted, the latest layout record names the folder holding batches up
    to ``upto_batch``; later batches are read from the per-batch partitions.
    """
    layout = _read_or_empty(spark, f"{store.root}/layout", LAYOUT_SCHEMA)
    latest = layout.orderBy(F.col("upto_batch").desc()).limit(1).collect()
    # The visible batch list has one row per run, a size bounded by the run count; the
    # semi-join on the attempt column also prunes the folders of uncommitted attempts.
    visible = F.broadcast(visible_batches(spark, store, "clean"))
    staging = _read_or_empty(spark, store.staging, STAGING_SCHEMA)
    columns = [*STAGING_COLUMNS, "batch_id"]
    if latest:
        upto = latest[0]["upto_batch"]
        compacted = spark.read.schema(STAGING_SCHEMA).parquet(latest[0]["path"])
        return (
            compacted.join(visible.select("batch_id"), "batch_id", "left_semi")
            .select(*columns)
            .unionByName(staging.where(F.col("batch_id") > upto).join(visible, ["batch_id", "attempt"], "left_semi").select(*columns))
        )
    return staging.join(visible, ["batch_id", "attempt"], "left_semi").select(*columns)


def read_rejects(spark: SparkSession, store: LoadStore) -> DataFrame:
    """Rejects of committed runs, from the latest full run onward."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in REJECT_COLUMNS[:1]]
        + [T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
        + [
            T.StructField("reasons", T.ArrayType(T.StringType())),
            T.StructField("batch_id", T.LongType()),
            T.StructField("attempt", T.StringType()),
        ]
    )
    rejects = _read_or_empty(spark, store.rejects, schema)
    runs = read_runs(spark, store)
    full_from = runs.where(F.col("kind") == FULL).agg(F.max("batch_id").alias("_from"))
    runs = runs.crossJoin(full_from).where(F.col("batch_id") >= F.coalesce(F.col("_from"), F.lit(0))).select("batch_id", "attempt")
    return rejects.join(F.broadcast(runs), ["batch_id", "attempt"], "left_semi").drop("attempt")


class Run(NamedTuple):
    """One load run: its batch, the delivery date it reads (null for all lines) and the watermark before and after it."""

    batch_id: int
    delivery_date: date | None
    watermark_before: datetime
    watermark: datetime


RUN_PLAN = "batch_id bigint, batch_date date, watermark_before timestamp_ntz, watermark timestamp_ntz"


def plan_runs(lines: DataFrame, start_watermark: str, first_batch: int, by_date: bool) -> list[Run]:
    """The runs that load ``lines``, one for each delivery date or one for all.

    Reads only file names and change times, and returns one entry per date, so the list is bounded by the calendar.
    """
    day = delivery_date("file_name") if by_date else F.lit(None).cast("date")
    newest = with_cursor(lines.select("file_name", "updated_at")).groupBy(day.alias("day")).agg(F.max("cursor").alias("newest")).collect()
    if not by_date and not newest:
        newest = [(None, None)]
    runs: list[Run] = []
    watermark = datetime.fromisoformat(start_watermark)
    for batch_id, (day, cursor) in enumerate(sorted(newest, key=lambda r: (r[0] is not None, r[0])), first_batch):
        runs.append(Run(batch_id, day, watermark, max(watermark, cursor or watermark)))
        watermark = runs[-1].watermark
    return runs


def past_runs(spark: SparkSession, store: LoadStore) -> list[Run]:
    """The committed runs with the watermarks they started from; one entry per run."""
    runs: list[Run] = []
    for r in read_runs(spark, store).orderBy("batch_id").collect():
        fresh = not runs or r["kind"] == FULL
        runs.append(Run(r["batch_id"], r["delivery_date"], datetime.fromisoformat(DEFAULT_WATERMARK) if fresh else runs[-1].watermark, r["watermark"]))
    return runs


def with_run(spark: SparkSession, lines: DataFrame, runs: list[Run], by_date: bool) -> DataFrame:
    """Lines with their cursor, the batch that reads them and their ``load_status``: ``considered``,
    ``skipped`` (at or below the watermark) or ``set_aside`` (no valid cursor)."""
    plan = F.broadcast(spark.createDataFrame(runs, RUN_PLAN).drop("watermark"))
    day = delivery_date("file_name") if by_date else F.lit(None).cast("date")
    status = (
        F.when(F.col("cursor").isNull(), "set_aside")
        .when(F.col("cursor") <= F.col("watermark_before"), "skipped")
        .otherwise("considered")
    )
    d = with_cursor(lines.select(*LINE_KEY, *FEED_COLUMNS)).withColumn("_day", day)
    return d.join(plan, F.col("_day").eqNullSafe(F.col("batch_date"))).withColumn("load_status", status).drop("_day", "watermark_before")


def run_outcome(lines: DataFrame) -> DataFrame:
    """What the runs make of their lines (from ``with_run``): the latest considered version per batch and
    order, judged by the rules, and every distinct line that was skipped or set aside.

    One window does both. Considered lines compete within their order; any other line only with its
    own copies. ``row_number() = 1`` cuts hot keys down before the shuffle.
    """
    considered = F.col("load_status") == "considered"
    # Skipped lines are only counted, so their fields don't travel.
    fields = {c: F.when(F.col("load_status") != "skipped", F.col(c)) for c in FEED_COLUMNS}
    lines = lines.withColumns(fields | {"cursor": F.when(considered, F.col("cursor"))})
    of_order = F.when(considered, F.col("order_id"))
    of_line = F.when(~considered, F.struct(*LINE_KEY))
    # The hash comes first because numbers sort faster than texts.
    w = Window.partitionBy(F.xxhash64(of_order, of_line), "batch_id", "load_status", of_order, of_line).orderBy(F.col("cursor").desc(), *FILE_ORDER)
    kept = lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    # A considered line has a cursor, so its change time is valid.
    reasons = F.when(considered, rejection_reasons(timestamps=["created_at"])).when(F.col("load_status") == "set_aside", F.array(F.lit(BAD_CURSOR))).otherwise(F.array().cast("array<string>"))
    return kept.withColumn("reasons", reasons).withColumn("is_dirty", considered & (F.size("reasons") > 0))


def _write_attempt(df: DataFrame, path: str, attempt: str, batches: int) -> None:
    """Writes one attempt's rows into the new folder ``attempt=<id>`` under ``path``.

    Rows of several batches are rebalanced by ``batch_id`` and sorted by it within each file, so a
    batch sits in few files and row-group statistics skip the others; adaptive execution splits a
    batch larger than the advisory partition size into several files. A single batch is written as it lies.
    """
    if batches > 1:
        df = df.hint("rebalance", "batch_id").sortWithinPartitions("batch_id")
    df.write.mode("errorifexists").parquet(f"{path}/attempt={attempt}")


def run_loads(
    spark: SparkSession,
    lines: DataFrame,
    store: LoadStore,
    kind: str = INCREMENTAL,
    by_date: bool = False,
    source_batch: int | None = None,
    before_commit: Callable[[], None] | None = None,
) -> DataFrame:
    """Runs one load (or, with ``by_date``, one load per delivery date in date order) into
    ``store`` and returns the committed run records.

    The stored watermark is read once; a ``full`` run starts from the default watermark. ``lines`` are
    read once. Only runs by date read them twice, since each needs the watermark of the one before:
    once for the watermarks, from two columns, and once to load them.
    Data is written before the run records are appended; ``before_commit`` is called in
    between (a hook for orchestration and for testing a stop at that point).
    """
    last, stored = run_summary(spark, store)
    attempt = uuid.uuid4().hex
    start = DEFAULT_WATERMARK if kind == FULL else stored
    before = datetime.fromisoformat(start)
    runs = plan_runs(lines, start, last + 1, by_date) if by_date else [Run(last + 1, None, before, before)]
    outcome = run_outcome(with_run(spark, lines, runs, by_date))
    if kind != FULL and last:
        # Lines without a valid cursor are never below the watermark; an earlier run has them already.
        known = read_rejects(spark, store).where(F.array_contains("reasons", BAD_CURSOR)).select(*LINE_KEY, F.lit("set_aside").alias("load_status")).distinct()
        outcome = outcome.join(known, [*LINE_KEY, "load_status"], "left_anti")
    outcome = outcome.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status, dirty = F.col("load_status"), F.col("is_dirty")
        named = {"validated": status == "considered", "clean": (status == "considered") & ~dirty, "dirty": dirty, "skipped": status == "skipped", "set_aside": status == "set_aside"}
        newest = F.max(F.when(named["validated"], F.col("cursor"))).alias("newest")
        counts = {r["batch_id"]: r for r in outcome.groupBy("batch_id").agg(newest, *[F.count_if(rule).alias(name) for name, rule in named.items()]).collect()}
        if not by_date:
            # Considered lines are those above the watermark, and each order's newest is kept.
            runs = [r._replace(watermark=counts[r.batch_id]["newest"] or before) if r.batch_id in counts else r for r in runs]
        if any(r["clean"] for r in counts.values()):
            # The cursor is the change time, parsed already.
            clean = typed_orders(outcome.where(named["clean"]), keep=["batch_date", "batch_id", "cursor"]).withColumn("updated_at", F.col("cursor"))
            _write_attempt(clean.select(*STAGING_COLUMNS, "batch_id"), store.staging, attempt, len(runs))
        if any(r["dirty"] or r["set_aside"] for r in counts.values()):
            _write_attempt(outcome.where(dirty | named["set_aside"]).select(*REJECT_COLUMNS, "batch_id"), store.rejects, attempt, len(runs))
    finally:
        outcome.unpersist()
    if before_commit is not None:
        before_commit()
    records = [
        (r.batch_id, attempt, kind, r.delivery_date, r.watermark, *[counts[r.batch_id][c] if r.batch_id in counts else 0 for c in named], source_batch)
        for r in runs
    ]
    spark.createDataFrame(records, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(store.runs)
    return read_runs(spark, store).where(F.col("batch_id") > last)
