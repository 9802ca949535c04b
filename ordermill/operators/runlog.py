"""Monitoring over a loader's run log (one row per run: feed, kind, times, watermark, counts).

A run is committed when ``finished_at`` is set. Windows are partitioned by feed, so each
partition holds one feed's runs (a few per day); the log grows by feeds and days, not by
the volume of data the runs load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.parsing import DEFAULT_WATERMARK, parse_timestamp


def committed(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("finished_at").isNotNull())


def watermark_state(runs: DataFrame) -> DataFrame:
    """Per feed: the watermark text of its latest committed run (by run_id, not by value, as a
    backfill may lower it), that run's id and kind; the default watermark if none committed."""
    last = committed(runs).groupBy("feed").agg(
        F.max_by(F.struct("watermark", "run_id", "kind"), "run_id").alias("last")
    )
    feeds = runs.select("feed").distinct()
    return feeds.join(last, "feed", "left").select(
        "feed",
        F.when(F.col("last").isNull(), F.lit(DEFAULT_WATERMARK)).otherwise(F.col("last.watermark")).alias("watermark"),
        F.col("last.run_id").alias("run_id"),
        F.col("last.kind").alias("kind"),
    )


def watermark_regressions(runs: DataFrame) -> DataFrame:
    """Committed runs whose valid watermark is below the previous committed valid one."""
    valid = committed(runs).withColumn("wm", parse_timestamp("watermark")).where(F.col("wm").isNotNull())
    w = Window.partitionBy("feed").orderBy("run_id")
    prev = valid.select(
        "run_id", "feed", "kind", "wm",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("wm").over(w).alias("prev_watermark"),
    )
    return prev.where(F.col("prev_watermark") > F.col("wm")).select(
        "run_id", "feed", "kind", F.col("wm").alias("watermark"), "prev_run_id", "prev_watermark",
        F.timestamp_diff("SECOND", F.col("wm"), F.col("prev_watermark")).cast("bigint").alias("lowered_seconds"),
    )


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per feed: runs, committed and crashed counts, median and max duration of committed runs,
    rows validated by committed runs. The median is exact (``median`` averages the two middle
    values of an even count)."""
    dur = F.when(
        F.col("finished_at").isNotNull(),
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at")),
    )
    ok = F.col("finished_at").isNotNull()
    return runs.groupBy("feed").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("committed"),
        F.count_if(~ok).alias("crashed"),
        F.median(dur).cast("double").alias("median_seconds"),
        F.max(dur).cast("bigint").alias("max_seconds"),
        F.coalesce(F.sum(F.when(ok, F.col("validated"))), F.lit(0)).cast("bigint").alias("rows_validated"),
    ).select("feed", F.col("runs").cast("bigint"), F.col("committed").cast("bigint"),
             F.col("crashed").cast("bigint"), "median_seconds", "max_seconds", "rows_validated")


def crashed_runs(runs: DataFrame) -> DataFrame:
    """Runs that never committed, and whether a later committed run of the feed started the
    same calendar day. Joins crashed runs to the committed runs of the same feed and day."""
    crashed = runs.where(F.col("finished_at").isNull()).select(
        "run_id", "feed", "started_at", F.to_date("started_at").alias("day")
    )
    later = committed(runs).select(
        F.col("feed").alias("_feed"), F.col("run_id").alias("_rid"), F.to_date("started_at").alias("_day")
    )
    cond = (
        (F.col("feed") == F.col("_feed")) & (F.col("day") == F.col("_day")) & (F.col("_rid") > F.col("run_id"))
    )
    recovered = crashed.join(later, cond, "left_semi").select("run_id", F.lit(True).alias("recovered"))
    return crashed.join(recovered, "run_id", "left").select(
        "run_id", "feed", "started_at", F.coalesce(F.col("recovered"), F.lit(False)).alias("recovered")
    )


def missed_run_days(runs: DataFrame) -> DataFrame:
    """Per feed, calendar days between its first and last run with no committed run; whether a
    run crashed that day. The calendar is generated per feed from its date span."""
    days = runs.select("feed", F.to_date("started_at").alias("run_date"), F.col("finished_at").isNotNull().alias("ok"))
    per_day = days.groupBy("feed", "run_date").agg(
        F.max(F.col("ok").cast("int")).alias("any_ok"), F.max((~F.col("ok")).cast("int")).alias("any_crash")
    )
    span = days.groupBy("feed").agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    cal = span.select("feed", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_date"))
    return (
        cal.join(per_day, ["feed", "run_date"], "left")
        .where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
        .select("feed", "run_date", (F.coalesce(F.col("any_crash"), F.lit(0)) == 1).alias("had_crash"))
    )


def row_growth(runs: DataFrame, window_runs: int = 7, spike_factor: float = 3.0) -> DataFrame:
    """Per committed run: rows added, running staging total since the feed's latest full run,
    mean of up to ``window_runs`` preceding runs, and a flag (backfill, stalled, spike, ok)."""
    c = committed(runs).select("run_id", "feed", "kind", F.col("clean").alias("added"))
    by_run = Window.partitionBy("feed").orderBy("run_id")
    seg = c.withColumn(
        "_seg", F.sum(F.when(F.col("kind") == "full", 1).otherwise(0)).over(by_run.rowsBetween(Window.unboundedPreceding, 0))
    )
    total = F.sum("added").over(Window.partitionBy("feed", "_seg").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0))
    avg_prev = F.avg("added").over(by_run.rowsBetween(-window_runs, -1))
    out = seg.select("run_id", "feed", "kind", "added", total.cast("bigint").alias("total"), avg_prev.cast("double").alias("avg_prev"))
    flag = (
        F.when(F.col("kind") == "full", "backfill")
        .when(F.col("added") == 0, "stalled")
        .when(F.col("avg_prev").isNotNull() & (F.col("added") > spike_factor * F.col("avg_prev")), "spike")
        .otherwise("ok")
    )
    return out.select("run_id", "feed", "added", "total", "avg_prev", flag.alias("flag"))


def dirty_ratio(runs: DataFrame, threshold: float = 0.2, jump: float = 2.0) -> DataFrame:
    """Per committed run: share rejected, the previous run's share, and 'rising' when the share
    passes ``threshold`` and at least ``jump`` times the previous one."""
    c = committed(runs).select(
        "run_id", "feed", "dirty", "validated",
        F.when(F.col("validated") != 0, F.col("dirty").cast("double") / F.col("validated").cast("double")).alias("ratio"),
    )
    w = Window.partitionBy("feed").orderBy("run_id")
    c = c.withColumn("prev_ratio", F.lag("ratio").over(w))
    rising = (F.col("ratio") > threshold) & (F.col("prev_ratio").isNull() | (F.col("ratio") > jump * F.col("prev_ratio")))
    return c.withColumn("flag", F.when(F.coalesce(rising, F.lit(False)), "rising").otherwise("ok"))


def incidents(runs: DataFrame) -> DataFrame:
    """Unbroken sequences of bad runs of a feed, with their causes and the run that ended them.

    A run is bad if it crashed, or if ``row_growth`` or ``dirty_ratio`` flags it. Numbering the good runs of a
    feed as they pass gives all bad runs between two good ones the same number.
    """
    flags = row_growth(runs).where(F.col("flag").isin("stalled", "spike")).select("run_id", "flag")
    flags = flags.unionByName(dirty_ratio(runs).where(F.col("flag") == "rising").select("run_id", "flag"))
    flags = flags.unionByName(runs.where(F.col("finished_at").isNull()).select("run_id", F.lit("crashed").alias("flag")))
    causes = flags.groupBy("run_id").agg(F.collect_set("flag").alias("causes"))
    by_run = Window.partitionBy("feed").orderBy("run_id")
    judged = (
        runs.select("run_id", "feed", "started_at")
        .join(causes, "run_id", "left")
        .withColumn("next_start", F.lead("started_at").over(by_run))
        .withColumn("island", F.count_if(F.col("causes").isNull()).over(by_run))
    )
    return (
        judged.where(F.col("causes").isNotNull())
        .groupBy("feed", "island")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count(F.lit(1)).alias("runs"),
            F.min_by("started_at", "run_id").alias("started_at"),
            F.max_by("next_start", "run_id").alias("resolved_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("causes")))).alias("causes"),
        )
        .drop("island")
    )
