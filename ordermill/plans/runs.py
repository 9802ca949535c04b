"""Monitoring jobs over the loader's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import runlog
from ordermill.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def watermark_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored watermark per feed."""
    return runlog.watermark_state(_runs(spark, data_dir))


def watermark_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed runs that stored a lower watermark than the run before."""
    return runlog.watermark_regressions(_runs(spark, data_dir))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: runs, crashes, durations and rows validated."""
    return runlog.run_duration_stats(_runs(spark, data_dir))


def crashed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that never committed and whether the same day recovered them."""
    return runlog.crashed_runs(_runs(spark, data_dir))


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a committed run between a feed's first and last run."""
    return runlog.missed_run_days(_runs(spark, data_dir))


def monitor_row_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and running staging total per committed run, flagged."""
    return runlog.row_growth(_runs(spark, data_dir))


def monitor_dirty_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share rejected per committed run, flagged when it jumps."""
    return runlog.dirty_ratio(_runs(spark, data_dir))


def feed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive bad runs of a feed as one incident, with causes, start and end."""
    return runlog.incidents(_runs(spark, data_dir))
