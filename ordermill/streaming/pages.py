"""API order records landed from a stream of fetch attempts in which pages are fetched again.

Attempts of a url rank by number, then request time, then response id. Readers see the records of
each url's highest-ranked success, in whatever order attempts arrive. To take back records that a
later success replaces, nothing is rewritten: every batch appends its records and a small index of
its successful pages, and readers follow the index. So the cost of a batch depends on what
arrives, not on what has been stored.

A batch writes into folders of its own and appends its commit record last. One that stops before
the commit is run again into the same folders; one already committed is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators import api
from ordermill.operators.incremental import _read_or_empty
from ordermill.sources.jsonl import write_json_lines
from ordermill.streaming.api import RESPONSE_SCHEMA
from ordermill.streaming.feeds import read_landing
from ordermill.streaming.state import COMMIT_SCHEMA, run_to_end

PAGE_SCHEMA = T.StructType([*(f for f in RESPONSE_SCHEMA if f.name in ("url", *api.RANK)), T.StructField("batch_id", T.LongType())])
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class PageStore:
    """Landed pages under ``root``: ``records`` as a table, ``lines`` as JSON lines, ``pages`` as the index."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.records, self.lines, self.pages = (f"{self.root}/{name}" for name in ("records", "lines", "pages"))
        self.commits = f"{self.root}/_commits"
        self.checkpoint = f"{self.root}/_checkpoint"

    def committed(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.commits, COMMIT_SCHEMA).select("batch_id")

    def land(self, spark: SparkSession, attempts: DataFrame, batch_id: int) -> None:
        """Writes a batch's successful pages. A success that a higher one in the batch replaces is left out."""
        pages = api.best_successes(attempts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pages.select("url", *api.RANK).write.mode("overwrite").parquet(f"{self.pages}/batch_id={batch_id}")
            records = api.page_records(pages, "response_id")
            records.write.mode("overwrite").parquet(f"{self.records}/batch_id={batch_id}")
            write_json_lines(records.select(F.col("record").alias("json")), f"{self.lines}/batch_id={batch_id}")
        finally:
            pages.unpersist()

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([(batch_id, batch_id)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits)

    def current_records(self, spark: SparkSession) -> DataFrame:
        """The records that count now: those of each url's best success in a committed batch."""
        pages = _read_or_empty(spark, self.pages, PAGE_SCHEMA).join(self.committed(spark), "batch_id", "left_semi")
        current = api.latest_pages(pages).select("url", "response_id", "batch_id")
        records = _read_or_empty(spark, self.records, RECORD_SCHEMA)
        return records.join(current, ["url", "response_id", "batch_id"], "left_semi").drop("batch_id")


def run_page_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 8) -> PageStore:
    """Lands all attempts now in ``landing`` that earlier calls with the same ``root`` haven't."""
    store = PageStore(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.committed(spark).where(F.col("batch_id") == batch_id).isEmpty():
            store.land(spark, batch, batch_id)
            store.commit(spark, batch_id)

    run_to_end(read_landing(spark, landing, RESPONSE_SCHEMA, files_per_batch), handle, store.checkpoint)
    return store
