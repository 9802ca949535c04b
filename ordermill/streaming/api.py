"""API order records landed continuously as fetch attempts are logged.

The response log arrives as files in request order. Each micro-batch finds the urls that
got a 200 answer with a JSON array, splits those pages into records as the batch ingest
does, leaves out urls already landed by an earlier batch, and appends the records, as
JSON lines and as a table, before the batch's commit record. A replayed batch id is
skipped, so every record lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators import api
from ordermill.operators.incremental import _read_or_empty
from ordermill.sources.jsonl import write_json_lines
from ordermill.streaming.feeds import read_landing
from ordermill.streaming.state import COMMIT_SCHEMA, run_to_end

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class ApiStreamStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.records = f"{self.root}/records"
        self.lines = f"{self.root}/jsonl"
        self.commits = f"{self.root}/_commits"
        self.checkpoint = f"{self.root}/_checkpoint"

    def committed(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.commits, COMMIT_SCHEMA)

    def landed(self, spark: SparkSession) -> DataFrame:
        """Records of committed batches only."""
        records = _read_or_empty(spark, self.records, RECORD_SCHEMA)
        return records.join(F.broadcast(self.committed(spark).select("batch_id")), "batch_id", "left_semi")


def run_api_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> ApiStreamStore:
    store = ApiStreamStore(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.committed(spark).where(F.col("batch_id") == batch_id).limit(1).count():
            return
        successes = batch.where((F.col("status_code") == 200) & api.is_json_array(F.col("body")))
        records, _ = api.split_pages(successes)
        # One row per url landed so far: a size bounded by the page count.
        seen = store.landed(spark).select("url").distinct()
        # A batch that stopped before its commit is replayed into the same folder.
        new = records.join(seen, "url", "left_anti").select("url", "position", "record", "order_id")
        new.write.mode("overwrite").parquet(f"{store.records}/batch_id={batch_id}")
        written = _read_or_empty(spark, store.records, RECORD_SCHEMA).where(F.col("batch_id") == batch_id)
        write_json_lines(written.select(F.col("record").alias("json")), f"{store.lines}/batch={batch_id}")
        spark.createDataFrame([(batch_id, batch_id)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(store.commits)

    run_to_end(read_landing(spark, landing, RESPONSE_SCHEMA, files_per_batch), handle, store.checkpoint)
    return store
