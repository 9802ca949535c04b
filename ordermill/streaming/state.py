"""Versioned state tables for ``foreachBatch`` sinks, committed exactly once per batch.

A state table is a folder of versions plus a commit log. A micro-batch writes its new
version first and appends ``(version, batch_id)`` to the log last; the log is the commit.
A batch id already in the log is skipped, so a batch that Spark replays after a restart
(its offsets were logged but its commit was not) changes nothing twice, and a batch that
stopped before its commit is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.incremental import _read_or_empty

COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("batch_id", T.LongType())])


class StateTable:
    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self.commits = f"{self.root}/_commits"

    def last_commit(self, spark: SparkSession) -> tuple[int, int]:
        """(latest version, its batch id), or (0, -1) before the first commit."""
        row = _read_or_empty(spark, self.commits, COMMIT_SCHEMA).agg(
            F.max("version").alias("v"), F.max_by("batch_id", "version").alias("b")
        ).first()
        return (row["v"] or 0), (row["b"] if row["b"] is not None else -1)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        if version is None:
            version, _ = self.last_commit(spark)
        if version == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")

    def write(self, spark: SparkSession, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={version}")

    def commit(self, spark: SparkSession, version: int, batch_id: int) -> None:
        spark.createDataFrame([(version, batch_id)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits)


def run_to_end(stream: DataFrame, handle, checkpoint: str) -> None:
    """Runs ``handle(batch_df, batch_id)`` over everything the source has now, then stops.
    Progress is checkpointed, so a second call resumes where the first stopped."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
