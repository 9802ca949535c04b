"""Ingest jobs for the other two order sources, the web shop's CSV uploads and the order
API's response log, plus the JSON-lines export of clean orders.

Jobs that land or set data apart write it under a fresh folder of the session's
checkpoint directory and return the rows they wrote.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import api, cleaning, multisource, uploads
from ordermill.sources.http import Fetch, fetch_pages, http_get
from ordermill.sources.jsonl import orders_as_json, write_json_lines
from ordermill.sources.tables import read_table
from ordermill.workspace import fresh_dir


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload names received more than once and whether all receipts were identical."""
    return uploads.repeated_receipts(_files(spark, data_dir))


def schema_contract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every upload; files that are not ok are listed in a quarantine
    table for the load to leave out."""
    gate = uploads.header_gate(_files(spark, data_dir))
    gate.where(F.col("verdict") != "ok").write.parquet(f"{fresh_dir(spark, 'upload-gate')}/quarantined_files")
    return gate


def upload_records_landed(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Parses the uploads once into a landing folder: good records and, apart, the
    malformed ones with their file. A bad record never fails the run."""
    root = fresh_dir(spark, "uploads")
    uploads.upload_records(files).write.partitionBy("malformed").parquet(f"{root}/records")
    return spark.read.schema(uploads.RECORD_SCHEMA).parquet(f"{root}/records").select(*uploads.RECORD_SCHEMA.fieldNames())


def csv_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of each upload (its latest receipt), bound to the header's names."""
    return upload_records_landed(spark, _files(spark, data_dir))


def land_api_records(spark: SparkSession, responses: DataFrame, out_dir: str) -> tuple[int, DataFrame]:
    """Writes the records of succeeding pages as JSON lines to ``out_dir/records`` and the
    failed pages to ``out_dir/failures``. When no page succeeded the previous records are
    left as they are. Returns the record count and the records as written."""
    records, failures = api.split_pages(responses)
    staged = f"{out_dir}/landing/{uuid.uuid4().hex}"
    records.write.parquet(staged)
    landed = spark.read.parquet(staged)
    count = landed.count()
    failures.write.mode("overwrite").parquet(f"{out_dir}/failures")
    if count > 0:
        write_json_lines(landed.select(F.col("record").alias("json")), f"{out_dir}/records")
    return count, landed


def api_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the final successful response of each API page, landed as JSON lines."""
    _, landed = land_api_records(spark, _responses(spark, data_dir), fresh_dir(spark, "api-landing"))
    return landed.select(*api.RECORD_COLUMNS)


def api_order_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed API records as typed order rows."""
    records, _ = api.split_pages(_responses(spark, data_dir))
    return api.typed_records(records).select(*api.TYPED_COLUMNS)


@dataclass
class LandedPages:
    """``pages``: one row per record of each landed url, or one without a record; ``failures``: urls that
    did not land, with status, error and body; ``records``: how many records were landed."""

    pages: DataFrame
    failures: DataFrame
    records: int


def fetch_and_land(spark: SparkSession, urls: DataFrame, out_dir: str, fetch: Fetch = http_get, backoff: float = 0.5, together: Column | None = None) -> LandedPages:
    """Fetches every url (5 s timeout, up to three requests for timeouts and 5xx), writes the records of
    all pages that are JSON arrays to ``out_dir/records`` as JSON lines and lists the failures.
    If no url landed, the records of the last call stay as they are. ``together`` is that of ``fetch_pages``."""
    run = f"{out_dir.rstrip('/')}/runs/{uuid.uuid4().hex}"
    # Answers are written before anything reads them, so that no page is requested again.
    fetch_pages(urls, fetch, backoff=backoff, together=together).write.parquet(f"{run}/answers")
    answers = spark.read.parquet(f"{run}/answers")
    elements = F.when(F.col("status_code") == 200, api.array_elements(F.col("body")))
    judged = answers.withColumn("elements", elements).withColumn("landed", F.col("elements").isNotNull())
    judged.select("url", F.col("attempts").alias("requests"), "status_code", "landed", F.posexplode_outer("elements").alias("position", "record")).write.parquet(f"{run}/pages")
    judged.where(~F.col("landed")).select("url", "status_code", "error", "body").write.parquet(f"{run}/failures")
    pages = spark.read.parquet(f"{run}/pages").withColumn("order_id", F.get_json_object("record", "$.order_id"))
    landed = pages.agg(F.count_if("landed").alias("rows"), F.count("record").alias("records")).first()
    if landed["rows"]:
        write_json_lines(pages.where(F.col("record").isNotNull()).select(F.col("record").alias("json")), f"{out_dir}/records")
    return LandedPages(pages, spark.read.parquet(f"{run}/failures"), landed["records"])


def api_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per API page: attempts, final status, outcome and whether a retry is worth it."""
    return api.retry_plan(_responses(spark, data_dir))


def fact_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders written as JSON lines (null fields kept), replacing the last export;
    returns (order_id, json) as written."""
    rows = orders_as_json(cleaning.clean_orders(read_table(spark, data_dir, "order_feed")))
    path = f"{fresh_dir(spark, 'export')}/orders"
    write_json_lines(rows, path)
    written = spark.read.text(path).select(F.col("value").alias("json"))
    return written.select(F.get_json_object("json", "$.order_id").alias("order_id"), "json")


def _sources(spark: SparkSession, data_dir: str, records: DataFrame) -> list[DataFrame]:
    """Rows of the drop feed, the uploads (given by their records) and the API in one shape."""
    feed = multisource.feed_rows(read_table(spark, data_dir, "order_feed"))
    return [feed, multisource.upload_rows(records), multisource.api_source(_responses(spark, data_dir))]


def multi_source_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from the drop feed, CSV uploads and the API as one deduplicated, validated
    fact, one row per order with the source of the version kept."""
    return multisource.clean_union(*_sources(spark, data_dir, upload_records_landed(spark, _files(spark, data_dir))))


def row_fate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every row that the three sources delivered, counted per source."""
    records = upload_records_landed(spark, _files(spark, data_dir))
    feed, upload, from_api = _sources(spark, data_dir, records)
    # Each line counts as often as it is stored; all copies but one are repeated.
    copies = read_table(spark, data_dir, "order_feed").groupBy(*cleaning.LINE_KEY).count().where("count > 1")
    repeated = copies.select(F.lit("feed").alias("source"), F.explode(F.array_repeat(F.lit("repeated"), (F.col("count") - 1).cast("int"))).alias("fate"))
    malformed = records.where("malformed").select(F.lit("upload").alias("source"), F.lit("malformed").alias("fate"))
    return multisource.row_fates(repeated.unionByName(malformed), feed.unionByName(upload).unionByName(from_api))


def api_fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches every page URL of the response log again on the executors (5 s timeout, up
    to three attempts for timeouts and 5xx, none after a 4xx); the results are written
    once and read back, so a task retried by Spark never fetches into the result twice."""
    fetched = fetch_pages(_responses(spark, data_dir).select("url"), backoff=0.2)
    path = f"{fresh_dir(spark, 'fetch')}/pages"
    fetched.write.parquet(path)
    return spark.read.parquet(path)
