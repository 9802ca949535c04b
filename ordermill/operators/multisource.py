"""One orders fact from all three sources: drop-feed lines, CSV upload records and API
records, deduplicated and validated together.

Every source is brought to the feed's shape (seven text fields), plus its name, the
columns it lacks, and a position that orders equal cursors: feed lines in file order,
then upload records by file and record number, then API records by url and position.
The union then goes through the feed's own cursor, dedup, rules and typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import api
from ordermill.operators.cleaning import FEED_COLUMNS, distinct_lines, rejection_reasons, typed_orders, with_cursor, dedup_latest

ORDER = ["_source_rank", "_within", "_pos"]
SOURCES = {"feed": 0, "upload": 1, "api": 2}


def _shape(df: DataFrame, source: str, within: str, pos: str, lacks) -> DataFrame:
    return df.select(
        *FEED_COLUMNS,
        F.lit(source).alias("source"),
        F.lit(SOURCES[source]).alias("_source_rank"),
        F.col(within).alias("_within"),
        F.col(pos).cast("bigint").alias("_pos"),
        lacks.alias("_lacks"),
    )


def feed_rows(lines: DataFrame) -> DataFrame:
    return _shape(distinct_lines(lines), "feed", "file_name", "line_no", F.array().cast("array<string>"))


def upload_rows(records: DataFrame) -> DataFrame:
    """Well-formed upload records. Their empty fields are '', so a null means that the file's header has no such column."""
    lacks = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEED_COLUMNS]))
    return _shape(records.where(~F.col("malformed")), "upload", "file_name", "record_no", lacks)


def api_rows(records: DataFrame) -> DataFrame:
    """API records as text fields: string values as they are, a numeric amount as its
    number text, other values and absent keys null. API records carry no channel."""
    f = lambda name: F.col(f"fields.{name}")
    shaped = records.withColumn("fields", api.record_fields(F.col("record"))).select(
        "url",
        "position",
        *[(api.amount_text if c == "amount" else api.string_value)(f(c)).alias(c) for c in FEED_COLUMNS if c != "channel"],
        F.lit(None).cast("string").alias("channel"),
    )
    return _shape(shaped, "api", "url", "position", F.array(F.lit("channel")))


def kept_versions(union: DataFrame) -> DataFrame:
    """The latest version of each order over all sources, with the rules it breaks."""
    latest = dedup_latest(with_cursor(union), order=ORDER)
    # A column its source lacks is swapped for a placeholder, so the missing-value rule
    # passes it over while still checking every column the source has.
    checked = [F.when(F.array_contains("_lacks", c), F.lit("present")).otherwise(F.col(c)).alias(f"_chk_{c}") for c in FEED_COLUMNS]
    return latest.select("*", *checked).withColumn("reasons", rejection_reasons(required=[f"_chk_{c}" for c in FEED_COLUMNS]))


def clean_union(feed: DataFrame, uploads: DataFrame, api_records: DataFrame) -> DataFrame:
    """Clean side of the deduplicated union, one row per order, with the kept row's source."""
    kept = kept_versions(feed.unionByName(uploads).unionByName(api_records))
    return typed_orders(kept.where(F.size("reasons") == 0), keep=["source"])


def row_fates(delivered: DataFrame, union: DataFrame) -> DataFrame:
    """How many rows of each source were loaded, superseded, rejected and so on.

    ``delivered`` has a row with ``source`` and ``fate`` for what never reached the ``union``: repeated and
    malformed rows. Of the others, those that dedup doesn't keep are superseded; they are counted as the
    difference, so only the kept rows are joined to nothing and no row is followed one by one.
    """
    n = F.count(F.lit(1)).alias("n")
    cursor = with_cursor(union).select("source", F.when(F.col("cursor").isNull(), "bad_cursor").otherwise("superseded").alias("fate"))
    kept = kept_versions(union).select("source", F.when(F.size("reasons") == 0, "loaded").otherwise("rejected").alias("fate"))
    counts = delivered.unionByName(cursor).groupBy("source", "fate").agg(n)
    kept = kept.groupBy("source", "fate").agg(n)
    taken = kept.select("source", F.lit("superseded").alias("fate"), (-F.col("n")).alias("n"))
    return counts.unionByName(kept).unionByName(taken).groupBy("source", "fate").agg(F.sum("n").alias("n")).where("n > 0")


def api_source(responses: DataFrame) -> DataFrame:
    records, _ = api.split_pages(responses)
    return api_rows(records)
