"""Whole-file CSV uploads: repeated receipts, the header gate and record parsing.

Each row of the uploads table is one received file with its full text. Receipts of the
same file name are reduced to the latest one with built-in aggregates; only the record
split, which must follow quotes across lines, runs in Python: one file at a time inside
``mapInPandas``, with files spread over tasks by name.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.csv_text import BOM, parse_records, split_text
from ordermill.operators.cleaning import FEED_COLUMNS
from ordermill.sources.csv_folder import record_schema

RECORD_SCHEMA = record_schema(FEED_COLUMNS)


def repeated_receipts(files: DataFrame) -> DataFrame:
    """File names received more than once, with first and last receipt time and whether
    every receipt carried the same bytes. min = max over the contents decides that
    exactly, and the aggregate keeps two texts per name and task, not every copy."""
    return (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min("content") == F.max("content")).alias("identical"),
        )
        .where(F.col("receipts") >= 2)
    )


def latest_receipts(files: DataFrame) -> DataFrame:
    """One row per file name: the content of its latest receipt."""
    return files.groupBy("file_name").agg(
        F.max_by("content", "received_at").alias("content"), F.max("received_at").alias("received_at")
    )


def header_gate(files: DataFrame, expected=FEED_COLUMNS) -> DataFrame:
    """The verdict of ``judge_headers`` on the first line of each file's latest receipt."""
    text = F.regexp_replace(F.col("content"), "^" + BOM, "")
    first_line = F.regexp_replace(F.split(text, "\n", 2)[0], "\r$", "")
    return judge_headers(latest_receipts(files).select("file_name", first_line.alias("header")), expected)


def judge_headers(headers: DataFrame, expected=FEED_COLUMNS) -> DataFrame:
    """Per file, the names on its first line (``header``) beside the expected column list, the
    missing and extra names and a verdict: missing_columns, extra_columns, reordered or ok."""
    want = F.array(*[F.lit(c) for c in expected])
    checked = headers.select("file_name", F.split("header", ",").alias("header")).select(
        "file_name",
        "header",
        F.filter(want, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(want, c)).alias("extra"),
    )
    verdict = (
        F.when(F.size("missing") > 0, "missing_columns")
        .when(F.size("extra") > 0, "extra_columns")
        .when(F.col("header") != want, "reordered")
        .otherwise("ok")
    )
    return checked.withColumn("verdict", verdict)


def split_records(file_name: str, content: str, columns=FEED_COLUMNS):
    """Yields one tuple per data record of one CSV text, in the order of RECORD_SCHEMA.

    The header binds names to positions; a record with another field count is malformed
    and keeps its raw text instead of values. Blank lines are skipped.
    """
    texts = list(split_text(content))
    header = None
    for record_no, (text, fields) in enumerate(zip(texts, parse_records(texts), strict=True)):
        if header is None:
            width, header = len(fields), {name: i for i, name in reversed(list(enumerate(fields)))}
        elif len(fields) != width:
            raw = text.removesuffix("\n").removesuffix("\r")
            yield (file_name, record_no, *([None] * len(columns)), True, raw)
        else:
            values = [fields[header[c]] if c in header else None for c in columns]
            yield (file_name, record_no, *values, False, None)


def _parse_batches(batches):
    names = RECORD_SCHEMA.fieldNames()
    for pdf in batches:
        rows = [r for f, c in zip(pdf["file_name"], pdf["content"]) for r in split_records(f, c)]
        yield pd.DataFrame(rows, columns=names)


def upload_records(files: DataFrame) -> DataFrame:
    """Every data record of the latest receipt of each uploaded file, by header name."""
    latest = latest_receipts(files).select("file_name", "content")
    return latest.repartition("file_name").mapInPandas(_parse_batches, RECORD_SCHEMA)
