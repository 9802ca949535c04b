"""Loading a folder of CSV order exports: good files in, everything else set aside with its reason.

Files set aside for their header can be released later if its names still tell the columns.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.csv_text import parse_records
from ordermill.operators import uploads
from ordermill.operators.cleaning import BAD_CURSOR, CLEAN_COLUMNS, FEED_COLUMNS, dedup_latest, typed_orders, validate, with_cursor
from ordermill.sources.csv_folder import CsvFolder
from ordermill.workspace import fresh_dir

MALFORMED = "malformed"
POSITION = ["file_name", "record_no"]


@dataclass
class CsvLoad:
    """What a load wrote.

    * ``orders``: clean orders, one row each, with the file and number of the record kept
    * ``rejects``: records set aside, with file, number, ``reasons`` and, if malformed, their text
    * ``quarantined``: files left out as a whole, with header and verdict
    * ``report``: per file its verdict, the records read and how many were loaded, set aside or replaced by newer ones
    * ``source``: the folder that was read
    """

    orders: DataFrame
    rejects: DataFrame
    quarantined: DataFrame
    report: DataFrame
    source: CsvFolder


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def _load_records(spark: SparkSession, records: DataFrame, files: DataFrame, root: str, required: Sequence[str] = FEED_COLUMNS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean orders, rejects and the report of one run over ``records``, written below ``root``."""
    good = with_cursor(records.where(~F.col("malformed")))
    kept = validate(dedup_latest(good, order=POSITION), required=required).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders = _write(spark, typed_orders(kept.where(~F.col("is_dirty")), keep=POSITION), f"{root}/orders")
        reason = lambda name: F.array(F.lit(name)).alias("reasons")
        rejects = (
            records.where("malformed").select(*POSITION, *FEED_COLUMNS, "raw", reason(MALFORMED))
            .unionByName(good.where(F.col("cursor").isNull()).select(*POSITION, *FEED_COLUMNS, "raw", reason(BAD_CURSOR)))
            .unionByName(kept.where("is_dirty").select(*POSITION, *FEED_COLUMNS, "raw", "reasons"))
        )
        rejects = _write(spark, rejects, f"{root}/rejects")
    finally:
        kept.unpersist()
    counts = [df.groupBy("file_name").agg(F.count(F.lit(1)).alias(name)) for df, name in ((records, "records"), (orders, "loaded"), (rejects, "set_aside"))]
    report = files.select("file_name", "verdict")
    for count in counts:
        report = report.join(count, "file_name", "left")
    report = report.fillna(0).withColumn("replaced", F.col("records") - F.col("loaded") - F.col("set_aside"))
    return orders, rejects, _write(spark, report, f"{root}/report")


def load_csv_folder(spark: SparkSession, folder: str) -> CsvLoad:
    """Loads all CSV files below ``folder``. A missing folder fails the run; a bad file or record doesn't."""
    root = fresh_dir(spark, "csv-load")
    source = CsvFolder(spark, folder, root)

    gate = _write(spark, uploads.judge_headers(source.headers()), f"{root}/headers")
    quarantined = _write(spark, gate.where(F.col("verdict") != "ok"), f"{root}/quarantined")
    records = source.records(FEED_COLUMNS, gate.where(F.col("verdict") == "ok"))
    orders, rejects, report = _load_records(spark, records, gate, root)
    return CsvLoad(orders.select(*CLEAN_COLUMNS, *POSITION), rejects, quarantined, report, source)


_LOWER = str.maketrans(string.ascii_uppercase + " ", string.ascii_lowercase + "_")


def column_places(header: str) -> list[int] | None:
    """Where a header has each of the feed's columns (-1: no channel), then its number of columns; None if
    its names don't tell. Outer white space and the case of A-Z don't matter, and a space is an underscore."""
    names = [name.strip().translate(_LOWER) for fields in parse_records([header]) for name in fields]
    counts = {c: names.count(c) for c in FEED_COLUMNS}
    if counts.pop("channel") > 1 or set(counts.values()) != {1}:
        return None
    return [names.index(c) if c in names else -1 for c in FEED_COLUMNS] + [len(names)]


def bound_fields(raw: str, places: list[int]) -> list[str | None] | None:
    """A record's values of the feed's columns; None if it has another number of fields than its header."""
    fields = next(parse_records([raw]), [])
    return [fields[p] if p >= 0 else None for p in places[:-1]] if len(fields) == places[-1] else None


def release_quarantined(spark: SparkSession, load: CsvLoad) -> CsvLoad:
    """Loads the quarantined files whose columns can be told by name, as one more run, into the orders of ``load``.

    An order is added, or replaced by a strictly newer version; ``released`` marks those from released files. A
    missing channel is null and breaks no rule. Files whose names don't tell, or whose header runs over several
    lines, stay in quarantine. The rejects and the report are those of the released files. Releasing again changes nothing.
    """
    root = fresh_dir(spark, "csv-release")
    places = F.udf(column_places, "array<int>", useArrow=True)(F.array_join("header", ","))
    gate = _write(spark, load.quarantined.drop("places").withColumn("places", places), f"{root}/headers")
    files = gate.where("places IS NOT NULL")
    texts = load.source.records((), files, f"{root}/texts").join(files.select("file_name", "places"), "file_name")
    fields = F.udf(bound_fields, "array<string>", useArrow=True)("raw", "places")
    lacks_channel = F.col("places")[FEED_COLUMNS.index("channel")] < 0
    bound = _write(spark, texts.select(*POSITION, "raw", lacks_channel.alias("lacks_channel"), fields.alias("fields")), f"{root}/records")
    malformed = F.col("fields").isNull()
    records = bound.select(
        *POSITION, *[F.col("fields")[i].alias(c) for i, c in enumerate(FEED_COLUMNS)], malformed.alias("malformed"), F.when(malformed, F.col("raw")).alias("raw"),
        F.when(F.col("lacks_channel"), "none").otherwise(F.col("fields")[FEED_COLUMNS.index("channel")]).alias("checked_channel"),
    )
    required = [c for c in FEED_COLUMNS if c != "channel"] + ["checked_channel"]
    new, rejects, report = _load_records(spark, records, files, root, required)

    columns = [*CLEAN_COLUMNS, *POSITION, "released"]
    old = load.orders if "released" in load.orders.columns else load.orders.withColumn("released", F.lit(False))
    sides = old.select(F.struct(*columns).alias("old")).join(new.withColumn("released", F.lit(True)).select(F.struct(*columns).alias("new")), F.col("old.order_id") == F.col("new.order_id"), "full_outer")
    is_newer = F.col("old").isNull() | F.coalesce(F.col("new.updated_at") > F.col("old.updated_at"), F.lit(False))
    merged = _write(spark, sides.select(F.when(is_newer, F.col("new")).otherwise(F.col("old")).alias("row")).select("row.*"), f"{root}/fact")
    return CsvLoad(merged, rejects, gate.where("places IS NULL").drop("places"), report, load.source)
