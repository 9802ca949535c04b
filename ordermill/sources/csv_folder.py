"""CSV files of any size in a folder, read by many tasks each.

Spark cuts large files into splits at line ends, but a line end may lie in a quoted field, and whether
it does depends on everything before it. So the files are read twice. First every split reports,
for both possible starts (inside or outside a quoted field), how it would end and how many records
would begin in it. These reports are one small row per split; a running scan over the splits of
each file settles how each one really starts. Then every split cuts its own records. Records that
cross a cut arrive in pieces, which are put together by file and record number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.csv_text import BOM, open_after, parse_records, record_text

SPLITS = "file string, split long, ends_open_from_closed boolean, ends_open_from_open boolean, records_from_closed long, records_from_open long, header string"
PIECE = [T.StructField("piece_from", T.LongType()), T.StructField("piece", T.StringType())]


def record_schema(columns: Sequence[str]) -> T.StructType:
    """``file_name``, ``record_no`` from 1, the columns as text, ``malformed``, and ``raw`` for malformed records."""
    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("malformed", T.BooleanType()), T.StructField("raw", T.StringType())]
    )


def _file_names(uri: Column, folder: str) -> Column:
    """Names below ``folder`` of files given by their encoded addresses."""
    inside = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, F.lit(inside)) + len(inside))


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` names of all files in a folder. Scans pass over empty files, so the names come from Spark's own list of files."""
    uris = [(uri,) for uri in _text(spark, folder).inputFiles()]
    return spark.createDataFrame(uris, "uri string").select(_file_names(F.col("uri"), folder).alias("file"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines without their LF; the rows of a split come in file order."""
    name = _file_names(F.col("_metadata.file_path"), folder)
    return _text(spark, folder).select(name.alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


class _Split:
    """What is known of a split so far, for a start outside (0) and inside (1) a quoted field."""

    def __init__(self, file: str, split: int, first: str):
        self.key = (file, split)
        self.is_open = [False, True]
        self.records = [0, 0]
        self.header = first.removeprefix(BOM).removesuffix("\r") if split == 0 else None

    def add(self, lines: pa.Array, at_start: bool) -> None:
        quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
        filled = ~pc.is_in(lines, pa.array(["", "\r"], lines.type)).to_numpy(zero_copy_only=False)
        before = np.concatenate(([0], np.cumsum(filled)))
        for start in (0, 1):
            done = 0
            for i in quoted.tolist():
                if not self.is_open[start]:
                    self.records[start] += int(before[i + 1] - before[done])
                line = lines[i].as_py()
                self.is_open[start] = open_after(line.removeprefix(BOM) if at_start and i == 0 else line, self.is_open[start])
                done = i + 1
            if not self.is_open[start]:
                self.records[start] += int(before[-1] - before[done])

    def report(self) -> tuple:
        return (*self.key, *self.is_open, *self.records, self.header)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple]]:
    """Row ranges of a batch that belong to one split of one file."""
    keys = zip(batch["file"].to_pylist(), batch["split"].to_pylist(), strict=True)
    done = 0
    for key, rows in groupby(keys):
        n = sum(1 for _ in rows)
        yield done, n, key
        done += n


def _report_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in SPLITS.split(", ")]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.string()]
    current = None

    def row(split: _Split) -> pa.RecordBatch:
        return pa.record_batch([pa.array([v], t) for v, t in zip(split.report(), types, strict=True)], names)

    for batch in batches:
        for start, n, key in _runs(batch):
            lines = batch["line"].slice(start, n)
            new = current is None or current.key != key
            if new:
                if current:
                    yield row(current)
                current = _Split(*key, lines[0].as_py())
            current.add(lines, at_start=new and key[1] == 0)
    if current:
        yield row(current)


def split_starts(reports: DataFrame) -> DataFrame:
    """How each split starts: ``is_open``, in a quoted field or not, and ``first_record``, the number of the record that begins first in it.

    A split either ends the same way from both starts, or passes its start on, or turns it round. So
    the state at its end is that of the last split with a fixed end, turned as often as splits since then do.
    """
    in_file = Window.partitionBy("file").orderBy("split")
    so_far, earlier = in_file.rowsBetween(Window.unboundedPreceding, 0), in_file.rowsBetween(Window.unboundedPreceding, -1)
    closed, opened = F.col("ends_open_from_closed"), F.col("ends_open_from_open")
    turns = F.sum((closed & ~opened).cast("int")).over(so_far)
    fixed = F.last(F.when(closed == opened, F.struct(closed.cast("int").alias("end"), F.col("turns"))), ignorenulls=True).over(so_far)
    ends_open = (F.coalesce(F.col("fixed.end"), F.lit(0)) + F.col("turns") - F.coalesce(F.col("fixed.turns"), F.lit(0))) % 2 == 1
    begun = F.when(F.col("is_open"), F.col("records_from_open")).otherwise(F.col("records_from_closed"))
    return (
        reports.withColumn("turns", turns)
        .withColumn("fixed", fixed)
        .withColumn("is_open", F.coalesce(F.lag(ends_open).over(in_file), F.lit(False)))
        .select("file", "split", "is_open", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("first_record"))
    )


def record_rows(file: str, records: list[tuple[int, str]], columns: Sequence[str]) -> list[tuple]:
    """Whole records, given with their numbers, as ``record_schema`` has them. One with another number of fields than ``columns`` is malformed."""
    rows = []
    for (number, text), fields in zip(records, parse_records(t for _, t in records), strict=True):
        good = len(fields) == len(columns)
        rows.append((file, number, *(fields if good else [None] * len(columns)), not good, None if good else text))
    return rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _cut_records(batches: Iterator[pa.RecordBatch], columns: Sequence[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The records of each split; those that cross its edges as pieces of text."""
    key: tuple = ()
    held: list[str] = []
    is_open = carried = False
    number = 0

    def piece() -> list[tuple]:
        return [(key[0], number, *[None] * (len(columns) + 2), key[1], "\n".join(held))] if held else []

    for batch in batches:
        rows: list[tuple] = []
        for start, n, found in _runs(batch):
            lines = batch["line"].slice(start, n).to_pylist()
            if found != key:
                rows += piece()
                key, held = found, []
                is_open = carried = batch["is_open"][start].as_py()
                number = batch["first_record"][start].as_py() - 1
                if key[1] == 0:
                    lines[0] = lines[0].removeprefix(BOM)
            whole: list[tuple[int, str]] = []
            for line in lines:
                if not is_open:
                    if line in ("", "\r"):
                        continue
                    number += 1
                held.append(line)
                if '"' in line:
                    is_open = open_after(line, is_open)
                if not is_open:
                    if carried:
                        rows += piece()
                    elif number:  # record 0 is the header
                        whole.append((number, record_text(held)))
                    held, carried = [], False
            rows += [(*r, None, None) for r in record_rows(key[0], whole, columns)]
        if rows:
            yield _batch(rows, schema)
    if held:
        yield _batch(piece(), schema)


def _join_pieces(batches: Iterator[pa.RecordBatch], columns: Sequence[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        rows = [row for file, number, text in texts for row in record_rows(file, [(number, record_text([text]))], columns)]
        if rows:
            yield _batch(rows, schema)


class CsvFolder:
    """The CSV files below a folder. What the readings find is written to ``work_dir``, once."""

    def __init__(self, spark: SparkSession, folder: str, work_dir: str):
        self.spark, self.folder, self.work_dir = spark, folder, work_dir
        self.files = list_files(spark, folder)
        _lines(spark, folder).mapInArrow(_report_splits, SPLITS).write.parquet(f"{work_dir}/splits")
        self.splits = spark.read.schema(SPLITS).parquet(f"{work_dir}/splits")

    def headers(self) -> DataFrame:
        """``file_name`` and ``header``, the first line, of every file; an empty file has an empty one."""
        first = self.splits.filter("split = 0").select("file", "header")
        return self.files.join(first, "file", "left").select(F.col("file").alias("file_name"), F.coalesce("header", F.lit("")).alias("header"))

    def records(self, columns: Sequence[str], files: DataFrame, path: str | None = None) -> DataFrame:
        """The data records, as ``record_schema`` has them, of the files named by ``files``, whose header is ``columns``.

        They are written to ``path``, a new folder. Without columns every record comes as its text ``raw``.
        """
        path = path or f"{self.work_dir}/records"
        schema = record_schema(columns)
        arrow = pa.schema([(f.name, {T.LongType(): pa.int64(), T.BooleanType(): pa.bool_()}.get(f.dataType, pa.string())) for f in schema])
        with_pieces = pa.schema([*arrow, ("piece_from", pa.int64()), ("piece", pa.string())])
        starts = split_starts(self.splits).join(files.select(F.col("file_name").alias("file")), "file", "left_semi")
        # However Spark joins, all lines of a split meet in one task; the sort restores their order.
        lines = _lines(self.spark, self.folder).withColumn("seq", F.monotonically_increasing_id()).join(starts, ["file", "split"])
        cut = lines.sortWithinPartitions("file", "split", "seq").mapInArrow(lambda b: _cut_records(b, columns, with_pieces), T.StructType([*schema, *PIECE]))
        cut.write.parquet(path)
        landed = self.spark.read.schema(T.StructType([*schema, *PIECE])).parquet(path)
        in_order = F.array_sort(F.collect_list(F.struct("piece_from", "piece")))
        pieces = landed.filter("piece IS NOT NULL").groupBy("file_name", "record_no").agg(F.array_join(F.transform(in_order, lambda p: p["piece"]), "\n").alias("text"))
        return landed.filter("piece IS NULL").drop("piece_from", "piece").union(pieces.mapInArrow(lambda b: _join_pieces(b, columns, arrow), schema))
