"""Which fields JSON records hold, for deciding on a fixed schema and noticing when a source changes."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
FOUND = "path string, kind string, n long, records long, first_seen timestamp_ntz, last_seen timestamp_ntz"


def field_counts(record: str) -> dict[tuple[str, str], int]:
    """How often each path has a value of each kind in one record. ``$`` is the record, ``.name`` a field, ``[]`` an element."""
    counts: dict[tuple[str, str], int] = {}
    open_values = [("$", json.loads(record, parse_int=float))]  # int() refuses very long numbers
    while open_values:
        path, value = open_values.pop()
        key = path, KINDS[type(value)]
        counts[key] = counts.get(key, 0) + 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", v) for v in value]
    return counts


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path and kind in a batch, not in each record."""
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us")]
    for batch in batches:
        totals: dict[tuple[str, str], list] = {}
        for record, seen in zip(batch["record"].to_pylist(), batch["seen_at"].cast(pa.int64()).to_pylist(), strict=True):
            for key, n in field_counts(record).items():
                total = totals.setdefault(key, [0, 0, None, None])
                total[0] += n
                total[1] += 1
                if seen is not None and (total[2] is None or seen < total[2]):
                    total[2] = seen
                if seen is not None and (total[3] is None or seen > total[3]):
                    total[3] = seen
        # A name may hold half of a surrogate pair, which no text column can.
        rows = [(path.encode(errors="replace").decode(), kind, *total) for (path, kind), total in totals.items()]
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], [x.split()[0] for x in FOUND.split(", ")])


def field_inventory(records: DataFrame) -> DataFrame:
    """Per path and kind of value in the JSON texts ``record``: values ``n``, ``records`` that have one, and the first
    and last time they were fetched (``seen_at``). Of a key repeated within an object the last counts."""
    found = records.select("record", F.col("seen_at").cast("timestamp_ntz").alias("seen_at")).mapInArrow(_fields, FOUND)
    return found.groupBy("path", "kind").agg(
        F.sum("n").alias("n"), F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
