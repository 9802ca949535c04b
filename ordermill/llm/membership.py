"""A fixed-size filter of hashed keys: what a job may send to every executor at any input size.

Most hashes of a corpus occur once and can't match anything. Jobs that look for matches count the
hashes first, then leave out those that aren't in the filter. A full filter lets more keys pass
than it should, never fewer, so what follows must compare the keys themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 26


def key_filter(spark: SparkSession, keys: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """A bitmap of ``2**bits`` bits with the leading bits of every key (a mixed 64-bit hash, so that they spread evenly) set."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = (
        keys.select(F.shiftright(slot, 6).cast("int").alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
        .select("word", F.expr("shiftleft(one, bit)").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return spark.sparkContext.broadcast(bitmap.view(np.uint64))


def repeated_keys(keys: DataFrame, column: str, at_least: int = 2) -> DataFrame:
    """Keys on at least so many rows."""
    return keys.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= at_least).select(column)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether its bit is set."""
    slot = keys >> np.uint64(64 - int(len(bitmap) * 64).bit_length() + 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def same(left: Column, right: Column) -> Column:
    """Equality under which two nulls are equal."""
    return left.eqNullSafe(right)
