"""Judges crawled pages by the URL lists that were in force on the day of their capture.

A list is a history of dated entries: a domain was added to a category or taken off it. Each entry
becomes an interval that ends with the next one for the same domain and category. A capture is
judged by the entries in force on its day for its host and every domain above it.

Defined results: a null URL, or one without a host, is not listed. Of several entries for one
domain, category and day, a removal counts. The entry of the longest domain decides; among equals
one that blocks, then the first category. Repeated rows each get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def url_host(url: Column) -> Column:
    """Host in lower case without a final dot; empty if there is none."""
    return F.coalesce(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def listing_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``category``, ``blocks`` and the days ``valid_from`` (included) to ``valid_to`` (not).

    ``entries`` has ``domain``, ``category``, ``blocks``, ``listed`` (false: taken off) and ``entry_date``.
    Entries of one day are merged first, so a domain has one row a day at most.
    """
    days = (
        entries.filter("domain IS NOT NULL AND entry_date IS NOT NULL")
        .groupBy(F.lower("domain").alias("domain"), "category", "entry_date")
        .agg(F.min(F.coalesce("listed", F.lit(True))).alias("listed"), F.max("blocks").alias("blocks"))
    )
    following = F.lead("entry_date").over(W.partitionBy("domain", "category").orderBy("entry_date"))
    return (
        days.select("domain", "category", "blocks", "listed", F.col("entry_date").alias("valid_from"), F.coalesce(following, F.lit("9999-12-31").cast("date")).alias("valid_to"))
        .filter("listed")
        .drop("listed")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", date_col: str = "fetched_on") -> DataFrame:
    """``captures`` with ``blocked``, and the ``listed_domain``, ``list_category`` and ``listed_since`` that decided.

    Hosts repeat, so each host and day is judged once and then joined back to its captures.
    """
    added = ("blocked", "listed_domain", "list_category", "listed_since")
    own = captures.select(*[F.col(f"`{c}`") for c in captures.columns if c not in added])
    host, day = url_host(own[url_col]), own[date_col].cast("date")
    visits = own.select(host.alias("host"), day.alias("day")).filter("host <> '' AND day IS NOT NULL").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = visits.select("host", "day", F.explode(above).alias("domain"))
    active = asked.join(listing_intervals(entries), "domain").filter("valid_from <= day AND day < valid_to")
    first = active.groupBy("host", "day", "domain").agg(F.max("blocks").alias("blocks"), F.min_by(F.struct("category", "valid_from"), F.struct(~F.col("blocks"), F.col("category"))).alias("entry"))
    verdicts = first.groupBy("host", "day").agg(F.max_by(F.struct("blocks", "domain", "entry"), F.length("domain")).alias("verdict"))
    joined = own.join(verdicts.select(F.col("host").alias("_host"), F.col("day").alias("_day"), "verdict"), (host == F.col("_host")) & (day == F.col("_day")), "left")
    return joined.select(
        *[own[c] for c in own.columns],
        F.coalesce("verdict.blocks", F.lit(False)).alias("blocked"),
        F.col("verdict.domain").alias("listed_domain"),
        F.col("verdict.entry.category").alias("list_category"),
        F.col("verdict.entry.valid_from").alias("listed_since"),
    )
