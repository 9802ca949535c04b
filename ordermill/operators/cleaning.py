"""Deduplication, validation and typing of raw order lines.

A raw line carries the seven feed fields as text plus its position (``file_name``,
``line_no``). File order is that position; a redelivered line repeats it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.parsing import (
    amount_is_negative,
    any_missing,
    order_date,
    parse_amount,
    parse_timestamp,
)

FEED_COLUMNS = ["order_id", "customer_id", "amount", "status", "created_at", "updated_at", "channel"]
LINE_KEY = ["file_name", "line_no"]
FILE_ORDER = ["file_name", "line_no"]

# Rule names, in the order reasons are reported.
MISSING_VALUE = "missing_value"
AMOUNT_NOT_NUMERIC = "amount_not_numeric"
AMOUNT_NEGATIVE = "amount_negative"
BAD_TIMESTAMP = "bad_timestamp"
BAD_CURSOR = "bad_cursor"
REASONS = [BAD_CURSOR, MISSING_VALUE, AMOUNT_NOT_NUMERIC, AMOUNT_NEGATIVE, BAD_TIMESTAMP]

CLEAN_COLUMNS = ["order_id", "customer_id", "amount", "status", "created_at", "updated_at", "channel", "order_date"]


def with_cursor(lines: DataFrame, cursor_text: str = "updated_at", name: str = "cursor") -> DataFrame:
    """Adds the parsed load cursor; null where the text is not a valid time."""
    return lines.withColumn(name, parse_timestamp(cursor_text))


def distinct_lines(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per physical line; redelivered copies are identical, so any copy will do.

    Plans as a partial then final hash aggregate, so a line copied many times is
    reduced on the map side before the shuffle.
    """
    return lines.dropDuplicates(list(key))


def dedup_latest(
    lines: DataFrame,
    key: str | Sequence[str] = "order_id",
    cursor: str = "cursor",
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Keeps, per key, the row with the greatest cursor; equal cursors go to the first row in
    ``order``. Rows with a null cursor are left out.

    ``row_number() = 1`` plans with a ``WindowGroupLimit`` before and after the shuffle, so a
    hot key is cut to one row per map task before it is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # The hash comes first because numbers sort faster than texts.
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(F.col(cursor).desc(), *[F.col(c).asc() for c in order])
    return (
        lines.where(F.col(cursor).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def rejection_reasons(
    required: Sequence[str] = FEED_COLUMNS,
    amount: str | None = "amount",
    timestamps: Sequence[str] = ("created_at", "updated_at"),
    extra_rules: Mapping[str, Column] | None = None,
) -> Column:
    """Array of broken rule names, in report order; empty when the row is clean.

    Every rule evaluates to true or false (never null), so each row lands on exactly one
    side. ``extra_rules`` maps further rule names to boolean columns that flag a row dirty.
    """
    rules: list[tuple[str, Column]] = []
    if required:
        rules.append((MISSING_VALUE, any_missing(required)))
    if amount is not None:
        a = F.col(amount)
        rules.append((AMOUNT_NOT_NUMERIC, a.isNotNull() & (a != "") & parse_amount(a).isNull()))
        rules.append((AMOUNT_NEGATIVE, amount_is_negative(a)))
    if timestamps:
        bad = None
        for t in timestamps:
            b = parse_timestamp(t).isNull()
            bad = b if bad is None else bad | b
        rules.append((BAD_TIMESTAMP, bad))
    for name, rule in (extra_rules or {}).items():
        rules.append((name, F.coalesce(rule, F.lit(False))))
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules]))


def validate(lines: DataFrame, **rule_options) -> DataFrame:
    """Adds ``reasons`` and ``is_dirty`` to each row."""
    return lines.withColumn("reasons", rejection_reasons(**rule_options)).withColumn(
        "is_dirty", F.size("reasons") > 0
    )


def typed_orders(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed fact rows: amount as money, times as ``timestamp_ntz``, the order's calendar day."""
    created = parse_timestamp("created_at")
    return validated.select(
        "order_id",
        "customer_id",
        parse_amount("amount").alias("amount"),
        "status",
        created.alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        "channel",
        order_date(created).alias("order_date"),
        *keep,
    )


def latest_valid_versions(lines: DataFrame) -> DataFrame:
    """The dedup step of a load: cursor parsed, latest version per order kept."""
    return dedup_latest(with_cursor(lines))


def validated_orders(lines: DataFrame) -> DataFrame:
    """Latest version per order with its rejection reasons."""
    return validate(latest_valid_versions(lines))


def clean_orders(lines: DataFrame) -> DataFrame:
    """Clean side of the validated, deduplicated lines, as typed fact rows."""
    return typed_orders(validated_orders(lines).where(~F.col("is_dirty")))


def bad_cursor_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines whose cursor is not a valid time; they never enter dedup."""
    return distinct_lines(with_cursor(lines).where(F.col("cursor").isNull())).withColumn(
        "reasons", F.array(F.lit(BAD_CURSOR))
    )


def rejected_orders(lines: DataFrame) -> DataFrame:
    """All rejects of a load: bad-cursor lines and dirty latest versions, with reasons."""
    cols = [*FEED_COLUMNS, *LINE_KEY, "reasons"]
    dirty = validated_orders(lines).where(F.col("is_dirty")).select(*cols)
    return bad_cursor_lines(lines).select(*cols).unionByName(dirty)
