"""Text-to-value parsing rules for order fields, as Spark ``Column`` expressions.

The rules are strict on purpose: a value either names exactly one number or time, or
it is rejected, so that a bad row never turns into a wrong total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the rules mean it: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = r"[ \t\n\x0B\f\r]"

# A zoneless time: four-digit year (not 0000), 1-2 digit month, day, hour, minute and
# second, one or more whitespace characters between date and time, nothing around it.
TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + WHITESPACE + r"+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)

# A plain decimal number: optional sign, ASCII digits with an optional point (or a point
# and digits), optional exponent. Rejects nan, inf, hex floats, suffixes and underscores.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Money type: 16 integer digits and cents.
MONEY = "decimal(18,2)"

# Values that mean "missing" in the feeds, matched exactly (case and spaces count).
MISSING_SENTINELS = ("", "N/A")

DEFAULT_WATERMARK = "1900-01-01 00:00:00"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null, '' or exactly 'N/A'; never null itself."""
    c = _c(c)
    return c.isNull() | c.isin(*MISSING_SENTINELS)


def any_missing(cols) -> Column:
    """True when any of ``cols`` is missing."""
    return reduce(lambda a, b: a | b, [is_missing(c) for c in cols])


def strip_thousands(c: str | Column) -> Column:
    """Removes every comma wherever it stands ('1,950.00' -> '1950.00', '1,5' -> '15')."""
    return F.replace(_c(c), F.lit(","), F.lit(""))


def amount_text(c: str | Column) -> Column:
    """Amount text as it is parsed: commas removed, outer spaces trimmed."""
    return F.trim(strip_thousands(c))


def parse_amount(c: str | Column) -> Column:
    """Amount text to ``decimal(18,2)``, rounded half-up to cents; null when not a number.

    More than 16 integer digits after rounding also gives null.
    """
    t = amount_text(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY))


def amount_is_negative(c: str | Column) -> Column:
    """True when the amount is a number below zero ('-0.001' is, '-0.0' is not); else false."""
    t = amount_text(c)
    return F.coalesce(parse_amount(c).isNotNull() & (t.try_cast("double") < 0), F.lit(False))


def canonical_timestamp_text(c: str | Column) -> Column:
    """Collapses whitespace runs to one space and zero-pads one-digit fields."""
    one_space = F.regexp_replace(_c(c), WHITESPACE + "+", " ")
    return F.regexp_replace(one_space, r"(?<![0-9])([0-9])(?![0-9])", "0$1")


def parse_timestamp(c: str | Column) -> Column:
    """Zoneless time text to ``timestamp_ntz``; null unless it matches the pattern and names
    a real calendar time (no Feb 30, hour 24 or second 60). Independent of the session zone.

    Nearly all texts can be cast as they are; only the others are brought into canonical form first."""
    c = _c(c)
    time = F.coalesce(c.try_cast("timestamp_ntz"), canonical_timestamp_text(c).try_cast("timestamp_ntz"))
    return F.when(c.rlike(TIMESTAMP_PATTERN), time)


def order_date(created_at_ts: str | Column) -> Column:
    """Calendar day of a parsed creation time."""
    return F.to_date(_c(created_at_ts))


def delivery_date(file_name: str | Column) -> Column:
    """The YYYYMMDD date embedded in a drop file's name, as a date."""
    digits = F.regexp_extract(_c(file_name), r"_([0-9]{8})(?:_|\.)", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
