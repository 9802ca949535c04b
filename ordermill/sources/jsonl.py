"""JSON-lines output: one JSON object per line, null fields written as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_JSON_KEYS = ["order_id", "customer_id", "amount", "status", "created_at", "updated_at", "channel", "order_date"]

# Keep null fields instead of dropping the key, the JSON writer's default.
KEEP_NULLS = {"ignoreNullFields": "false"}


def as_json(rows: DataFrame, keys: Sequence[str], id_col: str | None = None) -> DataFrame:
    """``(id_col, json)`` with the listed columns as one JSON object per row. Decimals are
    JSON numbers; times and dates are ISO-8601 local strings."""
    body = F.to_json(F.struct(*keys), KEEP_NULLS).alias("json")
    return rows.select(id_col, body) if id_col else rows.select(body)


def orders_as_json(orders: DataFrame) -> DataFrame:
    return as_json(orders, ORDER_JSON_KEYS, "order_id")


def write_json_lines(texts: DataFrame, path: str, column: str = "json") -> None:
    """Replaces the folder at ``path`` with the text column, one value per line."""
    texts.select(column).write.mode("overwrite").text(path)
