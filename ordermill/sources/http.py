"""HTTP fetch of page URLs on the executors, with a timeout and bounded retries.

A table of URLs is spread over tasks; each task fetches several of its URLs at the same time
with ``mapInPandas`` and returns one row per URL: attempts made, the final status, body
and transport error. Timeouts, connection errors and 5xx answers are retried with a
growing pause, up to ``max_attempts``; any other answer, a 4xx above all, ends the URL.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# (status or None, body or None, transport error or None) for one GET. Threads of a task share it.
Fetch = Callable[[str, float], tuple]


def http_get(url: str, timeout: float) -> tuple:
    """One GET; an HTTP error status is an answer, a network failure is an error."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except (urllib.error.URLError, TimeoutError, ConnectionError, OSError) as e:
        return None, None, f"{type(e).__name__}: {e}"


def is_transient(status: int | None) -> bool:
    return status is None or 500 <= status <= 599


def fetch_with_retry(url: str, fetch: Fetch, timeout: float, max_attempts: int, backoff: float) -> tuple:
    status = body = error = None
    attempt = 0
    for attempt in range(1, max_attempts + 1):
        status, body, error = fetch(url, timeout)
        if not is_transient(status):
            break
        if attempt < max_attempts:
            time.sleep(backoff * (2 ** (attempt - 1)))
    return url, attempt, status, body, error


def fetch_pages(
    urls: DataFrame,
    fetch: Fetch = http_get,
    timeout: float = 5.0,
    max_attempts: int = 3,
    backoff: float = 0.5,
    urls_per_task: int = 640,
    at_once: int = 32,
    together: Column | None = None,
) -> DataFrame:
    """One row per distinct ``url`` of ``urls``: attempts, final status, body and error.

    Fetching is waiting, so each task has up to ``at_once`` requests open, and the urls are spread over
    as many tasks as their number asks for. Urls with the same value of ``together`` are fetched by the
    same task, one group after another.
    """

    def run(batches):
        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                # A few answers at a time, as bodies may be large.
                for start in range(0, len(pdf), 4 * at_once):
                    part = pdf["url"][start : start + 4 * at_once]
                    rows = pool.map(lambda u: fetch_with_retry(u, fetch, timeout, max_attempts, backoff), part)
                    yield pd.DataFrame(list(rows), columns=FETCH_SCHEMA.fieldNames())

    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    tasks = max(1, -(-distinct.count() // urls_per_task))
    group = F.col("url") if together is None else together
    return distinct.repartition(tasks, group).sortWithinPartitions(group).mapInPandas(run, FETCH_SCHEMA)
