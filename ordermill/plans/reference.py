"""Reference SQL for the jobs, written for DuckDB over the input tables as views.

Each ``sql/<name>.sql`` states what job ``<name>`` returns, independently of the Spark
plan. A file may use another as a subquery by writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def reference_sql(name: str) -> str:
    """The self-contained SQL text of ``name``, with every include expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return _INCLUDE.sub(lambda m: f"({reference_sql(m.group(1))})", body)


def reference_names() -> list[str]:
    """Names that have reference SQL, including shared building blocks."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
