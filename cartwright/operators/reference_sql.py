"""Reference SQL for the reports and audits, kept beside their Spark code.

Each ``sql/{name}.sql`` file states in plain SQL (DuckDB dialect, tables as
views under their own names) what the Spark job of the same name returns. The
test suite runs both and compares them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """Text of ``sql/{name}.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def reference_sql_names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
