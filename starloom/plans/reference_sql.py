"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each ``sql/<query>.sql`` file is the final SELECT of one report; it runs after the shared
prefix in ``sql/invoice_lines_prefix.sql``, which cleans and routes a view named
invoice_lines.  A body that needs extra common table expressions starts with a comma,
continuing the prefix's WITH list.  Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PREFIX = "invoice_lines_prefix"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != PREFIX)


def reference_sql(name: str) -> str:
    """The full statement for ``name``: the cleaning prefix followed by the report's SELECT."""
    with open(os.path.join(SQL_DIR, PREFIX + ".sql")) as fh:
        prefix = fh.read()
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        body = fh.read()
    return prefix + body
