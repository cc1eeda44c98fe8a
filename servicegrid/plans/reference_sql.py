"""Reference SQL that restates what each query returns, for checking the Spark plans.

Each `sql/<name>.sql` file holds the final SELECT of one query, written for
DuckDB over the input tables registered as views under their file names. They
share `sql/_prelude.sql`, which defines the current entity tables, the mirror,
live incidents, the board and the KPI views as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "_prelude"


def reference_names() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def compose(prelude: str, body: str) -> str:
    """Prefix a query's SELECT with the shared definitions."""
    return f"{prelude.rstrip()}\n{body.strip()}\n"


def prelude_sql() -> str:
    """The shared definitions every reference statement starts with."""
    return (SQL_DIR / f"{PRELUDE}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query `name`."""
    return compose(prelude_sql(), (SQL_DIR / f"{name}.sql").read_text())
