"""Reference SQL: each query's expected answer written as plain SQL over the input tables.

The ``.sql`` files sit beside the operators that compute the same result
(``operators/sql`` and ``plans/sql``).  Tests run them in DuckDB over the same
Parquet tables, registered as views under their table names, and compare.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = (Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql")


def reference_sql(name: str) -> str:
    """The reference SQL of a query by name."""
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Every query that has reference SQL."""
    return sorted({p.stem for d in _DIRS if d.exists() for p in d.glob("*.sql")})
