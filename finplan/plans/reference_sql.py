"""Reference SQL for the jobs, written independently in DuckDB's dialect.

Each ``sql/<job>.sql`` file states what the same-named job returns, over the
stored tables registered as views under their own names.  The files serve as
executable specifications in tests; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
