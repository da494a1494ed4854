"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes the same result as the job of that name
over the input tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
