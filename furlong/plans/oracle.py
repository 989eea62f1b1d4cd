"""DuckDB SQL that states what a query returns, one `.sql` file per query in a `sql/` folder beside it.

The SQL is written independently of the Spark plans and runs over the same Parquet
tables registered as views under their names; tests compare both results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parents[1] / "analysis" / "sql"]


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
