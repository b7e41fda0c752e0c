"""DuckDB statements of what the jobs return.

Each ``sql/{job}.sql`` file states, over the stored tables registered as views
under their own names, the rows the job of the same name returns with its
default parameters. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
