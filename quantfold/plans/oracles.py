"""Reference SQL for the jobs, one ``.sql`` file per job in ``plans/sql``.

Each file is a DuckDB query over the raw tables registered as views under their own
names. They restate what a job returns in plain SQL, as an independent check of the
Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
