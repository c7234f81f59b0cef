"""Reference SQL for some jobs, written for DuckDB over the raw tables.

Each ``sql/<job>.sql`` file states what one job returns, independently of the
Spark code; ``sql/chain.sql`` holds the shared steps (bronze, silver,
features, rules, risk) as CTEs and is prefixed to every job's SQL.  Tables are
referenced by name, so the caller registers the raw tables as views.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CHAIN = "chain"


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    chain = (SQL_DIR / f"{CHAIN}.sql").read_text()
    if body.lstrip().upper().startswith("WITH "):
        raise ValueError(f"{name}.sql must be a plain SELECT; shared steps belong in {CHAIN}.sql")
    return f"{chain.rstrip()}\n{body}"


def reference_queries() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != CHAIN}
