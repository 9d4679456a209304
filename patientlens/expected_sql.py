"""SQL stating the expected result of the queries, an independent check of the Spark plans.

Each ``sql/<query>.sql`` file states what the query of that name returns, in
DuckDB's SQL dialect, over the input tables registered as views under their
table names (``patient_records``, ``patient_deliveries``,
``audit_trail``, ``user_activity``).  The
tests run both and compare the rows.  ``{name}`` stands for the common table
expression in ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in (SQL_DIR / "shared").glob("*.sql"):
        text = text.replace(f"{{{part.stem}}}", part.read_text().rstrip())
    return text


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
