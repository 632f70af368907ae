"""Reference SQL stating what each query returns, for checking the Spark plans.

The SQL runs in DuckDB over the raw tables registered as views under their own
names. It states results directly (whole-text code-list extraction, joins by
value, window ranks) and shares no code with the Spark plans, so agreement
between the two is evidence that both are right. Files live in ``sql/``: three
shared definitions (code lists, arrivals fact, US temperatures) and one file per
query named after it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("code_labels", "arrivals_fact", "us_temperatures")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def shared_definitions() -> str:
    """The shared CTEs, comma-separated, without the leading WITH."""
    return ",\n".join(_read(n) for n in SHARED)


def query_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def query_sql(name: str) -> str:
    """Complete SQL of one query, shared definitions included."""
    body = _read(name)
    if body[:4].upper() == "WITH":
        return f"WITH {shared_definitions()},\n{body[4:].lstrip()}"
    return f"WITH {shared_definitions()}\n{body}"


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in query_names()}
