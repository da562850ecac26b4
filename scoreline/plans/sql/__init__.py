"""SQL statements of what the views and reports return, written for an
embedded SQL engine (DuckDB dialect) over the same tables registered under
their own names. The test suite compares each view with its statement."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
