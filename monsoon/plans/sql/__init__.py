"""Expected-rows SQL (DuckDB dialect) stating what several analyses return, over the landed tables
registered as views under their own names. Tests run each statement and compare its rows
with the Spark result."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The expected-rows statement for analysis ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
