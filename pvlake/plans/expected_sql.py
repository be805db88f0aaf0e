"""DuckDB statements of what some queries return, read from the ``sql`` folder.

Each file is named for what it computes and runs over the tables registered as
views under their own names.  Files ending in ``_keys`` state only the keys a
query returns (its other columns are open for keys held twice).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def full_results() -> dict[str, str]:
    """Statements that fix every column of their query's result."""
    return {k: v for k, v in statements().items() if not k.endswith("_keys")}
