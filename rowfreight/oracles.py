"""Reference SQL of the reports that plain SQL can state, kept beside the code.

Each ``<query>.sql`` file under ``rowfreight/plans/sql``,
``rowfreight/sources/sql`` or ``rowfreight/streaming/sql`` computes the same rows as the query of that name,
over the service's tables registered as views under their own names. The
tests run them with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "plans" / "sql", _ROOT / "sources" / "sql", _ROOT / "streaming" / "sql"]


def reference_sql() -> dict[str, str]:
    """Query name to SQL text."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text(encoding="utf-8")
    return out
