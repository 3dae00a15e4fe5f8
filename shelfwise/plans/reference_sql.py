"""DuckDB reference SQL for the reports, used to test them against an independent engine.

``processed_catalogue.sql`` restates the cleaning and enrichment rules over the
landed tables (views ``feed_files``, ``listings`` and ``fx_rates``) as common
table expressions; each report's file adds its own expressions and the final
``SELECT``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_BASE = "processed_catalogue"


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _BASE)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for report ``name``."""
    report = (_DIR / f"{name}.sql").read_text()
    return (_DIR / f"{_BASE}.sql").read_text() + report
