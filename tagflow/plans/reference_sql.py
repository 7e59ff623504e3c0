"""DuckDB statements that state what each job returns, used to test the Spark jobs.

``estimate_tables.sql`` defines the shared tables (reads to visits, network,
efficiency, expansion, timing) as common table expressions; each ``<job>.sql``
beside it is that job's final SELECT. The statements read views named like the
input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE = "estimate_tables.sql"


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _BASE)


def statement(name: str) -> str:
    """The full DuckDB statement of job ``name``."""
    base = (_HERE / _BASE).read_text()
    return base.rstrip() + "\n" + (_HERE / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
