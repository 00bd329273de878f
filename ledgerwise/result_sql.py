"""SQL statements that state, over the plain tables, what some jobs return.

Each ``<job>.sql`` file sits beside the module that implements the job and is
written for DuckDB with every table registered as a view under its own name.
The test suite runs them to cross-check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def available() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def load(name: str) -> str:
    return available()[name].read_text(encoding="utf-8")
