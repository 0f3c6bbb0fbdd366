"""Reference SQL of the queries with exact results.

Each ``<query>.sql`` file beside the plan modules states in plain SQL (DuckDB
dialect, over views named like the raw tables) what the Spark job of the same
name returns. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
