"""Independent DuckDB SQL reference implementations of some queries, used to verify them in tests."""

from __future__ import annotations

from pathlib import Path


def get_statement(name: str) -> str:
    """Return the reference SQL for the function ``name`` in :mod:`celltide.llm.queries`."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
