"""Independent reference implementations of the queries in DuckDB SQL, over the dataset's tables.

``<query>.sql`` corresponds to the function of the same name in :mod:`celltide.plans`, and the tests
compare their results. A first line ``-- uses: a, b`` declares dependencies on shared CTEs in
``parts/``, which also holds the exact queries used to validate the approximate ones.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL as a self-contained statement."""
    return prepend_dependencies(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def load_fragment(name: str) -> str:
    """Load a shared SQL fragment from ``parts/`` as a self-contained statement."""
    return load_statement(f"parts/{name}")


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(text: str) -> str:
        first_line, _, rest = text.partition("\n")
        if not first_line.startswith(_USES_DIRECTIVE):
            return text
        for name in map(str.strip, first_line.removeprefix(_USES_DIRECTIVE).split(",")):
            ctes[name] = collect_ctes(
                (_SQL_FOLDER / "parts" / f"{name}.sql").read_text(encoding="utf-8")
            )
        return rest

    body = collect_ctes(sql)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"
