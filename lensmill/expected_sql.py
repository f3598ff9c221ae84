"""Load the reference DuckDB SQL that defines each query's expected result independently of the Spark code.

Each statement lives in ``sql/QUERY.sql`` in its query's package. It can reference the input tables and
the shared subqueries in ``operators/sql``, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from importlib.resources import files

_QUERY_PACKAGES = ("lensmill.plans", "lensmill.streaming")
_SHARED_PACKAGE = "lensmill.operators"


def load_expected_sql() -> dict[str, str]:
    """Return the reference SQL statements, including their shared CTEs, keyed by query name."""
    shared_ctes = _load_sql_statements(_SHARED_PACKAGE)
    return {
        name: _prepend_shared_ctes(statement, shared_ctes)
        for package in _QUERY_PACKAGES
        for name, statement in _load_sql_statements(package).items()
    }


def _load_sql_statements(package: str) -> dict[str, str]:
    sql_dir = files(package) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
    }


def _prepend_shared_ctes(statement: str, shared_ctes: dict[str, str]) -> str:
    deps = sorted(
        shared_ctes.keys() & set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement))
    )
    if not deps:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{_prepend_shared_ctes(shared_ctes[name], shared_ctes)})"
        for name in deps
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})\n"
