"""DuckDB reference SQL for the exact (non-approximate) queries, over the same tables.

The statements in the ``sql`` folder are written for clarity, not speed. They document the expected
results, and the tests compare the Spark queries against them. A statement can reference any other
by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folder = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in folder.iterdir()
    }


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)) & set(_load_statements())
    )


def inline_dependencies(statement: str) -> str:
    """Return ``statement`` as a single query with its transitive dependencies inlined as CTEs."""
    dependencies = {}
    unvisited = _find_dependencies(statement)
    while unvisited:
        name = unvisited.pop()
        dependencies[name] = _find_dependencies(_load_statements()[name])
        unvisited += [dep for dep in dependencies[name] if dep not in dependencies]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def get_query_sql(name: str) -> str:
    """Return self-contained reference SQL for the built-in query ``name``."""
    return inline_dependencies(_load_statements()[name])


def statement_names() -> set[str]:
    """Return the names of all statements, both queries and shared intermediate steps."""
    return set(_load_statements())
