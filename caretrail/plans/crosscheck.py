"""DuckDB reference queries that the tests use to validate the Spark jobs.

The ``<name>.sql`` file next to a job defines the relation ``<name>`` as simply as possible, using row-level
joins and full-partition windows with no tuning for scale. A definition may select from the raw tables
and from other definitions; ``build_sql_query`` prepends those definitions as CTEs.
"""

import re
from collections.abc import Mapping
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in this package, keyed by relation name."""
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def steps(name: str, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return the definitions of ``name`` and its dependencies in topological order.

    ``overrides`` replaces individual definitions, such as ``settings``.
    """
    relations = definitions() | dict(overrides or {})
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", relations[current])
        dependencies[current] = [
            relation for relation in referenced if relation in relations
        ]
        pending += [
            relation
            for relation in dependencies[current]
            if relation not in dependencies
        ]
    return {
        step: relations[step] for step in TopologicalSorter(dependencies).static_order()
    }


def build_sql_query(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for ``name``, with one CTE for each of its ``steps``."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{query}\n)"
        for step, query in steps(name, overrides).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
