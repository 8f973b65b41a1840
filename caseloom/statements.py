"""Reference DuckDB SQL statements that define the expected query results.

Each package stores them in its `sql` directory, one file per result. They favor clarity over speed
and read the source collections as views with the same names. The tests compare every query against
its statement. A `-- uses: a, b` line declares dependencies, which are made available as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has_statement(name: str) -> bool:
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    statements = _load_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            lines = re.findall(r"^-- uses: (.+)$", statements[current], re.MULTILINE)
            dependencies[current] = [dep for line in lines for dep in line.split(", ")]
            pending.extend(dependencies[current])
    ordered_tables = TopologicalSorter(dependencies).static_order()
    ctes = [
        f"{table} AS MATERIALIZED (\n{statements[table]})" for table in ordered_tables
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}
