"""DuckDB reference SQL for validating query results against a second engine.

Each package keeps its statements in a ``sql`` folder, one file per result. A statement may select from the tables and
from any other statement by its file name. The placeholder ``{name of the loads where condition}`` expands to the named
statement evaluated over raw tables filtered by the condition, which may also reference ``raw_table``.
"""

import re
from collections.abc import Mapping
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from tierlens.sources.tables import RAW_TABLES


@cache
def definitions() -> Mapping[str, str]:
    """Return the contents of every SQL file in the library, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def statement(name: str) -> str:
    """Build a runnable query for the named result, with its dependencies as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[current])
        dependencies[current] = [
            source for source in sources if source in definitions()
        ]
        pending.extend(
            source for source in dependencies[current] if source not in dependencies
        )
    ctes = (
        f"{cte} AS (\n{definitions()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\{(\w+) of the loads where ([^}]+)\}", _build_filtered_loads_sql, query
    )


def _build_filtered_loads_sql(request: re.Match) -> str:
    name, condition = request.groups()
    cte_template = "{0} AS (SELECT * EXCLUDE (raw_table) FROM (SELECT *, '{0}' AS raw_table FROM main.{0}) WHERE {1})"
    ctes = ",\n".join(
        cte_template.format(table.name, condition) for table in RAW_TABLES
    )
    return f"(WITH {ctes}\nSELECT * FROM ({statement(name)}))"
