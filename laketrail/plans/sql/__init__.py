"""Reference DuckDB SQL for each exact report, not optimized for scale.

Tests compare report output against these statements. A statement can select from the input tables
and from other statements, referenced by file name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.glob("*.sql"))
    }
    direct_deps = {
        name: sorted(sql_by_name.keys() & _TABLE_NAME_PATTERN.findall(sql))
        for name, sql in sql_by_name.items()
    }
    topo_order = list(TopologicalSorter(direct_deps).static_order())
    required_ctes: dict[str, set[str]] = {}
    for name in topo_order:
        required_ctes[name] = {name}.union(
            *(required_ctes[dep] for dep in direct_deps[name])
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in topo_order
            if cte in required_ctes[name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
