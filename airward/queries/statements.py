"""Independent DuckDB SQL reference implementations of the queries.

Each file in `sql` is one SELECT over the tables of a data directory. Lines like `-- uses: a, b`
declare dependencies on other files, which the statement references as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class StatementCatalog:
    """Catalog of SQL statements loaded from the package and any additional directories."""

    def __init__(self, *extra_dirs: Path) -> None:
        sql_dirs = (Path(__file__).parent / "sql", *extra_dirs)
        self._bodies = {
            path.stem: path.read_text(encoding="utf-8")
            for sql_dir in sql_dirs
            for path in sql_dir.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._bodies

    def _graph(self, name: str) -> dict[str, list[str]]:
        dependencies = [
            dep
            for names in _USES_PATTERN.findall(self._bodies[name])
            for dep in names.split(", ")
        ]
        graph = {name: dependencies}
        for dep in dependencies:
            graph |= self._graph(dep)
        return graph

    def text(self, name: str) -> str:
        """Return a self-contained SQL statement with all its dependencies included as CTEs."""
        cte_names = TopologicalSorter(self._graph(name)).static_order()
        definitions = ",\n".join(
            f"{cte_name} AS (\n{self._bodies[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"
