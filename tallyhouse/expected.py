"""Reference DuckDB SQL queries that define the expected job results.

Each package keeps these queries in its ``sql`` directory, one file per result. A header such as
``-- uses: stage_orders, stage_customers`` declares a query's dependencies.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


class SqlStatementRegistry:
    """Registry of the library's SQL statements and those in extra directories, which may depend on them."""

    def __init__(self, extra_dirs: Iterable[Path] = ()):
        search_dirs = [Path(__file__).parent, *extra_dirs]
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for directory in search_dirs
            for path in directory.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        """Return a self-contained statement with its dependencies inlined as common table expressions."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._in_dependency_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _in_dependency_order(self, name: str) -> list[str]:
        direct_deps = [
            dep.strip()
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(",")
        ]
        all_deps = [
            dep
            for direct_dep in direct_deps
            for dep in self._in_dependency_order(direct_dep)
        ]
        return list(dict.fromkeys([*all_deps, name]))
