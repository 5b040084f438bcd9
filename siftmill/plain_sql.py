"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in ``sql/`` directories next to the queries. They are written for clarity,
with per-value logic and naive joins and windows, and share no code with the Spark plans, so tests
can use them as an independent check. A statement declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlCatalog:
    """Catalog of the built-in statements and any in ``sql/`` directories under ``extra_roots``."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    @property
    def names(self) -> set[str]:
        return set(self._files)

    def body(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def dependencies(self, name: str) -> list[str]:
        """Return the transitive dependencies of ``name`` in topological order."""
        uses_lines = re.findall(r"^-- uses: (.+)$", self.body(name), re.MULTILINE)
        direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
        return list(
            dict.fromkeys(
                n for dep in direct_deps for n in (*self.dependencies(dep), dep)
            )
        )

    def statement(self, name: str) -> str:
        """Build a query with its dependencies as CTEs. Extracts must exist under their own names."""
        ctes = [
            f"{cte} AS (\n{self.body(cte)})" for cte in (*self.dependencies(name), name)
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
