"""Reference SQL implementations of the jobs.

Each job with an exact result has a ``sql/<job>.sql`` file in the DuckDB dialect next to its code. It defines the
expected output as directly as possible, with no scalability optimizations, and the tests compare the job against it.
The library itself never runs these queries.

A file can reference other files as tables by declaring them in a line such as ``-- uses: pool_visits, cohort_visits``.
"""

import re
from pathlib import Path


class SqlCatalog:
    """A catalog of the SQL files in this package and any additional folders."""

    def __init__(self, *extra_folders: Path) -> None:
        folders = (Path(__file__).parent, *extra_folders)
        self._files = {
            path.stem: path for folder in folders for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def query(self, name: str) -> str:
        """Build a self-contained query over the source tables, with its dependencies included as CTEs."""
        ctes: dict[str, str] = {}

        def add_cte(cte_name: str) -> None:
            sql = self._files[cte_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
                for dependency in line.split(", "):
                    if dependency not in ctes:
                        add_cte(dependency)
            ctes[cte_name] = sql

        add_cte(name)
        return (
            "WITH "
            + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
            + f"\nSELECT * FROM {name}"
        )
