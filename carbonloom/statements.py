"""Reference SQL statements that the tests use to verify query results.

Each ``sql`` directory holds one DuckDB query per file, written against the input tables. A file
declares its dependencies on other files in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class StatementRegistry:
    """SQL statements loaded from this package and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path) -> None:
        directories = (Path(__file__).parent, *extra_dirs)
        files = (path for directory in directories for path in directory.rglob("*.sql"))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build a standalone query with its dependencies as common table expressions."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})" for cte in self._needed(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed(self, name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys([*(cte for dep in deps for cte in self._needed(dep)), name])
        )
