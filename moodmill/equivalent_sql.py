"""Reference SQL queries (DuckDB dialect) for validating report output.

Each statement is named after its report and stored in a ``sql`` directory next to the report's
code. It reads the study's tables by name and declares dependencies on other statements in a
``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements() -> dict[str, str]:
    """Load the raw text of every SQL statement, keyed by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs."""
    statements, cte_names = load_statements(), []

    def add_cte(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", statements[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        if cte_name not in cte_names:
            cte_names.append(cte_name)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
