"""The queries stated once more in plain SQL for DuckDB, with no thought for speed. The tests compare the two.

Each `sql/NAME.sql` lies beside the code it describes. It selects from the input tables, and from the other
definitions that its `-- uses:` line names.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """The text of every definition, by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def inline_sql_dependencies(sql: str) -> str:
    """The statement with every definition it uses in front of it, so that it needs only the input tables."""
    uses: dict[str, list[str]] = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in uses:
            uses[name] = _parse_dependencies(definitions()[name])
            pending += uses[name]
    steps = [
        f"{name} AS (\n{definitions()[name]})"
        for name in TopologicalSorter(uses).static_order()
    ]
    steps.append(f"answer AS (\n{sql}\n)")
    return USES_DIRECTIVE_PATTERN.sub(
        "", "WITH " + ",\n".join(steps) + "\nSELECT * FROM answer"
    )


def definition(name: str) -> str:
    """The complete statement of one definition."""
    return inline_sql_dependencies(definitions()[name])


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name.strip()
        for line in USES_DIRECTIVE_PATTERN.findall(sql)
        for name in line.split(",")
    ]
