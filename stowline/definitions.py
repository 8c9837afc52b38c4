"""Reference SQL definitions of the queries, stored in ``.sql`` files next to the Spark code.

Each definition specifies a query's expected result in DuckDB SQL using the default rules, favoring
clarity over scalability. The tests compare each query against its definition. A ``-- uses: a, b``
directive declares the other definitions that a file depends on.
"""

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has an exact SQL definition."""
    return name in _files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the source tables for the named query."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_fragments(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_fragments(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8")
    fragments: dict[str, str] = {}
    for directive in USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(","):
            fragments |= _load_sql_fragments(dependency.strip())
    return fragments | {name: sql}
