"""Reference implementations of the jobs in plain DuckDB SQL over the staging tables.

Each package keeps these statements in its ``sql`` folder. They are written for readability rather
than speed and share no code with the jobs, so the tests use them as an independent oracle.

A file may select from any other by name. Files in ``sql/parts`` are reusable subqueries, or define
the exactly comparable part of a result that also contains arbitrary keys or estimates.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, with its dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in sql_by_name and relation not in ctes:
            for dependency in _RELATION_PATTERN.findall(sql_by_name[relation]):
                add_cte(dependency)
            ctes[relation] = sql_by_name[relation]

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def load_statements() -> dict[str, str]:
    """Load the complete statement for each function that has one, keyed by function name."""
    return {
        path.stem: load_statement(path.stem)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
