"""Reference queries in DuckDB SQL, used as an independent check of the Spark plans.

Each statement reads the dataset's tables through views of the same names. It may depend on other
statements, which it declares in a '-- uses: ...' line.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statements() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Return the SQL for statement `name`, with its transitive dependencies included as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (_SQL_DIR / f"{current}.sql").read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
