"""Reference DuckDB SQL for independently verifying query results.

Each file in ``sql/`` is one SELECT over the input tables, is named for what it computes, and
assumes the UTC time zone. A ``-- uses: a, b`` directive includes other files as CTEs of the same
name, and a ``{{name}}`` placeholder is replaced with the contents of another file.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_crosscheck(name: str) -> bool:
    """Return whether a query has reference SQL."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_crosscheck_sql(name: str) -> str:
    """Return a query's reference SQL as one statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _render_sql_template(cte_name)
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _render_sql_template(name: str) -> str:
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: _render_sql_template(match[1]), template
    )
