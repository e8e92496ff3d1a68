"""Independent DuckDB SQL reference implementations of the exact queries over the input tables.

Each `.sql` file is one SELECT, named for what it computes, and may reference any other by name.
The `cleaned(some_rows)` macro applies the cleaning rules in `cleaned.sql` to another SELECT's rows.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources


def sql_names() -> frozenset[str]:
    return frozenset(_load_statements())


def build_sql(name: str) -> str:
    """Build a self-contained statement for the named SELECT, with all its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = _get_dependencies(cte_name)
        pending.extend(dep for dep in dependencies[cte_name] if dep not in dependencies)
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in cte_order
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _get_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    return sorted(sql_names().intersection(tables))


@cache
def _load_statements() -> dict[str, str]:
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    cleaning_template = statements.pop("cleaned")

    def expand_macro(match: re.Match) -> str:
        return f"({cleaning_template.replace('{rows}', match.group(1))})"

    return {
        name: re.sub(r"cleaned\((\w+)\)", expand_macro, sql)
        for name, sql in statements.items()
    }
