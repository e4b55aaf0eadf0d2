"""Reference implementations of the queries, in plain DuckDB SQL over the exported tables.

These definitions are not designed to scale. They compute each result independently so that tests
can compare it with the Spark output. Each `<query>.sql` defines one query. A first-line directive
such as `-- uses: pairs` includes `shared/pairs.sql`, or another query, as a CTE with that name.
"""

from pathlib import Path

FOLDER = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def load_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    return {
        path.stem: load_definition(path.stem) for path in sorted(FOLDER.glob("*.sql"))
    }


def load_definition(name: str) -> str:
    """Return the SQL for one query, with its dependencies prepended as CTEs."""
    ctes = (
        f"{cte_name} as (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "with " + ",\n".join(ctes) + f"\nselect * from {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    (path,) = FOLDER.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(USES_DIRECTIVE):
        for dependency in (
            sql.partition("\n")[0].removeprefix(USES_DIRECTIVE).split(",")
        ):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
