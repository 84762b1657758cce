"""DuckDB reference queries that independently compute expected job results from the input datasets.

`sql/<job>.sql` contains a job's query. Its first line may declare other files in that directory as dependencies,
as in `-- with: judged_feed, network_mark`; each becomes a common table expression (CTE) of the same name.
An entry such as `feed = csv_scan` includes another file's query under an alias.
"""

from __future__ import annotations

from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"
CTE_DIRECTIVE_PREFIX = "-- with:"


def has_cross_check(job_name: str) -> bool:
    """Check whether the job has a reference query. Estimation and prediction jobs have none."""
    return (SQL_FOLDER / f"{job_name}.sql").is_file()


def _resolve_statement(name: str, ctes: dict[str, str]) -> str:
    """Return a file's query, recursively adding its dependencies to `ctes`. Existing aliases are not redefined."""
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(CTE_DIRECTIVE_PREFIX):
        return sql
    for dependency in first_line.removeprefix(CTE_DIRECTIVE_PREFIX).split(","):
        alias, _, source = (part.strip() for part in dependency.partition("="))
        if alias not in ctes:
            ctes[alias] = _resolve_statement(source or alias, ctes)
    return body


def build_cross_check_sql(job_name: str) -> str:
    """Build a self-contained query that computes a job's expected result."""
    ctes: dict[str, str] = {}
    statement = _resolve_statement(job_name, ctes)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"
