"""Single-node reference implementations of the jobs in SQL (DuckDB dialect).

``plans/sql`` and ``streaming/sql`` contain one statement per job, named after it. The tests compare
each job with its statement. A ``-- uses: NAME, NAME AS ALIAS`` line declares dependencies on other
statements or on the definitions in ``plans/sql/shared``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def load_statements() -> dict[str, str]:
    """Return each job's SQL statement by name, with its dependencies included as CTEs."""
    job_queries = _read("plans/sql/*.sql") | _read("streaming/sql/*.sql")
    all_queries = job_queries | _read("plans/sql/shared/*.sql")

    def resolve_dependencies(sql: str) -> dict[str, str]:
        resolved = {}
        for dep in (
            dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
        ):
            name, _, alias = dep.partition(" AS ")
            resolved |= resolve_dependencies(all_queries[name]) | {
                alias or name: all_queries[name]
            }
        return resolved

    def build_statement(sql: str) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{body})" for name, body in resolve_dependencies(sql).items()
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql

    return {name: build_statement(sql) for name, sql in job_queries.items()}
