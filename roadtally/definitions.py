"""Reference SQL definitions of what the jobs compute.

Each package keeps them in its ``sql`` directory as DuckDB queries over the input tables. They are written for
clarity rather than scale and share no code with the jobs, so they serve as both documentation and an independent
test oracle. A ``-- job: name`` line declares which job a file defines, and ``-- uses: first, second`` lists the files
it depends on.
"""

import re
from functools import cache
from pathlib import Path

_JOB_PATTERN = re.compile(r"^-- job: (\w+)$", re.MULTILINE)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep)
        ),
        name,
    ]


def get_defined_jobs() -> dict[str, str]:
    """Map each job that has a SQL definition to the name of its file."""
    return {
        job: name
        for name, statement in sorted(_load_sql_files().items())
        for job in _JOB_PATTERN.findall(statement)
    }


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named file, with its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
