"""Reference SQL statements for validating job results on small datasets with DuckDB.

Each statement lives in the ``sql`` folder next to its job and references the input tables by name. The
statements favor obvious correctness over performance. A ``-- uses: a, b`` line declares dependencies.
"""

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("riskloom.plans", "riskloom.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}


def has_statement(name: str) -> bool:
    """Return whether a job has reference SQL. Fitted models, estimates and user-supplied rules cannot have any."""
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build the full reference query for a job, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
