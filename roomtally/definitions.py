"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each definition is in the ``sql`` directory next to its job. They favor clarity over scalability, and
tests compare every job's output against them. ``${name}`` expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def list_definition_names() -> list[str]:
    """Return the sorted names of the jobs and intermediate steps that have a SQL definition."""
    return sorted(_load_sql_files())


def get_sql_definition(name: str) -> str:
    """Return the fully expanded SQL for ``name``. It queries views named after the input tables."""
    if name not in _load_sql_files():
        raise LookupError(f"there is no SQL definition of {name}")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_sql_definition(match[1])})",
        _load_sql_files()[name],
    )


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [package / "sql" for package in files("roomtally").iterdir()]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for path in sql_dir.iterdir()
    }
