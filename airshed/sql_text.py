"""Reference SQL for the analyses, in the DuckDB dialect."""

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_path(query: Callable) -> Path:
    """Return the path of the SQL file named after ``query``, located next to its module."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_reference_sql(query: Callable) -> str:
    """Load the unoptimised reference SQL for ``query``, which reads from views named after the input tables."""
    return sql_path(query).read_text(encoding="utf-8")
