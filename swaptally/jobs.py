"""Job registry and the reference SQL that defines the expected output of most jobs."""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("plans", "streaming", "quality", "analytics", "learning")
_JOB_SUFFIX = "_job"
_INCLUDE_PATTERN = re.compile(r"\{(\w+)(?: of (\w+))?\}")


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all `<name>_job` functions. Each takes a session and a directory of input tables."""
    jobs = {}
    for package in (import_module(f"{__package__}.{name}") for name in _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, value in vars(import_module(module.name)).items():
                if name.endswith(_JOB_SUFFIX):
                    jobs[name.removesuffix(_JOB_SUFFIX)] = value
    return jobs


def has_sql(name: str) -> bool:
    """Check whether a job has a reference SQL query."""
    return name in _sql_files()


def render_sql(name: str, source: str = "trades") -> str:
    """Render a job's reference SQL as one DuckDB query, for cross-checking the Spark output.

    In the `.sql` files, `{other}` expands to another file's query, `{source}` to the raw swaps,
    and `{other of swaps}` to the `other` query with the `swaps` query as its source.
    """

    def expand_include(match: re.Match[str]) -> str:
        query_name, source_name = match.groups()
        if query_name == "source":
            return source
        return f"({render_sql(query_name, f'({render_sql(source_name)})' if source_name else source)})"

    return _INCLUDE_PATTERN.sub(expand_include, _sql_files()[name].read_text())


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
