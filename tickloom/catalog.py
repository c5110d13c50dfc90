"""Registry of jobs and their reference SQL. Each job takes a SparkSession and a data directory."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("tickloom.plans", "tickloom.streaming", "tickloom.learning")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")

_job_registry: dict[str, Job] = {}


def job(func: Job) -> Job:
    """Register ``func`` under its name so it can be run from the CLI."""
    _job_registry[func.__name__] = func
    return func


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_job_registry.items()))


def expected_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for job ``name``, or None if it has no SQL equivalent.

    Queries are stored in each job package's ``sql`` directory. A ``${other}`` placeholder
    expands to the contents of ``other.sql`` as a subquery.
    """
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(_subquery, sql_file.read_text(encoding="utf-8"))
    return None


def _subquery(include_match: re.Match) -> str:
    statement = expected_sql(include_match[1])
    if statement is None:
        raise FileNotFoundError(
            f"There is no statement {include_match[1]}.sql to include."
        )
    return f"(\n{statement})"
