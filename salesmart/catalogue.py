"""Registry of built-in jobs, discovered from the public functions in each package's ``jobs`` module."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "ingest",
    "warehouse",
    "streaming",
    "plans",
    "quality",
    "reports",
    "identity",
    "sketches",
    "learning",
    "market",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    module = import_module(f"salesmart.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def get_expected_sql(job: Job) -> str | None:
    """Return the DuckDB query that independently computes the job's expected result, or None if there is none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def get_excluded_column(sql: str) -> str | None:
    """Return the column in the query's ``-- Leaves out:`` comment: a generated id or prediction it can't reproduce."""
    match = re.search(r"^-- Leaves out: (\w+)$", sql, re.MULTILINE)
    return match[1] if match else None
