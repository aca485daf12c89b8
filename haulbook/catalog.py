"""Catalog of built-in jobs: every public function that takes `(spark, data_dir)`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from haulbook.settings import Settings

Job = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "quality", "reports", "models", "streaming")


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_jobs() -> dict[str, Job]:
    """Discover all built-in jobs and return them keyed by name."""
    jobs = {}
    for area in AREAS:
        package = import_module(f"haulbook.{area}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if job.__module__ == module.name and _is_job(job):
                    jobs[name] = job
    return jobs


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_default_settings(job: Job) -> Settings | None:
    """Return the job's default settings, or None if it takes none or runs a fixed scenario."""
    parameter = inspect.signature(job).parameters.get("settings")
    return parameter and parameter.default


def read_job_sql(job: Job) -> str | None:
    """Read the DuckDB query in `sql/<job name>.sql` next to the job's module, if it exists."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def get_equivalent_sql(job: Job) -> str | None:
    """Return equivalent DuckDB SQL over the input tables, for jobs with a single correct result.

    The query may reference the CTEs in `shared.sql`. Tests compare each job's output against it.
    """
    query = read_job_sql(job)
    return query and with_shared_sql(query)


def with_shared_sql(query: str) -> str:
    """Prepend the CTEs in `shared.sql` to a query that references them."""
    shared_ctes = (resources.files("haulbook") / "shared.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"
