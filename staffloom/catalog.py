"""Look up reports and jobs by name."""

from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

SUBJECTS = (
    "plans.payroll",
    "plans.staff",
    "plans.organization",
    "plans.projects",
    "plans.orders",
    "plans.quality",
    "plans.loading",
    "plans.changes",
    "plans.feed",
    "plans.storage",
    "streaming",
)


def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return the jobs exported by each subject package, keyed by subject and job name."""
    packages = {subject: import_module(f"staffloom.{subject}") for subject in SUBJECTS}
    return {
        subject: {name: getattr(package, name) for name in package.__all__}
        for subject, package in packages.items()
    }


def all_jobs() -> dict[str, Job]:
    """Return all reports and jobs, keyed by name."""
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with its default options, or None if there is none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
