"""Materialized summary of headcount, total salary and active employees per department."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.operators.changes import filter_newer_changes, deduplicate_deliveries
from staffloom.plans.bookkeeping import (
    DEPT_SUMMARY,
    MERGED_VERSIONS,
    SUMMARY_AHEAD,
    VIEW_VERSIONS,
    employee_feed_log,
    increment_counter,
    union_published_tables,
    start_summary,
    build_updated_summary,
)
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse

SUMMARY_BUILDS = "builds/dept_summary"


def dept_summary_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``dept_summary`` from ``employees`` and return the rows for known departments, with their names.

    Changes that were applied to the summary but not to ``employees`` are dropped until the next incremental refresh.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.publish(rebuild_summary)
    dept_names = warehouse.read("departments").select("dept_id", "dept_name")
    return dept_names.join(
        DEPT_SUMMARY.report(warehouse.read("dept_summary")), "dept_id"
    )


def rebuild_summary(release: Release) -> None:
    """Recompute the summary from ``employees``, discarding changes not yet applied to that table."""
    release.write({"dept_summary": DEPT_SUMMARY.build(release.read("employees"))})
    release.drop(SUMMARY_AHEAD)
    increment_counter(release, SUMMARY_BUILDS)


def summary_log(feed: DataFrame) -> DataFrame:
    """Convert the feed to a change log with only the columns the summary needs."""
    return employee_feed_log(feed, ["dept_id", "salary", "status"]).select(
        "op", "old", "new", "emp_id", "change_id"
    )


def summarize_changes(release: Release, log: DataFrame) -> None:
    """Incrementally update ``dept_summary`` from any subset of the feed's ``summary_log``.

    A change is skipped if the summary already includes it, or if it or a later change for the same employee has
    already been processed for ``employees``.
    """
    applied_versions = union_published_tables(
        release, (MERGED_VERSIONS, VIEW_VERSIONS), "emp_id", "change_id"
    )
    deduplicated = deduplicate_deliveries(
        log, "change_id", release.published(SUMMARY_AHEAD)
    )
    new_changes = stored(
        filter_newer_changes(
            deduplicated, "emp_id", "change_id", applied_versions, origin=log
        )
    )
    release.write(
        build_updated_summary(release, new_changes), append={SUMMARY_AHEAD: new_changes}
    )


def dept_summary_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``dept_summary`` using only the change feed, and return it.

    ``employees`` is read only if the summary doesn't exist yet. The result includes null and unknown department IDs.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.publish(start_summary)
    job_key = f"dept_summary_refresh/{warehouse.records.get(SUMMARY_BUILDS, 0)}"
    warehouse.publish_once(job_key, _refresh_summary, ["employee_changes"])
    return DEPT_SUMMARY.report(warehouse.read("dept_summary"))


def _refresh_summary(release: Release) -> None:
    summarize_changes(release, summary_log(release.delivered("employee_changes")))
