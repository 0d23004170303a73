"""Streaming jobs that maintain the audit trail, department summary and employee replica from the change feed.

These apply the same steps as the batch jobs in ``staffloom.plans.feed`` and can take over from them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.changes import DELETE, deduplicate_deliveries
from staffloom.plans.bookkeeping import (
    DEPT_SUMMARY,
    FEED_AUDIT,
    MERGED_VERSIONS,
    STAMP_COLUMNS,
    employee_audit_records,
    employee_feed_log,
    start_summary,
)
from staffloom.plans.feed.audit import append_new_records
from staffloom.plans.feed.replica import merge_changes
from staffloom.plans.feed.summary import SUMMARY_BUILDS, summarize_changes, summary_log
from staffloom.session import run_concurrently
from staffloom.sources.extracts import stream_extract
from staffloom.sources.warehouse import Release, Warehouse
from staffloom.streaming.runner import run_stream

_ARCHIVE = "employees_deleted_by_feed"


def stream_audit_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming employee change to ``employee_feed_audit`` exactly once and return the audit records."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    change_log = employee_feed_log(
        stream_extract(spark, input_dir, "employee_changes", files_per_batch)
    )
    run_stream(
        warehouse,
        employee_audit_records(change_log),
        append_new_records,
        FEED_AUDIT,
        every,
    )
    return warehouse.read(FEED_AUDIT).drop("audit_id")


def stream_dept_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish an updated ``dept_summary`` after each micro-batch of employee changes and return the final summary."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.publish(start_summary)
    log = summary_log(
        stream_extract(spark, input_dir, "employee_changes", files_per_batch)
    )
    run_stream(
        warehouse,
        log,
        summarize_changes,
        "dept_summary",
        every,
        warehouse.records.get(SUMMARY_BUILDS, 0),
    )
    return DEPT_SUMMARY.report(warehouse.read("dept_summary"))


def stream_employee_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of changes into ``employees``, publish the full table, and archive deleted rows.

    Deleted rows go to ``employees_deleted_by_feed``. The audit trail and any existing summary are kept in sync with
    the table. Returns the final replica, with the ID of the last change applied to each row.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    change_log = employee_feed_log(
        stream_extract(spark, input_dir, "employee_changes", files_per_batch)
    )
    run_stream(warehouse, change_log, _merge_and_archive, _ARCHIVE, every)
    versions_df = warehouse.read(MERGED_VERSIONS).withColumnRenamed(
        "change_id", "last_change_id"
    )
    return warehouse.read("employees").join(versions_df, "emp_id", "left")


def _merge_and_archive(release: Release, log: DataFrame) -> None:
    deleted_df = log.filter(F.col("op") == DELETE).select("old.*", *STAMP_COLUMNS)
    run_concurrently(
        release.spark,
        lambda: merge_changes(release, log),
        lambda: release.write(
            append={
                _ARCHIVE: deduplicate_deliveries(
                    deleted_df, "change_id", release.published(_ARCHIVE)
                )
            }
        ),
    )
