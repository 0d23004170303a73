"""Employee tables replicated from the change feed, handling late-arriving and duplicate changes."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.dates import Period, in_period, split_into_periods
from staffloom.functions.numbers import coalesce_zero
from staffloom.operators.changes import (
    DELETE,
    OPS,
    apply_change_log,
    get_latest_changes,
    resolve_upserts,
    upsert,
)
from staffloom.plans.bookkeeping import (
    MERGED_VERSIONS,
    TABLE_AUDIT,
    reconcile_summary,
    resolve_delivery_number,
    employee_feed_log,
    read_key_counter,
    start_summary,
    read_applied_summary,
    write_with_audit,
)
from staffloom.plans.terms import DELIVERY_CUTOFFS, full_name, pay_band
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse

_FEED = "employee_changes"


def merge_changes(release: Release, log: DataFrame) -> None:
    """Merge any subset of the change log into ``employees``, updating the audit trail and any existing summary.

    Reapplying the same changes is a no-op: ``employee_versions`` tracks the last change applied to each employee,
    including deleted employees.
    """
    latest_changes = _get_latest_unapplied_changes(release, log)
    if not (release.has(MERGED_VERSIONS) and latest_changes.isEmpty()):
        _apply_changes(release, latest_changes)


def _get_latest_unapplied_changes(release: Release, log: DataFrame) -> DataFrame:
    return stored(
        get_latest_changes(
            log.drop("old"), "emp_id", "change_id", release.published(MERGED_VERSIONS)
        )
    )


def _apply_changes(release: Release, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``employees`` and return the effective change log."""
    employees = release.read("employees")
    versions = release.published(MERGED_VERSIONS)
    new_versions = changes.select("emp_id", "change_id")
    log = stored(resolve_upserts(employees, changes, "emp_id"))
    reconcile_summary(release, new_versions)
    tables = {
        "employees": apply_change_log(employees, changes, "emp_id").after,
        MERGED_VERSIONS: (
            new_versions
            if versions is None
            else upsert(versions, new_versions, "emp_id")
        ),
    }
    write_with_audit(release, log, tables)
    return log


def employee_changes_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Merge the change feed into ``employees`` and return the table.

    The feed is split into batches by publication date, with a new batch starting at each of ``cutoffs``. Every
    batch publishes a complete version of the table with its audit records and the summary, if one exists. A
    rerun resumes from the first unfinished batch. The highest ``change_id`` per employee takes precedence, so batch
    boundaries don't affect the final table.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    for period in split_into_periods(cutoffs):
        warehouse.publish_once(
            "employee_changes_merge", _merge_batch, [_FEED], period=period
        )
    return warehouse.read("employees")


def _read_changes_in_period(release: Release, period: Period) -> DataFrame:
    return employee_feed_log(
        release.delivered(_FEED).filter(in_period("published_at", period))
    )


def _merge_batch(release: Release, period: Period) -> None:
    merge_changes(release, _read_changes_in_period(release, period))


def audited_feed_apply(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Apply the change feed in batches and report each batch's effective changes per department.

    A new batch starts at each of ``cutoffs`` and updates ``employees``, ``employee_audit`` and ``dept_summary``
    atomically. Returns ``feed_deliveries``: audit record counts by action and the updated summary, for each batch and
    each department that had employees before or after it. Later runs append to this table, and process only batches
    with new changes.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    for batch_idx, period in enumerate(split_into_periods(cutoffs)):
        warehouse.publish_once(
            "audited_feed_apply",
            partial(_apply_delivery, turn=batch_idx),
            [_FEED],
            period=period,
        )
    return warehouse.read("feed_deliveries")


def _apply_delivery(release: Release, period: Period, turn: int) -> None:
    latest_changes = _get_latest_unapplied_changes(
        release, _read_changes_in_period(release, period)
    )
    if not (
        delivery_no := resolve_delivery_number(release, _FEED, turn, latest_changes)
    ):
        return
    start_summary(release)
    previous_dept_ids = read_applied_summary(release).select("dept_id")
    first_audit_id = read_key_counter(release, TABLE_AUDIT).next
    log = _apply_changes(release, latest_changes)

    dept_id = F.when(F.col("op") == DELETE, F.col("old.dept_id")).otherwise(
        F.col("new.dept_id")
    )
    audit_records = (
        release.read(TABLE_AUDIT)
        .filter(F.col("audit_id") >= first_audit_id)
        .select("emp_id", "action")
    )
    report = (
        audit_records.join(log.select("emp_id", dept_id.alias("dept_id")), "emp_id")
        .unionByName(read_applied_summary(release), allowMissingColumns=True)
        .unionByName(previous_dept_ids, allowMissingColumns=True)
        .groupBy("dept_id")
        .agg(
            *(
                F.count_if(F.col("action") == op).alias(f"audit_{op.lower()}s")
                for op in OPS
            ),
            coalesce_zero(F.max("headcount")).alias("headcount"),
            F.max("total_salary").alias("total_salary"),
            coalesce_zero(F.max("active_count")).alias("active_count"),
        )
    )
    release.write(
        append={
            "feed_deliveries": report.select(F.lit(delivery_no).alias("delivery"), "*")
        }
    )


def employee_band_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``employee_bands`` (full name and pay band per employee) from the feed, and return it.

    The first run builds the table from all employees; later runs recompute only changed employees. Deleted employees
    are soft-deleted using ``is_deleted`` and ``deleted_at``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if not warehouse.has("employee_bands"):
        warehouse.publish(_derive_bands)
    warehouse.publish_once("employee_band_refresh", _refresh_bands, [_FEED])
    return warehouse.read("employee_bands").drop("change_id")


def _to_band_rows(
    employees: DataFrame, deleted_at: Column, change_id: Column
) -> DataFrame:
    return employees.select(
        "emp_id",
        full_name(),
        "salary",
        pay_band(),
        deleted_at.isNotNull().alias("is_deleted"),
        deleted_at.cast("timestamp_ntz").alias("deleted_at"),
        change_id.cast("bigint").alias("change_id"),
    )


def _derive_bands(release: Release) -> None:
    release.write(
        {
            "employee_bands": _to_band_rows(
                release.read("employees"), F.lit(None), F.lit(None)
            )
        }
    )


def _refresh_bands(release: Release) -> None:
    bands = release.read("employee_bands")
    log = employee_feed_log(
        release.delivered(_FEED), ["first_name", "last_name", "salary"]
    )
    is_delete = F.col("op") == DELETE
    source_rows = (
        get_latest_changes(log, "emp_id", "change_id", applied=bands)
        .withColumn("source", F.when(is_delete, F.col("old")).otherwise(F.col("new")))
        .select("*", "source.*")
    )
    updates = stored(
        _to_band_rows(
            source_rows, F.when(is_delete, F.col("changed_at")), F.col("change_id")
        )
    )
    release.write({"employee_bands": upsert(bands, updates, "emp_id")})
