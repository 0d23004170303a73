"""Audit trail for the employee change feed."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.operators.changes import deduplicate_deliveries
from staffloom.plans.bookkeeping import (
    FEED_AUDIT,
    append_audit,
    employee_audit_records,
    employee_feed_log,
)
from staffloom.sources.warehouse import Release, Warehouse


def append_new_records(release: Release, records: DataFrame) -> None:
    """Deduplicate ``records`` by ``change_id`` and append those not already in ``employee_feed_audit``."""
    append_audit(
        release,
        FEED_AUDIT,
        deduplicate_deliveries(records, "change_id", release.published(FEED_AUDIT)),
    )


def employee_audit_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    null_changes: bool = True
) -> DataFrame:
    """Record the feed's inserts, deletes and salary or status updates in ``employee_feed_audit``, and return it.

    The table is append-only, and redelivered changes are deduplicated. New records continue the ID sequence in
    commit order. If ``null_changes`` is false, changes to or from null are excluded.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    records = employee_audit_records(
        employee_feed_log(warehouse.delivered("employee_changes")), null_changes
    )
    warehouse.publish(append_new_records, records=records)
    return warehouse.read(FEED_AUDIT)
