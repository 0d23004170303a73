"""Batch jobs that incrementally maintain tables from the employee change feed."""

from staffloom.plans.feed.audit import employee_audit_log
from staffloom.plans.feed.consistency import change_feed_check
from staffloom.plans.feed.history import salary_history
from staffloom.plans.feed.replica import (
    audited_feed_apply,
    employee_band_refresh,
    employee_changes_merge,
)
from staffloom.plans.feed.snapshots import employee_snapshot_diff
from staffloom.plans.feed.summary import dept_summary_build, dept_summary_refresh

__all__ = [
    "audited_feed_apply",
    "change_feed_check",
    "dept_summary_build",
    "dept_summary_refresh",
    "employee_audit_log",
    "employee_band_refresh",
    "employee_changes_merge",
    "employee_snapshot_diff",
    "salary_history",
]
