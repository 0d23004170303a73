"""Tests that a job failing just before commit publishes no tables, and that reruns apply changes exactly once."""

from collections import Counter

import pytest

from staffloom.catalog import all_jobs
from staffloom.sources import files
from staffloom.sources.warehouse import Snapshot
from tests.support import collect_multiset

NON_IDEMPOTENT_JOBS = [
    "hr_database_load",
    "hire_batch_load",
    "hire_supplied_keys",
    "shared_sequence_keys",
    "orphan_assignment_cleanup",
    "budget_transfers",
    "staged_salary_raise",
    "department_close",
    "department_renumber",
    "employee_offboarding",
    "view_write_through",
    "employee_changes_merge",
    "employee_audit_log",
    "dept_summary_refresh",
    "order_reseed",
    "audited_feed_apply",
    "conditional_employee_change",
    "hire_keyed_insert",
    "order_lines_add_key",
    "order_statistics_refresh",
]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def snapshot_tables(spark, folder: str) -> dict[str, Counter]:
    snapshot = Snapshot.of(spark, folder)
    return {
        table: collect_multiset(snapshot.read(table).drop("changed_at"))
        for table in snapshot.table_names
    }


@pytest.mark.parametrize("name", NON_IDEMPOTENT_JOBS)
def test_rerun_after_failure_matches_single_clean_run(
    spark, small_dir, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    clean_dir = str(tmp_path / "clean")
    retry_dir = str(tmp_path / "troubled")
    expected = collect_multiset(job(spark, small_dir, clean_dir))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "create_file", stop)
        job(spark, small_dir, retry_dir)
    assert Snapshot.of(spark, retry_dir).table_names == []
    assert (
        collect_multiset(job(spark, small_dir, retry_dir))
        == collect_multiset(job(spark, small_dir, retry_dir))
        == expected
    )
    assert snapshot_tables(spark, retry_dir) == snapshot_tables(spark, clean_dir)
