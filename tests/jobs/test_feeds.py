"""Test that batch and streaming feed jobs produce the same tables across batch boundaries, restarts and replays."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import monotonic, sleep

import pytest

from staffloom import streaming
from staffloom.catalog import equivalent_sql
from staffloom.plans import feed
from staffloom.plans.bookkeeping import FEED_AUDIT
from staffloom.plans.feed.snapshots import compare_employee_snapshots
from staffloom.sources import files
from staffloom.sources.warehouse import Snapshot, Warehouse, read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    create_df,
    read_records,
    write_part,
    write_tables,
)

STREAMS = {
    streaming.stream_audit_log: "employee_changes",
    streaming.stream_dept_summary: "employee_changes",
    streaming.stream_employee_upsert: "employee_changes",
    streaming.stream_hire_screening: "hire_requests",
}


def fail_after_publishing(monkeypatch, releases: int) -> None:
    """Simulate a crash after `releases` commits, before the last one is acknowledged to the job."""
    original_create_file = files.create_file
    publish_results = []

    def publish_and_maybe_fail(*args):
        publish_results.append(original_create_file(*args))
        if len(publish_results) == releases:
            raise InterruptedError
        return publish_results[-1]

    monkeypatch.setattr(files, "create_file", publish_and_maybe_fail)


def read_stored_tables(folder: str) -> dict[str, list[dict]]:
    return {
        table: read_records(folder, table) for table in ("employees", "departments")
    }


def test_running_stream_publishes_files_as_they_arrive(spark, tmp_path, output_dir):
    def wait_for_audit_records(expected_count: int) -> None:
        deadline = monotonic() + 60
        while not (
            (audit_df := Snapshot.of(spark, output_dir).published(FEED_AUDIT))
            and audit_df.count() == expected_count
        ):
            assert monotonic() < deadline
            sleep(0.2)

    def make_insert_batch(change_id: int) -> list[dict]:
        return [{"change_id": change_id, "op": "INSERT", "emp_id": change_id}]

    input_dir = write_tables(tmp_path / "live", employee_changes=make_insert_batch(2))
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            streaming.stream_audit_log,
            spark,
            input_dir,
            output_dir,
            every="200 milliseconds",
        )
        try:
            wait_for_audit_records(1)
            write_part(
                input_dir,
                "employee_changes",
                1,
                make_insert_batch(2) + make_insert_batch(1),
            )
            wait_for_audit_records(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_multiset(stream_future.result(), "change_id") == {(1,): 1, (2,): 1}


def test_merge_resumes_from_first_uncommitted_batch(
    spark, awkward_dir, output_dir, monkeypatch
):
    job = feed.employee_changes_merge
    cutoffs = [date(2025, 5, 1), date(2025, 2, 1), date(2025, 3, 1)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_publishing(patch, releases=2)
        job(spark, awkward_dir, output_dir, cutoffs=cutoffs)
    assert_matches_sql(
        job(spark, awkward_dir, output_dir, cutoffs=cutoffs),
        awkward_dir,
        equivalent_sql(job),
    )
    assert Snapshot.of(spark, output_dir).version == 4


@pytest.mark.parametrize(
    "job",
    [
        feed.dept_summary_refresh,
        feed.employee_band_refresh,
        feed.employee_changes_merge,
        feed.salary_history,
    ],
)
def test_incremental_delivery_requires_only_feed_and_tolerates_overlap(
    spark, awkward_dir, tmp_path, output_dir, job
):
    change_log = read_records(awkward_dir, "employee_changes")
    job(
        spark,
        write_tables(
            tmp_path / "first",
            **read_stored_tables(awkward_dir),
            employee_changes=change_log[:250],
        ),
        output_dir,
    )
    write_part(tmp_path / "second", "employee_changes", 0, change_log[200:])
    assert_matches_sql(
        job(spark, str(tmp_path / "second"), output_dir),
        awkward_dir,
        equivalent_sql(job),
    )


def test_audit_can_exclude_changes_to_or_from_null(spark, tmp_path):
    updates = [
        {
            "change_id": change_id,
            "op": "UPDATE",
            "emp_id": 1,
            "old_status": old_status,
            "new_status": "active",
        }
        for change_id, old_status in enumerate([None, "pending"])
    ]
    audit_df = feed.employee_audit_log(
        spark, write_tables(tmp_path, employee_changes=updates), null_changes=False
    )
    assert collect_multiset(audit_df, "audit_id", "old_status") == {(1, "pending"): 1}


def test_snapshot_diff_uses_exact_null_safe_comparison(spark, empty_dir):
    schema = "emp_id int, status string, salary int"
    old_df = create_df(
        spark, schema, (1, "on", 5), (2, None, None), (3, "on", 5), (4, "on", 5)
    )
    new_df = create_df(
        spark, schema, (2, None, None), (3, "on ", None), (4, "On", 5), (5, None, 9)
    )
    warehouse = Warehouse(spark, empty_dir)
    warehouse.publish_tables(employees=old_df)
    assert collect_multiset(compare_employee_snapshots(warehouse, new_df)) == Counter(
        [
            (1, "DELETE", None, 5, None),
            (3, "UPDATE", "salary,status", 5, None),
            (4, "UPDATE", "status", 5, 5),
            (5, "INSERT", None, None, 9),
        ]
    )
    assert collect_multiset(
        warehouse.read("employee_rows_removed")
    ) == collect_multiset(old_df) - collect_multiset(new_df)
    assert collect_multiset(warehouse.read("employee_rows_added")) == collect_multiset(
        new_df
    ) - collect_multiset(old_df)
