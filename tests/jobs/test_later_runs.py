"""Reruns and incremental runs against an output directory already used by the same or another job."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from staffloom.plans import changes, feed, loading, storage
from staffloom.plans.storage.upkeep import optimize_table
from staffloom.sources.warehouse import (
    ExtractChangedError,
    Snapshot,
    Warehouse,
    read_table,
)
from tests.jobs.test_deliveries import (
    DEPARTMENTS,
    JUNE,
    make_change,
    make_employee,
    make_hire_request,
)
from tests.jobs.test_feeds import fail_after_publishing
from tests.support import collect_multiset, write_part, write_tables


@pytest.fixture
def set_salary(spark, tmp_path, output_dir):
    """Return a helper that runs one update per expression on a single employee and returns the resulting salary."""
    input_dir = write_tables(tmp_path / "in", employees=[make_employee(1, salary=10)])

    def run_updates(*expressions: str, **options) -> int:
        statements = [
            {"where": "true", "set": {"salary": expr}} for expr in expressions
        ]
        outcomes = changes.conditional_employee_change(
            spark, input_dir, output_dir, statements=statements, **options
        )
        assert outcomes.count() == len(expressions)
        return read_table(spark, output_dir, "employees").first().salary

    return run_updates


def test_statement_is_reapplied_unless_it_is_an_immediate_rerun(set_salary):
    assert [set_salary(expr) for expr in ("50", "60", "50")] == [50, 60, 50]
    assert [
        set_salary("salary + 1", changed_by=user) for user in ("one", "one", "other")
    ] == [51, 51, 52]


def test_call_id_acts_as_idempotency_key(set_salary):
    assert [
        set_salary("salary + 1", call_id=call_id) for call_id in ("a", "b", "a")
    ] == [11, 12, 12]


def test_interrupted_call_resumes_after_intervening_update(set_salary, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_publishing(patch, releases=1)
        set_salary("salary + 1", "salary + 100")
    assert set_salary("salary * 2") == 22
    assert set_salary("salary + 1", "salary + 100") == 122


def test_order_line_is_quarantined_once_across_incremental_runs(
    spark, tmp_path, output_dir
):
    def make_order_line(product_id: int | None, quantity: int = 1) -> dict:
        return {
            "order_id": 1,
            "version": 1,
            "product_id": product_id,
            "quantity": quantity,
        }

    input_dir = write_tables(
        tmp_path / "in",
        customer_orders=[{"order_id": 1}],
        order_items=[make_order_line(None), make_order_line(1)],
    )
    loading.order_lines_add_key(spark, input_dir, output_dir)
    write_part(
        input_dir,
        "order_items",
        1,
        [make_order_line(None), make_order_line(1, quantity=2), make_order_line(2)],
    )
    for source_dir in (input_dir, output_dir):
        loading.order_lines_add_key(spark, source_dir, output_dir)
        quarantined = collect_multiset(
            read_table(spark, output_dir, "order_items_quarantined"),
            "quantity",
            "outcome",
            "row_count",
        )
        assert quarantined == Counter(
            [(1, "null_key", 2), (1, "conflict", 1), (2, "conflict", 1)]
        )
        assert collect_multiset(
            read_table(spark, output_dir, "order_items"), "product_id"
        ) == {(2,): 1}


@pytest.mark.parametrize("step", [1, -1], ids=["batches first", "keyed first"])
def test_hire_request_is_inserted_once_across_jobs(spark, tmp_path, output_dir, step):
    input_dir = write_tables(
        tmp_path / "in",
        departments=DEPARTMENTS,
        hire_requests=[make_hire_request(1), make_hire_request(2, age=99)],
    )
    jobs = [(loading.hire_batch_load, {}), (loading.hire_keyed_insert, {"cutoffs": []})]
    for job, options in jobs[::step]:
        job(spark, input_dir, output_dir, **options)
    assert collect_multiset(
        read_table(spark, output_dir, "employees"), "emp_id", "salary"
    ) == Counter([(1, 101), (2, 102)])


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (
            feed.audited_feed_apply,
            "employee_changes",
            [make_change(n, None, make_employee(n), JUNE) for n in (1, 2)],
        ),
        (
            loading.hire_keyed_insert,
            "hire_requests",
            [make_hire_request(n, moment=JUNE) for n in (1, 2)],
        ),
    ],
    ids=["changes", "hires"],
)
def test_incremental_run_skips_empty_deliveries(
    spark, tmp_path, output_dir, job, table, rows
):
    input_dir = write_tables(tmp_path / "in", **{table: rows[:1]})
    job(spark, input_dir, output_dir)
    write_part(input_dir, table, 1, rows[1:])
    assert collect_multiset(job(spark, input_dir, output_dir), "delivery") == Counter(
        [(2,), (3,)]
    )
    assert len(list(Path(output_dir).glob("tables/employees-*"))) == 3


def test_empty_extract_is_treated_as_changed_input(spark, tmp_path, output_dir):
    order = {"order_id": 1, "status": "shipped", "order_date": date(2024, 1, 1)}
    populated_dir = write_tables(tmp_path / "full", customer_orders=[order])
    empty_dir = write_tables(tmp_path / "empty")
    assert (
        storage.orders_purge_and_compact(spark, populated_dir, output_dir).count() == 1
    )
    with pytest.raises(ExtractChangedError):
        storage.region_sales(spark, empty_dir, output_dir)
    assert storage.orders_purge_and_compact(spark, empty_dir, output_dir).count() == 0
    assert read_table(spark, output_dir, "finished_runs").count() == 2
    assert (
        read_table(spark, output_dir, "extract_origins").first().path
        == f"file:{empty_dir}/customer_orders.parquet"
    )


def test_release_marker_lists_only_directories_after_reorganize(
    spark, tmp_path, output_dir
):
    for part, ids in enumerate([range(5), range(5, 9), range(100, 20_000)]):
        write_part(
            tmp_path / "in", "customer_orders", part, [{"order_id": key} for key in ids]
        )
    optimize_table(
        Warehouse(spark, str(tmp_path / "in"), output_dir),
        "customer_orders",
        "order_id",
        "REORGANIZE",
        20_000,
    )
    snapshot = Snapshot.of(spark, output_dir)
    assert all(
        Path(path.removeprefix("file:")).is_dir()
        for path in snapshot.paths("customer_orders")
    )
    assert len(snapshot.read("customer_orders").inputFiles()) == 2
    marker = json.loads(Path(output_dir, "_releases/00000001.json").read_text())
    assert set(marker) == {"version", "input_dirs", "tables", "records"}


def test_employee_snapshot_diff_compares_two_directories(spark, tmp_path):
    older_dir = write_tables(
        tmp_path / "older",
        employees=[make_employee(1), make_employee(2), make_employee(3)],
    )
    newer_dir = write_tables(
        tmp_path / "newer",
        employees=[
            make_employee(2),
            make_employee(3, status="Active"),
            make_employee(4, 20),
        ],
    )
    assert collect_multiset(
        feed.employee_snapshot_diff(spark, older_dir, newer_dir=newer_dir)
    ) == Counter(
        [
            (1, "DELETE", None, 10, None),
            (3, "UPDATE", "status", 10, 10),
            (4, "INSERT", None, None, 20),
        ]
    )
