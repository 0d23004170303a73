"""Tests for incremental files, newer extracts, chained jobs sharing an output directory, and long-running streams."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from staffloom import streaming
from staffloom.catalog import all_jobs, equivalent_sql
from staffloom.plans import changes, feed, loading, storage
from staffloom.plans.bookkeeping import DEPT_SUMMARY
from staffloom.session import settings
from staffloom.sources.warehouse import (
    KEEP_PUBLISHED_SETTING,
    ExtractChangedError,
    Snapshot,
    read_table,
)
from tests.support import assert_matches_sql, collect_multiset, write_part, write_tables

JANUARY = datetime(2025, 1, 1)
JUNE = datetime(2025, 6, 1)
DEPARTMENTS = [
    {"dept_id": dept_id, "dept_name": name, "budget": Decimal(1000)}
    for dept_id, name in enumerate("ABC")
]


def make_employee(
    emp_id: int | None,
    salary: int = 10,
    dept_id: int | None = 0,
    status: str = "active",
) -> dict:
    """Build a synthetic employee record."""
    contact_fields = {
        "first_name": "A",
        "last_name": "B",
        "email": f"{emp_id}-{salary}@example.com",
    }
    return {
        "emp_id": emp_id,
        "salary": Decimal(salary),
        "dept_id": dept_id,
        "status": status,
        **contact_fields,
    }


def make_change(
    change_id: int,
    old_image: dict | None,
    new_image: dict | None,
    moment: datetime = JANUARY,
) -> dict:
    images = {
        f"{prefix}_{column}": row[column]
        for prefix, row in (("old", old_image), ("new", new_image))
        for column in row or ()
    }
    op = "UPDATE" if old_image and new_image else "INSERT" if new_image else "DELETE"
    metadata = {
        "changed_at": moment,
        "published_at": moment,
        "changed_by": f"user {change_id}",
    }
    return {
        "change_id": change_id,
        "op": op,
        "emp_id": (old_image or new_image)["emp_id"],
        **metadata,
        **images,
    }


def make_hire_request(
    request_id: int, emp_id: int | None = None, moment: datetime = JANUARY, **overrides
) -> dict:
    metadata = {
        "request_id": request_id,
        "batch_id": request_id,
        "submitted_at": moment,
    }
    return make_employee(emp_id, salary=100 + request_id) | metadata | overrides


def make_consistent_history(
    num_changes: int,
) -> tuple[list[dict], list[dict], list[dict]]:
    """Return the initial employees, a consistent change log, and the employees after applying it."""
    rng = Random(1)
    initial_employees = [
        make_employee(emp_id, dept_id=emp_id % 3) for emp_id in range(8)
    ]
    employees_by_id = {row["emp_id"]: row for row in initial_employees}
    change_log = []
    for change_id in range(num_changes):
        emp_id = rng.randrange(12)
        old_image = employees_by_id.pop(emp_id, None)
        if not old_image or rng.random() < 0.7:
            values = (
                rng.randrange(1, 99),
                rng.choice([0, 1, None]),
                rng.choice(["active", "inactive"]),
            )
            employees_by_id[emp_id] = make_employee(emp_id, *values)
        change_log.append(
            make_change(
                change_id,
                old_image,
                employees_by_id.get(emp_id),
                rng.choice([JANUARY, JUNE]),
            )
        )
    return initial_employees, change_log, list(employees_by_id.values())


def compute_expected_summary(employees: list[dict]) -> Counter:
    employees_by_dept = {
        row["dept_id"]: [
            other for other in employees if other["dept_id"] == row["dept_id"]
        ]
        for row in employees
    }
    return Counter(
        (
            dept_id,
            len(rows),
            sum(row["salary"] for row in rows),
            sum(row["status"] == "active" for row in rows),
        )
        for dept_id, rows in employees_by_dept.items()
    )


def read_stored_summary(spark, folder: str) -> Counter:
    return collect_multiset(
        DEPT_SUMMARY.report(read_table(spark, folder, "dept_summary"))
    )


@pytest.mark.parametrize(
    "job",
    [
        feed.employee_changes_merge,
        feed.employee_band_refresh,
        feed.dept_summary_refresh,
    ],
)
def test_new_feed_file_is_applied_exactly_once(spark, tmp_path, output_dir, job):
    initial_employees, change_log, _ = make_consistent_history(40)
    input_dir = write_tables(
        tmp_path / "in", employees=initial_employees, employee_changes=change_log[:25]
    )
    job(spark, input_dir, output_dir)
    write_part(input_dir, "employee_changes", 1, change_log[20:])
    job(spark, input_dir, output_dir)
    version = Snapshot.of(spark, output_dir).version
    assert_matches_sql(
        job(spark, input_dir, output_dir), input_dir, equivalent_sql(job)
    )
    assert Snapshot.of(spark, output_dir).version == version


def test_incremental_transfers_apply_once_and_preserve_schema(
    spark, tmp_path, output_dir
):
    def make_transfer(request_id: int, amount: int) -> dict:
        return {
            "request_id": request_id,
            "kind": "transfer",
            "dept_id": 0,
            "to_dept_id": 1,
            "amount": Decimal(amount),
        }

    input_dir = write_tables(
        tmp_path / "in",
        departments=DEPARTMENTS,
        dept_requests=[make_transfer(1, 100), make_transfer(2, 0)],
    )
    initial_df = changes.budget_transfers(spark, input_dir, output_dir)
    write_part(
        input_dir, "dept_requests", 1, [make_transfer(1, 100), make_transfer(3, 10)]
    )
    changes.budget_transfers(spark, input_dir, output_dir)
    incremental_df = changes.budget_transfers(spark, input_dir, output_dir)
    assert incremental_df.dtypes == initial_df.dtypes
    assert collect_multiset(incremental_df, "old_budget", "new_budget") == Counter(
        [(900, 890), (1100, 1110), (1000, 1000)]
    )
    assert collect_multiset(
        read_table(spark, output_dir, "transfers_rejected"), "request_id"
    ) == {(2,): 1}
    changes.department_close(spark, input_dir, str(tmp_path / "other"))
    assert read_table(spark, str(tmp_path / "other"), "departments").dtypes[-1] == (
        "budget",
        "decimal(25,2)",
    )


@pytest.mark.parametrize("job", [loading.hire_batch_load, loading.hire_keyed_insert])
def test_incremental_hires_are_inserted_once_without_copying_extract(
    spark, tmp_path, output_dir, job
):
    input_dir = write_tables(
        tmp_path / "in",
        departments=DEPARTMENTS,
        employees=[make_employee(5)],
        hire_requests=[make_hire_request(1)],
    )
    job(spark, input_dir, output_dir)
    write_part(input_dir, "hire_requests", 1, [make_hire_request(2)])
    job(spark, input_dir, output_dir)
    employees_df = read_table(spark, output_dir, "employees")
    assert collect_multiset(employees_df, "emp_id", "salary") == Counter(
        [(5, 10), (6, 101), (7, 102)]
    )
    assert (
        f"file://{input_dir}/employees.parquet/part-0.parquet"
        in employees_df.inputFiles()
    )
    write_part(input_dir, "employees", 1, [make_employee(6)])
    with pytest.raises(ExtractChangedError):
        read_table(spark, output_dir, "employees")


def test_processed_requests_are_not_reapplied_to_reused_dept_id(
    spark, tmp_path, output_dir
):
    def make_dept_request(
        request_id: int, dept_id: int, to_dept_id: int | None = None
    ) -> dict:
        kind = "close" if to_dept_id is None else "renumber"
        return {
            "request_id": request_id,
            "kind": kind,
            "dept_id": dept_id,
            "to_dept_id": to_dept_id,
        }

    input_dir = write_tables(
        tmp_path / "in",
        departments=DEPARTMENTS,
        dept_requests=[make_dept_request(1, 0), make_dept_request(2, 1, 0)],
    )
    for _ in range(2):
        changes.department_close(spark, input_dir, output_dir)
        changes.department_renumber(spark, input_dir, output_dir)
        write_part(input_dir, "dept_requests", 1, [make_dept_request(3, 2, 1)])
    assert collect_multiset(
        read_table(spark, output_dir, "departments"), "dept_id", "dept_name"
    ) == Counter([(0, "B"), (1, "C")])


def test_unrelated_input_file_does_not_reapply_salary_raise(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path / "in",
        departments=DEPARTMENTS,
        employees=[make_employee(1, salary=100)],
    )
    for table in ("employee_changes", "departments"):
        changes.staged_salary_raise(spark, input_dir, output_dir, stages=["A"])
        write_part(input_dir, table, 1, [{"change_id": 1, "dept_id": 9}])
    changes.staged_salary_raise(spark, input_dir, output_dir, stages=["A"])
    assert collect_multiset(read_table(spark, output_dir, "employees"), "salary") == {
        (110,): 1
    }


def test_newer_extract_raises_unless_explicitly_ignored_or_loaded(
    spark, tmp_path, output_dir
):
    first_dir, second_dir, third_dir = (
        write_tables(tmp_path / str(n), employees=[make_employee(n, dept_id=None)])
        for n in (1, 2, 3)
    )
    feed.audited_feed_apply(spark, first_dir, output_dir, cutoffs=[])
    with pytest.raises(ExtractChangedError, match="employees"):
        feed.employee_changes_merge(spark, second_dir, output_dir)
    with settings(spark, {KEEP_PUBLISHED_SETTING: "true"}):
        assert collect_multiset(
            feed.employee_changes_merge(spark, second_dir, output_dir, cutoffs=[]),
            "emp_id",
        ) == {(1,): 1}
    write_part(third_dir, "employees", 1, [make_employee(4, dept_id=None)])
    loading.hr_database_load(spark, third_dir, output_dir)
    assert collect_multiset(
        feed.employee_changes_merge(spark, third_dir, output_dir, cutoffs=[]), "emp_id"
    ) == {(3,): 1, (4,): 1}
    assert read_stored_summary(spark, output_dir) == {(None, 2, 20, 2): 1}


def test_purge_accepts_newer_extract(spark, tmp_path, output_dir):
    for order_count in (1, 3):
        orders = [
            {"order_id": order_id, "status": "shipped", "order_date": JANUARY.date()}
            for order_id in range(order_count)
        ]
        input_dir = write_tables(tmp_path / str(order_count), customer_orders=orders)
        assert collect_multiset(
            storage.orders_purge_and_compact(spark, input_dir, output_dir),
            "order_count",
        ) == {(order_count,): 1}


@pytest.mark.parametrize(
    "jobs",
    [
        "employee_changes_merge dept_summary_refresh stream_dept_summary",
        "dept_summary_refresh dept_summary_build dept_summary_refresh",
        "stream_dept_summary dept_summary_build stream_dept_summary",
        "dept_summary_build dept_summary_refresh employee_changes_merge stream_dept_summary",
        "stream_dept_summary stream_employee_upsert dept_summary_refresh dept_summary_build dept_summary_refresh",
        "dept_summary_refresh view_write_through audited_feed_apply",
    ],
)
def test_each_change_is_counted_once_regardless_of_job_order(
    spark, tmp_path, output_dir, jobs
):
    initial_employees, change_log, final_employees = make_consistent_history(60)
    input_dir = write_tables(
        tmp_path / "in",
        employees=initial_employees,
        employee_changes=change_log + change_log[:9],
    )
    for job_name in jobs.split():
        all_jobs()[job_name](spark, input_dir, output_dir)
    assert read_stored_summary(spark, output_dir) == compute_expected_summary(
        final_employees
    )


def test_view_writes_are_not_double_counted_and_do_not_suppress_feed_audit(
    spark, tmp_path, output_dir
):
    initial_employees, change_log, _ = make_consistent_history(60)
    input_dir = write_tables(
        tmp_path / "in", employees=initial_employees, employee_changes=change_log
    )
    changes.view_write_through(spark, input_dir, output_dir)
    employees = [
        row.asDict() for row in read_table(spark, output_dir, "employees").collect()
    ]
    assert collect_multiset(
        feed.dept_summary_refresh(spark, input_dir, output_dir)
    ) == compute_expected_summary(employees)
    job = feed.employee_audit_log
    assert_matches_sql(
        job(spark, input_dir, output_dir), input_dir, equivalent_sql(job)
    )


def test_audit_records_only_net_changes_per_delivery(spark, tmp_path, output_dir):
    change_log = [
        make_change(
            1, make_employee(1, 99), make_employee(1, 10, dept_id=1, status="ACTIVE ")
        ),
        make_change(3, None, make_employee(2, 20)),
        make_change(4, make_employee(3), None),
        make_change(2, make_employee(2), make_employee(2, 15), JUNE),
        make_change(5, make_employee(1), None, JUNE),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        employees=[make_employee(1), make_employee(2)],
        employee_changes=change_log,
    )
    feed.audited_feed_apply(spark, input_dir, output_dir)
    write_part(
        input_dir,
        "employee_changes",
        1,
        [
            make_change(
                6, make_employee(7), make_employee(7, 5, dept_id=None, status="pending")
            )
        ],
    )
    assert collect_multiset(
        feed.audited_feed_apply(spark, input_dir, output_dir, cutoffs=[])
    ) == Counter(
        [
            (1, 0, 0, 1, 0, 1, 20, 1),
            (1, 1, 0, 0, 0, 1, 10, 1),
            (2, 0, 0, 0, 0, 1, 20, 1),
            (2, 1, 0, 0, 1, 0, None, 0),
            (3, 0, 0, 0, 0, 1, 20, 1),
            (3, None, 1, 0, 0, 1, 5, 0),
        ]
    )
    audit_records = collect_multiset(
        read_table(spark, output_dir, "employee_audit"),
        "audit_id",
        "action",
        "old_salary",
        "changed_by",
    )
    assert audit_records == Counter(
        [
            (1, "UPDATE", 10, "user 3"),
            (2, "DELETE", 10, "user 5"),
            (3, "INSERT", None, "user 6"),
        ]
    )


def test_salary_history_merges_consecutive_equal_states(spark, tmp_path):
    states = [
        make_employee(1),
        make_employee(1, status="Active "),
        make_employee(1, 20),
        None,
        make_employee(1, 20),
    ]
    timestamps = [datetime(2025, 1, day) for day in range(1, 6)]
    change_log = [
        make_change(n, states[n - 1], states[n], timestamps[n]) for n in (4, 2, 2, 1, 3)
    ]
    assert collect_multiset(
        feed.salary_history(
            spark,
            write_tables(
                tmp_path, employees=[make_employee(1)], employee_changes=change_log
            ),
        )
    ) == {
        (1, 1, 10, "active", None, timestamps[2], None): 1,
        (1, 2, 20, "active", timestamps[2], timestamps[3], "user 2"): 1,
        (1, 3, 20, "active", timestamps[4], None, "user 4"): 1,
    }


def test_supplied_key_conflicts_with_key_from_earlier_delivery(
    spark, tmp_path, output_dir
):
    first_dir = write_tables(
        tmp_path / "a",
        employees=[make_employee(50)],
        hire_requests=[make_hire_request(1), make_hire_request(2, 20)],
    )
    second_dir = write_tables(
        tmp_path / "b",
        employees=[make_employee(50)],
        hire_requests=[make_hire_request(3, 51), make_hire_request(4, 20)],
    )
    assigned_keys = collect_multiset(
        loading.hire_supplied_keys(spark, first_dir, output_dir)
    )
    assert assigned_keys == {(1, "generated", 51): 1, (2, "supplied", 20): 1}
    assert collect_multiset(
        loading.hire_supplied_keys(spark, second_dir, output_dir), "outcome"
    ) == {("clash",): 2}


def test_keyed_insert_stores_hires_and_does_not_reuse_deleted_keys(
    spark, tmp_path, output_dir
):
    requests = [
        make_hire_request(1, 9, email=None),
        make_hire_request(2, 9),
        make_hire_request(3, 9),
        make_hire_request(4, status="inactive"),
    ]
    input_dir = write_tables(
        tmp_path / "in", employees=[make_employee(5)], hire_requests=requests
    )
    loading.hire_keyed_insert(spark, input_dir, output_dir, cutoffs=[])
    changes.employee_offboarding(spark, input_dir, output_dir)
    write_part(
        input_dir, "hire_requests", 1, [make_hire_request(5, 10), make_hire_request(6)]
    )
    outcomes_df = loading.hire_keyed_insert(spark, input_dir, output_dir, cutoffs=[])
    assert sorted(
        collect_multiset(outcomes_df, "request_id", "delivery", "outcome", "emp_id")
    ) == [
        (1, 1, "invalid", None),
        (2, 1, "supplied", 9),
        (3, 1, "clash", None),
        (4, 1, "generated", 10),
        (5, 2, "clash", None),
        (6, 2, "generated", 11),
    ]
    rejected_hires = collect_multiset(
        read_table(spark, output_dir, "keyed_hires_refused"),
        "request_id",
        "emp_id",
        "reason",
    )
    assert rejected_hires == Counter(
        [(1, 9, "not_null"), (3, 9, "clash"), (5, 10, "clash")]
    )
    assert read_stored_summary(spark, output_dir) == {(0, 3, 10 + 102 + 106, 3): 1}


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (loading.hire_batch_load, "hire_batches_refused"),
        (loading.hire_keyed_insert, "keyed_hires_refused"),
        (streaming.stream_hire_screening, "hires_quarantined"),
    ],
)
def test_quarantine_preserves_raw_input_values(
    spark, tmp_path, output_dir, job, quarantine
):
    invalid_request = make_hire_request(
        1, email=None, hire_date="31.02.2025", status="DEFAULT"
    )
    job(
        spark,
        write_tables(tmp_path / "in", hire_requests=[invalid_request]),
        output_dir,
    )
    assert collect_multiset(
        read_table(spark, output_dir, quarantine), "hire_date", "status"
    ) == {("31.02.2025", "DEFAULT"): 1}
