"""Tests for updates and deletes with caller-supplied predicates. All employee data is synthetic."""

from collections import Counter
from decimal import Decimal

import pytest

from staffloom.plans.bookkeeping import DEPT_SUMMARY
from staffloom.plans.changes import conditional_employee_change
from staffloom.plans.changes.statements import Statement
from staffloom.session import settings
from staffloom.sources.warehouse import Snapshot
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    normalize_text,
    read_records,
    write_tables,
)


def simulate_sequential_statements(folder: str) -> tuple[Counter, dict]:
    """Apply the default statements in plain Python and return the per-row outcomes and final employee records."""
    employees = {row["emp_id"]: row for row in read_records(folder, "employees")}
    dept_names = {
        row["dept_id"]: normalize_text(row["dept_name"])
        for row in read_records(folder, "departments")
    }
    child_counts = Counter(
        row["emp_id"]
        for t in ("employee_details", "emp_projects")
        for row in read_records(folder, t)
    )

    def is_age_out_of_range(row: dict) -> bool:
        return row["age"] is not None and not 18 <= row["age"] <= 65

    def reduce_salary(row: dict) -> dict:
        return {"salary": None if row["salary"] is None else row["salary"] - 50000}

    statements = [
        (
            lambda row: dept_names.get(row["dept_id"]) == "logistics",
            lambda row: {"status": "active"},
        ),
        (
            lambda row: normalize_text(row["status"]) == "pending",
            lambda row: {"salary": Decimal(98000)},
        ),
        (lambda row: normalize_text(row["status"]) == "active", reduce_salary),
        (is_age_out_of_range, None),
        (
            lambda row: is_age_out_of_range(row) and row["emp_id"] not in manager_ids,
            None,
        ),
    ]
    outcomes = Counter()
    for statement_no, (predicate, assign) in enumerate(statements, 1):
        manager_ids = {row["manager_id"] for row in employees.values()}
        matched = {key: row for key, row in employees.items() if predicate(row)}
        if assign:
            staged = employees | {
                key: row | assign(row) for key, row in matched.items()
            }
            applied = all(
                (salary := assign(row).get("salary")) is None or salary > 0
                for row in matched.values()
            )
        else:
            staged = {key: row for key, row in employees.items() if key not in matched}
            applied = all(row["manager_id"] not in matched for row in staged.values())
        employees = staged if applied else employees
        for key, old in matched.items():
            new = employees.get(key, {"salary": None, "status": None})
            deleted = key not in employees
            audited = deleted or (old["salary"], normalize_text(old["status"])) != (
                new["salary"],
                normalize_text(new["status"]),
            )
            values = old["salary"], new["salary"], old["status"], new["status"]
            outcomes[
                statement_no,
                key,
                applied,
                *values,
                audited,
                child_counts[key] * deleted,
            ] = 1
    return outcomes, employees


@pytest.mark.parametrize(
    ("tables", "session"),
    [("sample_dir", {}), ("awkward_dir", LARGE_INPUT_CONF), ("empty_dir", {})],
)
def test_statements_match_row_by_row_reference(
    spark, request, output_dir, tables, session
):
    input_dir = request.getfixturevalue(tables)
    outcomes, employees = simulate_sequential_statements(input_dir)
    with settings(spark, session):
        conditional_employee_change(spark, input_dir, output_dir)
    result_df = conditional_employee_change(spark, input_dir, output_dir)
    snapshot = Snapshot.of(spark, output_dir)
    assert collect_multiset(result_df) == outcomes
    assert collect_multiset(snapshot.read("employees")) == Counter(
        tuple(row.values()) for row in employees.values()
    )
    assert snapshot.read("employees").dtypes == snapshot.delivered("employees").dtypes
    assert collect_multiset(snapshot.read("dept_summary")) == collect_multiset(
        DEPT_SUMMARY.build(snapshot.read("employees"))
    )
    if outcomes:
        audit_columns = (
            "emp_id",
            "old_salary",
            "new_salary",
            "old_status",
            "new_status",
        )
        assert collect_multiset(
            snapshot.read("employee_audit"), *audit_columns
        ) == collect_multiset(result_df.filter("audited"), *audit_columns)
    cascade_counts = (
        snapshot.delivered(t).count() - snapshot.read(t).count()
        for t in ("employee_details", "emp_projects")
    )
    assert sum(cascade_counts) == sum(row[-1] for row in outcomes)


def test_statement_is_validated_only_against_affected_constraints(
    spark, tmp_path, output_dir
):
    employees = [
        {"emp_id": 1, "email": "a@example.com", "age": 99, "salary": Decimal(5)},
        {"emp_id": 2, "email": "b@example.com", "manager_id": 1},
    ]
    cases = [
        ({"where": "emp_id = 1", "set": {"email": "'B@example.com '"}}, "uq_email"),
        (
            {
                "where": "true",
                "set": {"email": "'c@example.com'", "phone": "repeat('1', 16)"},
            },
            "too_long (2 rows), uq",
        ),
        (
            {"where": "true", "set": {"email": "NULL", "dept_id": 7}},
            "fk_dept (2 rows), not_null",
        ),
        ({"where": "true", "set": {"salary": "salary * 100000000"}}, "out_of_range"),
        ({"where": "is_manager", "delete": True}, "fk_manager"),
        ({"where": "email = 'A@EXAMPLE.COM '", "set": {"salary": "salary * 2"}}, None),
    ]
    input_dir = write_tables(tmp_path / "in", employees=employees)
    conditional_employee_change(
        spark, input_dir, output_dir, statements=[statement for statement, _ in cases]
    )
    snapshot = Snapshot.of(spark, output_dir)
    for entry, (_, rule) in zip(
        snapshot.read("statement_log").orderBy("statement_no").collect(),
        cases,
        strict=True,
    ):
        assert rule in entry.refused_by if rule else entry.refused_by is None
    assert collect_multiset(snapshot.read("employees"), "email", "salary") == Counter(
        [("a@example.com", 10), ("b@example.com", None)]
    )


@pytest.mark.parametrize(
    "options", [{}, {"set": {"age": "1"}, "delete": True}, {"set": {"emp_id": "1"}}]
)
def test_statement_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Statement("true", **options)
