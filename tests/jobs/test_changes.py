from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffloom.operators.rules import RulesBroken
from staffloom.plans import changes, feed, loading, quality
from staffloom.plans.bookkeeping import DEPT_SUMMARY
from staffloom.session import settings
from staffloom.sources.warehouse import Snapshot, read_table
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    normalize_text,
    read_records,
    write_tables,
)


def expected_offboarding_outcomes(folder: str) -> Counter:
    employees = read_records(folder, "employees")
    candidates = {
        row["emp_id"]: row["first_name"]
        for row in employees
        if normalize_text(row["status"]) == "inactive"
    }
    deletable_ids = set(candidates)
    while blocked_ids := deletable_ids & {
        row["manager_id"] for row in employees if row["emp_id"] not in deletable_ids
    }:
        deletable_ids -= blocked_ids
    detail_counts, assignment_counts = (
        Counter(
            row["emp_id"]
            for row in read_records(folder, table)
            if row["emp_id"] in deletable_ids
        )
        for table in ("employee_details", "emp_projects")
    )
    return Counter(
        (
            emp_id,
            name,
            "deleted" if emp_id in deletable_ids else "blocked",
            detail_counts[emp_id],
            assignment_counts[emp_id],
        )
        for emp_id, name in candidates.items()
    )


def foreign_key_violations(spark, folder: str) -> Counter:
    return collect_multiset(
        quality.constraint_violations(spark, folder).filter("kind = 'foreign_key'")
    )


@pytest.mark.parametrize(
    ("tables", "session"),
    [("sample_dir", {}), ("awkward_dir", LARGE_INPUT_CONF), ("empty_dir", {})],
)
def test_offboarding_matches_iterative_reference_implementation(
    spark, request, tables, session
):
    input_dir = request.getfixturevalue(tables)
    with settings(spark, session):
        assert collect_multiset(
            changes.employee_offboarding(spark, input_dir)
        ) == expected_offboarding_outcomes(input_dir)


def test_offboarding_archives_audits_and_cascades_deletes(
    spark, awkward_dir, output_dir
):
    deleted_df = changes.employee_offboarding(spark, awkward_dir, output_dir).filter(
        "outcome = 'deleted'"
    )
    snapshot = Snapshot.of(spark, output_dir)
    archive_df = snapshot.read("employees_archive")
    assert collect_multiset(archive_df, "emp_id") == collect_multiset(
        deleted_df, "emp_id"
    )
    assert collect_multiset(snapshot.read("employees")) + collect_multiset(
        archive_df
    ) == collect_multiset(snapshot.delivered("employees"))
    audit_df = snapshot.read("employee_audit").filter(
        "action = 'DELETE' AND changed_by = current_user()"
    )
    assert collect_multiset(
        audit_df, "emp_id", "old_salary", "old_status"
    ) == collect_multiset(archive_df, "emp_id", "salary", "status")
    for table in ("employee_details", "emp_projects"):
        expected_df = snapshot.delivered(table).join(archive_df, "emp_id", "left_anti")
        assert collect_multiset(
            snapshot.read(table), *expected_df.columns
        ) == collect_multiset(expected_df)


def test_chained_jobs_leave_no_new_orphans_or_stale_summary(
    spark, awkward_dir, output_dir
):
    feed.dept_summary_build(spark, awkward_dir, output_dir)
    known_orphans = foreign_key_violations(spark, awkward_dir)
    for job in (
        loading.hire_batch_load,
        changes.staged_salary_raise,
        changes.employee_offboarding,
        changes.blocked_department_closures,
        changes.department_dissolve,
        changes.department_renumber,
    ):
        job(spark, awkward_dir, output_dir)
        snapshot = Snapshot.of(spark, output_dir)
        assert foreign_key_violations(spark, output_dir) <= known_orphans, job.__name__
        assert collect_multiset(snapshot.read("dept_summary")) == collect_multiset(
            DEPT_SUMMARY.build(snapshot.read("employees"))
        ), job.__name__
    audit_ids = collect_multiset(snapshot.read("employee_audit"), "audit_id")
    assert audit_ids == Counter(zip(range(1, len(audit_ids) + 1)))


def test_department_close_updates_only_dept_id(spark, awkward_dir, output_dir):
    effects_df = changes.department_close(spark, awkward_dir, output_dir).filter(
        "effect <> 'deleted'"
    )
    snapshot = Snapshot.of(spark, output_dir)
    for table, primary_key in (
        ("departments", "dept_id"),
        ("employees", "emp_id"),
        ("projects", "project_id"),
    ):
        reported_df = effects_df.filter(F.col("table_name") == table)
        assert collect_multiset(
            snapshot.read(table), primary_key, "dept_id"
        ) == collect_multiset(reported_df, "row_id", "dept_id")
    assert collect_multiset(
        snapshot.read("employees").drop("dept_id")
    ) == collect_multiset(snapshot.delivered("employees").drop("dept_id"))


@pytest.mark.parametrize(
    ("dept_ids", "closing", "moved"),
    [([0, 1], [1], True), ([1], [1], False), ([0, 1], [0, 1], False)],
)
def test_employees_move_to_default_department_only_if_it_still_exists(
    spark, tmp_path, output_dir, dept_ids, closing, moved
):
    input_dir = write_tables(
        tmp_path / "in",
        departments=[{"dept_id": dept_id, "dept_name": "Unit"} for dept_id in dept_ids],
        employees=[{"emp_id": 5, "dept_id": 1}],
        projects=[{"project_id": 6, "dept_id": 1}],
        dept_requests=[
            {"request_id": dept_id, "kind": "close", "dept_id": dept_id}
            for dept_id in closing
        ],
    )
    reassignments_df = changes.department_close_to_default(
        spark, input_dir, output_dir, move_projects=True
    )
    snapshot = Snapshot.of(spark, output_dir)
    expected_dept_id = 0 if moved else 1
    assert collect_multiset(reassignments_df) == {(5, 1, expected_dept_id, moved): 1}
    assert (
        collect_multiset(snapshot.read("projects"), "dept_id")
        == collect_multiset(snapshot.read("employees"), "dept_id")
        == {(expected_dept_id,): 1}
    )
    assert snapshot.read("departments").count() == len(dept_ids) - moved
    assert (
        snapshot.records.get("refused/department_close_to_default") is None
    ) == moved


def test_closure_counts_newly_orphaned_projects(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path / "in",
        departments=[{"dept_id": dept_id} for dept_id in (0, 1)],
        projects=[
            {"project_id": project_id, "dept_id": dept_id}
            for project_id, dept_id in enumerate([0, 1, 1, 7])
        ],
        dept_requests=[{"request_id": 1, "kind": "close", "dept_id": 1}],
    )
    changes.department_close_to_default(spark, input_dir, output_dir)
    assert Snapshot.of(spark, output_dir).records["dangling_projects"] == 2


def test_closure_lists_blockers_and_deletes_only_unreferenced_departments(
    spark, awkward_dir, output_dir
):
    outcomes_df = changes.blocked_department_closures(spark, awkward_dir, output_dir)
    snapshot = Snapshot.of(spark, output_dir)
    deleted_ids = collect_multiset(
        snapshot.delivered("departments"), "dept_id"
    ) - collect_multiset(snapshot.read("departments"), "dept_id")
    assert (
        deleted_ids
        == collect_multiset(outcomes_df.filter("outcome = 'deleted'"), "dept_id")
        != {}
    )
    blocked_df = outcomes_df.filter("outcome = 'blocked'").selectExpr(
        "dept_id", "employee_refs + project_refs"
    )
    assert collect_multiset(
        snapshot.read("closure_blockers").groupBy("dept_id").count()
    ) == collect_multiset(blocked_df)


@pytest.mark.parametrize(
    ("tables", "on_update"),
    [
        ("awkward_dir", "cascade"),
        ("awkward_dir", "set_null"),
        ("sample_dir", "set_default"),
    ],
)
def test_renumbering_output_matches_reported_effects(
    spark, request, output_dir, tables, on_update
):
    effects_df = changes.department_renumber(
        spark, request.getfixturevalue(tables), output_dir, on_update=on_update
    )
    assert not effects_df.filter(
        "table_name = 'employees' AND old_dept_id IS DISTINCT FROM new_dept_id"
    ).isEmpty()
    snapshot = Snapshot.of(spark, output_dir)
    for table, primary_key in (("employees", "emp_id"), ("projects", "project_id")):
        reported_df = effects_df.filter(F.col("table_name") == table)
        assert collect_multiset(
            snapshot.read(table), primary_key, "dept_id"
        ) == collect_multiset(reported_df, "row_id", "new_dept_id")
    assert set(collect_multiset(snapshot.read("departments"), "dept_id").values()) == {
        1
    }
    request_count = (
        snapshot.delivered("dept_requests")
        .filter("kind = 'renumber'")
        .distinct()
        .count()
    )
    applied_count = effects_df.filter(
        "table_name = 'departments' AND old_dept_id <> new_dept_id"
    ).count()
    assert (
        snapshot.read("renumbers_refused").filter("broken_rules <> ''").count()
        == request_count - applied_count
    )


@pytest.mark.parametrize(
    ("on_update", "reason"),
    [("no_action", "still refer"), ("set_default", "lack the default")],
)
def test_renumbering_raises_if_it_would_orphan_rows(
    spark, awkward_dir, on_update, reason
):
    """The edge-case dataset includes a request to renumber the default department itself."""
    with pytest.raises(RulesBroken, match=reason):
        changes.department_renumber(spark, awkward_dir, on_update=on_update)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_transfers_preserve_total_budget_and_process_every_request(
    spark, request, output_dir, tables
):
    movements_df = changes.budget_transfers(
        spark, request.getfixturevalue(tables), output_dir
    )
    snapshot = Snapshot.of(spark, output_dir)
    before_df = snapshot.delivered("departments")
    after_df = snapshot.read("departments")
    assert dict(after_df.dtypes)["budget"] == "decimal(25,2)"
    assert collect_multiset(after_df, "dept_id", "budget") == collect_multiset(
        movements_df, "dept_id", "new_budget"
    )
    assert collect_multiset(after_df.agg(F.sum("budget"))) == collect_multiset(
        before_df.agg(F.sum("budget"))
    )
    requests_df = (
        snapshot.delivered("dept_requests").filter("kind = 'transfer'").distinct()
    )
    processed_ids = (
        collect_multiset(snapshot.read(table), "request_id")
        for table in ("transfers_applied", "transfers_rejected")
    )
    assert sum(processed_ids, Counter()) == collect_multiset(requests_df, "request_id")


def test_redelivered_transfers_are_not_reapplied(
    spark, small_dir, tmp_path, output_dir
):
    departments, requests = (
        read_records(small_dir, table) for table in ("departments", "dept_requests")
    )
    first_dir = write_tables(
        tmp_path / "first", departments=departments, dept_requests=requests[:60]
    )
    first_movements = collect_multiset(
        changes.budget_transfers(spark, first_dir, output_dir)
    )
    incremental_df, single_run_df = (
        changes.budget_transfers(spark, small_dir, target_dir)
        for target_dir in (output_dir, None)
    )
    assert collect_multiset(
        incremental_df, "dept_id", "new_budget"
    ) == collect_multiset(single_run_df, "dept_id", "new_budget")
    assert (
        collect_multiset(changes.budget_transfers(spark, first_dir, output_dir))
        == first_movements
    )


def test_audit_uses_supplied_timestamp_and_user_regardless_of_time_zone(
    spark, small_dir, output_dir
):
    changed_at = datetime(2025, 3, 30, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        changes.staged_salary_raise(
            spark, small_dir, output_dir, changed_at=changed_at, changed_by="payroll"
        )
    audit_df = read_table(spark, output_dir, "employee_audit")
    assert set(collect_multiset(audit_df, "changed_at", "changed_by")) == {
        (changed_at, "payroll")
    }


@pytest.mark.parametrize(
    ("salary", "budget", "failure"),
    [
        ("100.05", "110.06", None),
        ("100.05", "110.05", "over_budget"),
        ("95000000", None, "salary_out_of_range"),
    ],
)
def test_failed_raise_stage_is_rolled_back_and_later_stages_are_skipped(
    spark, tmp_path, output_dir, salary, budget, failure
):
    budgets = [None, budget and Decimal(budget), None]
    salaries = [Decimal(100), Decimal(salary), Decimal(100)]
    input_dir = write_tables(
        tmp_path / "in",
        departments=[
            {"dept_id": index, "dept_name": name, "budget": budgets[index]}
            for index, name in enumerate("ABC")
        ],
        employees=[
            {"emp_id": index, "dept_id": index, "salary": amount}
            for index, amount in enumerate(salaries)
        ],
    )
    changes.staged_salary_raise(spark, input_dir, output_dir, stages=["a", "b", "c"])
    snapshot = Snapshot.of(spark, output_dir)
    expected_outcomes = ["kept", "undone", "skipped"] if failure else ["kept"] * 3
    expected_salaries = (
        [110, salaries[1], 100] if failure else [110, Decimal("110.06"), 110]
    )
    assert collect_multiset(snapshot.read("employees"), "emp_id", "salary") == Counter(
        enumerate(expected_salaries)
    )
    assert collect_multiset(
        snapshot.read("raise_stages"), "outcome", "failure"
    ) == Counter(zip(expected_outcomes, [None, failure, None]))
    assert snapshot.read("employee_audit").count() == expected_outcomes.count("kept")


def test_view_write_through_updates_audit_log_and_summary(
    spark, awkward_dir, output_dir
):
    changes.view_write_through(spark, awkward_dir, output_dir)
    snapshot = Snapshot.of(spark, output_dir)
    before, after = (
        {row.emp_id: row for row in read("employees").collect()}
        for read in (snapshot.delivered, snapshot.read)
    )
    retained_ids = before.keys() & after.keys()

    def get_audited_values(row) -> tuple:
        return row.salary, normalize_text(row.status)

    assert all(
        (before[emp_id].dept_id, before[emp_id].email)
        == (after[emp_id].dept_id, after[emp_id].email)
        for emp_id in retained_ids
    )
    assert collect_multiset(
        snapshot.read("employee_audit"), "action", "emp_id"
    ) == Counter(
        [("INSERT", emp_id) for emp_id in after.keys() - retained_ids]
        + [("DELETE", emp_id) for emp_id in before.keys() - retained_ids]
        + [
            ("UPDATE", emp_id)
            for emp_id in retained_ids
            if get_audited_values(before[emp_id]) != get_audited_values(after[emp_id])
        ]
    )
    assert collect_multiset(snapshot.read("dept_summary")) == collect_multiset(
        DEPT_SUMMARY.build(snapshot.read("employees"))
    )
    assert {("chk_salary",), ("not_null",)} <= set(
        collect_multiset(snapshot.read("view_writes_refused"), "broken_rules")
    )
    assert not snapshot.has("departments")


def test_backfill_sets_only_missing_phones(spark, awkward_dir, output_dir):
    backfilled_phones = dict(
        changes.phone_backfill(spark, awkward_dir, output_dir)
        .select("emp_id", "phone")
        .collect()
    )
    employees = read_records(awkward_dir, "employees")
    expected = [
        row | {"phone": backfilled_phones.get(row["emp_id"], row["phone"])}
        for row in employees
    ]
    assert collect_multiset(read_table(spark, output_dir, "employees")) == Counter(
        tuple(row.values()) for row in expected
    )
