"""Tests for report options, views and approximate statistics."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.errors import AnalysisException

from staffloom.operators.rules import Check, ForeignKey
from staffloom.plans import organization, payroll, projects, quality, staff
from tests.support import collect_multiset, read_records


def test_department_payroll_is_sorted_by_total_descending(spark, sample_dir):
    totals = [
        row.total_payroll
        for row in payroll.department_payroll(spark, sample_dir).collect()
    ]
    assert totals == sorted(totals, key=lambda total: (total is None, -(total or 0)))


def test_public_view_is_queryable_and_excludes_salary(spark, small_dir):
    assert staff.public_employee_view(spark, small_dir, preview=True).count() == 5
    assert spark.sql("FROM public_employees SELECT *").count() == len(
        read_records(small_dir, "employees")
    )
    with pytest.raises(AnalysisException):
        spark.table("public_employees").filter("salary > 0")


def test_active_employee_and_full_report_views_are_queryable(spark, small_dir):
    active_df = staff.active_employee_view(spark, small_dir).filter(
        "dept_name IS NOT NULL"
    )
    staff.employee_full_report(spark, small_dir, as_of=date(2040, 1, 1))
    assert collect_multiset(
        spark.sql("SELECT emp_id FROM employee_report WHERE is_active")
    ) == collect_multiset(active_df, "emp_id")
    assert collect_multiset(
        spark.sql("SELECT max(year(hire_date) + years_service) FROM employee_report")
    ) == {(2040,): 1}


def test_department_report_matches_by_name_by_id_and_in_sql(spark, awkward_dir):
    as_of = date(2030, 1, 1)
    by_name = collect_multiset(
        staff.department_staff_report(
            spark, awkward_dir, departments=["treasury"], as_of=as_of
        )
    )
    assert (
        by_name
        == collect_multiset(
            staff.department_staff_report(
                spark, awkward_dir, departments=[2], as_of=as_of
            )
        )
        != {}
    )
    assert by_name == collect_multiset(
        spark.sql("SELECT * FROM department_staff('Treasury', DATE '2030-01-01')")
    )
    assert by_name == collect_multiset(
        spark.sql("SELECT * FROM department_staff_by_id(2, DATE '2030-01-01')")
    )
    assert spark.sql(
        "SELECT * FROM department_staff('No such unit', current_date())"
    ).isEmpty()


def test_employee_department_match_filters_by_match_kind(spark, awkward_dir):
    full_df = staff.employee_department_match(spark, awkward_dir)
    for kind in ("employee_only", "department_only"):
        filtered_df = staff.employee_department_match(spark, awkward_dir, kinds=[kind])
        assert (
            collect_multiset(filtered_df)
            == collect_multiset(full_df.filter(full_df.match_kind == kind))
            != {}
        )


def test_headcount_pivot_has_one_column_per_requested_name(spark, awkward_dir):
    default_row = payroll.headcount_pivot(spark, awkward_dir).first()
    custom_row = payroll.headcount_pivot(
        spark, awkward_dir, names=["TALENT", "R&D"]
    ).first()
    assert custom_row.asDict() == {"talent": default_row.talent, "r_d": 0}


def test_top_earners_supports_top_n_and_excluding_empty_departments(spark, awkward_dir):
    top_earners_df = payroll.top_earner_per_department(
        spark, awkward_dir, earners=3, keep_empty=False
    )
    payroll_rows = payroll.department_payroll(spark, awkward_dir).collect()
    assert collect_multiset(top_earners_df, "dept_id") == {
        (row.dept_id,): min(row.headcount, 3) for row in payroll_rows
    }


def test_keep_unassigned_includes_employees_without_projects(spark, awkward_dir):
    all_employees_df = projects.top_project_per_employee(
        spark, awkward_dir, keep_unassigned=True
    )
    assert all_employees_df.count() == len(read_records(awkward_dir, "employees"))
    assigned_df = projects.top_project_per_employee(spark, awkward_dir)
    assert collect_multiset(
        all_employees_df.filter("project_name <> 'No Projects'")
    ) == collect_multiset(assigned_df)


def test_team_rosters_count_all_teammate_pairs(spark, awkward_dir):
    dept_ids = {row["dept_id"] for row in read_records(awkward_dir, "departments")}
    team_keys = [
        (row["dept_id"], row["manager_id"])
        for row in read_records(awkward_dir, "employees")
    ]
    pair_count = sum(
        a == b and a[0] in dept_ids and a[1] is not None
        for a, b in combinations(team_keys, 2)
    )
    assert (
        organization.team_rosters(spark, awkward_dir)
        .groupBy()
        .sum("later_teammates")
        .first()[0]
        == pair_count
    )


def test_constraint_violations_supports_custom_tables_and_rules(spark, awkward_dir):
    rules = {
        "customer_orders": [Check("chk_amount", "amount >= 0")],
        "order_items": [
            ForeignKey("fk_order", "customer_orders", {"order_id": "order_id"})
        ],
    }
    violations_df = quality.constraint_violations(
        spark, awkward_dir, rules=rules, keys=dict.fromkeys(rules, ["order_id"])
    )
    amounts = {
        row["order_id"]: row["amount"]
        for row in read_records(awkward_dir, "customer_orders")
    }
    item_order_ids = [
        row["order_id"] for row in read_records(awkward_dir, "order_items")
    ]
    assert collect_multiset(violations_df, "rule_name", "row_key") == Counter(
        [("chk_amount", str(key)) for key, amount in amounts.items() if amount < 0]
        + [("fk_order", str(key)) for key in item_order_ids if key not in amounts]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    records = {
        table: read_records(input_dir, table)
        for table in quality.statistics.LARGEST_TABLES
    }
    column_stats = quality.table_statistics_approx(spark, input_dir).collect()
    assert len(column_stats) == 18
    for stats in column_stats:
        values = [row[stats.column_name] for row in records[stats.table_name]]
        assert (stats.row_count, stats.null_count) == (len(values), values.count(None))
        assert stats.approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_histogram_bounds_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    amounts = sorted(
        row["amount"] for row in read_records(input_dir, "customer_orders")
    )
    buckets = sorted(quality.order_amount_histogram(spark, input_dir).collect())
    bounds = [bound for _, bound in buckets]
    tolerance = 0.001 * len(amounts) + 1
    assert [percentile for percentile, _ in buckets] == (
        list(range(1, 101)) if amounts else []
    )
    assert (
        bounds == sorted(bounds)
        and bounds[-1:] == amounts[-1:]
        and set(bounds) <= set(amounts)
    )
    for percentile, bound in buckets:
        rank = percentile * len(amounts) / 100
        assert (
            bisect_left(amounts, bound) - tolerance
            <= rank
            <= bisect_right(amounts, bound) + tolerance
        )
