"""Tests for the physical plans produced when no table is small enough to broadcast."""

import inspect
import re

import pytest

from staffloom.catalog import all_jobs
from staffloom.plans import payroll, staff
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, get_final_plan

REPORTS = [
    name
    for name, job in all_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_nested_loop_joins_and_python_udfs(spark, small_dir, name):
    plan = (
        all_jobs()[name](spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_payroll_report_prunes_columns_and_pushes_down_filter(spark, small_dir):
    plan = get_final_plan(payroll.department_payroll(spark, small_dir))
    assert (
        "ReadSchema: struct<salary:decimal(10,2),status:string,dept_id:bigint>" in plan
    )
    assert "GreaterThanOrEqual(status,ACTIVE)" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(payroll.top_earner_per_department(spark, small_dir)),
    )
    assert "TakeOrderedAndProject" in get_final_plan(
        staff.salary_list_page(spark, small_dir)
    )


def test_salted_join_preserves_column_pruning(spark, awkward_dir):
    plan = get_final_plan(staff.top_paid_employees(spark, awkward_dir))
    assert "_piece" in plan
    assert "email" not in plan
    assert "GreaterThanOrEqual(status,ACTIVE)" in plan
