"""Reconciliation reports for unmatched employees and departments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join, reconcile
from staffloom.plans.terms import full_name, is_active
from staffloom.sources.warehouse import read_tables

MATCH_KINDS = ("matched", "employee_only", "department_only")


def employee_department_match(
    spark: SparkSession, input_dir: str, *, kinds: Sequence[str] = MATCH_KINDS
) -> DataFrame:
    """Return a full outer join of employees and departments, labeled by match kind.

    Pass a subset of ``MATCH_KINDS`` as ``kinds`` to return only the unmatched rows from one or both sides.
    """
    if unknown_kinds := set(kinds) - set(MATCH_KINDS):
        raise ValueError(
            f"Unknown kinds {sorted(unknown_kinds)}; choose from {MATCH_KINDS}"
        )
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    has_employee = F.col("has_child")
    has_department = F.col("has_parent")
    match_kind = (
        F.when(~has_department, "employee_only")
        .when(~has_employee, "department_only")
        .otherwise("matched")
    )
    return (
        reconcile(employees, departments, "dept_id")
        .filter(match_kind.isin(*kinds))
        .select(
            "emp_id",
            F.when(has_department, F.col("dept_id")).alias("dept_id"),
            "first_name",
            "dept_name",
            match_kind.alias("match_kind"),
        )
    )


def staff_without_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees whose ``dept_id`` is null or matches no department, including that ``dept_id``."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    unmatched = lookup_join(
        employees, departments.select("dept_id"), "dept_id", "left_anti"
    )
    return unmatched.select("emp_id", full_name(), "dept_id")


def departments_without_active_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return departments with no active employees.

    ``is_certain`` is false if any active employee has a null ``dept_id`` and so could belong to any department.
    SQL's ``NOT IN`` would return no rows in that case.
    """
    departments, employees = read_tables(spark, input_dir, "departments", "employees")
    active_dept_ids = employees.filter(is_active()).select("dept_id")
    null_dept_count = (
        active_dept_ids.filter(F.col("dept_id").isNull()).agg(F.count("*")).scalar()
    )
    return departments.join(active_dept_ids.distinct(), "dept_id", "left_anti").select(
        "dept_id", "dept_name", (null_dept_count == 0).alias("is_certain")
    )
