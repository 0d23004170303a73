"""Temporary views and table functions over staff data. They are session-scoped and store no data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.dates import calendar_years_between
from staffloom.functions.numbers import coalesce_zero
from staffloom.functions.text import text_in
from staffloom.operators.joins import any_of, lookup_join
from staffloom.operators.ordering import top_per_group
from staffloom.plans.terms import (
    REPORT_DATE,
    join_active_to_departments,
    full_name,
    is_active,
    pay_band,
)
from staffloom.sources.scratch import materialize_unless_small
from staffloom.sources.warehouse import read_table, read_tables


def _as_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def public_employee_view(
    spark: SparkSession, input_dir: str, *, preview: bool = False
) -> DataFrame:
    """Create the ``public_employees`` view: all employees, excluding salary and contact columns.

    With ``preview``, return five arbitrary rows. The view hides columns but does not enforce access control.
    """
    public = read_table(spark, input_dir, "employees").select(
        "emp_id", full_name(), "status", "dept_id", "hire_date"
    )
    view = _as_view(public, "public_employees")
    return view.limit(5) if preview else view


def active_employee_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the ``active_employees`` view: active employees with department and location (null if unknown)."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    active = lookup_join(employees.filter(is_active()), departments, "dept_id")
    columns = (
        "emp_id",
        "first_name",
        "last_name",
        "salary",
        "age",
        "dept_name",
        "location",
    )
    return _as_view(active.select(*columns), "active_employees")


def employee_full_report(
    spark: SparkSession, input_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Create the ``employee_report`` view: tenure, department, manager, city, project workload and pay band.

    The view has one row per employee with a known department. Addresses are deduplicated and assignments are
    aggregated per employee before joining to avoid fan-out.
    """
    employees, departments, details, assignments = read_tables(
        spark, input_dir, "employees", "departments", "employee_details", "emp_projects"
    )
    cities = top_per_group(details, ["emp_id"], [F.desc("detail_id")]).select(
        "emp_id", "city"
    )
    workload = assignments.groupBy("emp_id").agg(
        F.count("*").alias("projects"), F.sum("hours").alias("hours")
    )
    managers = employees.select(
        F.col("emp_id").alias("manager_id"), full_name().alias("manager")
    )
    report = (
        lookup_join(
            lookup_join(employees, departments, "dept_id", "inner"),
            managers,
            "manager_id",
            origin=employees,
        )
        .join(cities, "emp_id", "left")
        .join(workload, "emp_id", "left")
        .select(
            "emp_id",
            full_name(),
            "job_title",
            "salary",
            "hire_date",
            calendar_years_between("hire_date", as_of).alias("years_service"),
            "dept_name",
            "location",
            F.coalesce("manager", F.lit("Top")).alias("manager"),
            "city",
            coalesce_zero("projects").alias("project_count"),
            coalesce_zero("hours").alias("total_hours"),
            pay_band(),
            is_active().eqNullSafe(True).alias("is_active"),
        )
    )
    return _as_view(report, "employee_report")


def department_staff_report(
    spark: SparkSession,
    input_dir: str,
    *,
    departments: Sequence[str | int] = ("field service", "TREASURY"),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return active employees and their tenure for the given department names or IDs.

    Also registers session-scoped SQL table functions, e.g. ``FROM department_staff('Treasury', DATE '2025-06-30')``
    or ``FROM department_staff_by_id(2, current_date())``.
    """
    employees, all_departments = read_tables(
        spark, input_dir, "employees", "departments"
    )
    columns = ("emp_id", "dept_name", full_name(), "job_title", "salary")
    # Each function call filters to very few departments, so this join needs no hot key detection.
    members = employees.filter(is_active()).join(all_departments, "dept_id")
    _create_table_functions(members.select(*columns, "hire_date", "dept_id"))
    filters = (
        (
            text_in("dept_name", dept)
            if isinstance(dept, str)
            else F.col("dept_id") == dept
        )
        for dept in departments
    )
    selected_depts = materialize_unless_small(
        all_departments.filter(any_of(filters)).select("dept_id", "dept_name")
    )
    tenure = calendar_years_between("hire_date", as_of).alias("years_exp")
    return join_active_to_departments(employees, selected_depts).select(
        *columns, tenure
    )


def _create_table_functions(members: DataFrame) -> None:
    members.createOrReplaceTempView("department_members")
    predicates_by_signature = {
        "department_staff(wanted STRING, as_of DATE)": "lower(rtrim(dept_name)) = lower(rtrim(wanted))",
        "department_staff_by_id(wanted BIGINT, as_of DATE)": "dept_id = wanted",
    }
    for signature, predicate in predicates_by_signature.items():
        members.sparkSession.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN
            SELECT emp_id, dept_name, full_name, job_title, salary, year(as_of) - year(hire_date) AS years_exp
            FROM department_members
            WHERE {predicate}
            """)
