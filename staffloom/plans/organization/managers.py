"""Reports on employees, their direct managers and their teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators import windows
from staffloom.operators.joins import lookup_join, with_parent
from staffloom.plans.terms import full_name
from staffloom.sources.warehouse import read_table, read_tables


def manager_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee with their manager, or 'No Manager' if ``manager_id`` is null or has no match."""
    employees = read_table(spark, input_dir, "employees")
    with_manager = with_parent(
        employees,
        employees,
        "emp_id",
        "manager_id",
        manager=full_name(),
        manager_salary=F.col("salary"),
    )
    reports_to = F.coalesce("manager", F.lit("No Manager")).alias("reports_to")
    return with_manager.select(
        "emp_id", full_name(), "salary", reports_to, "manager_salary"
    )


def paid_above_manager(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who earn more than their direct manager."""
    employees = read_table(spark, input_dir, "employees")
    with_manager = with_parent(
        employees,
        employees,
        "emp_id",
        "manager_id",
        manager_name=F.col("first_name"),
        manager_salary=F.col("salary"),
    )
    return with_manager.filter(F.col("salary") > F.col("manager_salary")).select(
        "emp_id", "first_name", "salary", "manager_id", "manager_name", "manager_salary"
    )


def team_rosters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who share a department and manager, with their row number in the team and the team size.

    Two employees in the result are teammates if and only if their ``dept_id`` and ``manager_id`` match. One row per
    employee therefore encodes every pair without the output growing quadratically with team size.
    ``later_teammates`` counts teammates with a higher ID, and its sum is the number of pairs.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    team_keys = ["dept_id", "manager_id"]
    members = employees.select("emp_id", "first_name", *team_keys).dropna(
        subset=team_keys
    )
    ranked = windows.with_windows(
        members,
        groups=team_keys,
        order=["emp_id"],
        tie_break=[],
        earlier=windows.count_before(F.lit(True)),
        team_size=windows.group_sum(F.lit(1)),
    )
    row_number = F.col("earlier") + 1
    return (
        lookup_join(ranked, departments, "dept_id", "inner", origin=members)
        .filter(F.col("team_size") > 1)
        .select(
            "emp_id",
            "first_name",
            "dept_id",
            "dept_name",
            "manager_id",
            row_number.alias("seat_no"),
            "team_size",
            (F.col("team_size") - row_number).alias("later_teammates"),
        )
    )
