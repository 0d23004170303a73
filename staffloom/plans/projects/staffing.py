"""Project assignment and budget reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero, truncated_mean
from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import top_per_group
from staffloom.plans.terms import join_active_to_departments, full_name
from staffloom.sources.warehouse import read_tables


def assignment_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active employees' assignments with department, project, role and hours."""
    employees, departments, assignments, projects = read_tables(
        spark, input_dir, "employees", "departments", "emp_projects", "projects"
    )
    staff = join_active_to_departments(employees, departments).select(
        "emp_id", full_name(), "dept_name"
    )
    with_projects = lookup_join(
        assignments,
        projects.select("project_id", "project_name"),
        "project_id",
        "inner",
    )
    roster = lookup_join(with_projects, staff, "emp_id", "inner", origin=assignments)
    return roster.select(
        "emp_id",
        "project_id",
        "full_name",
        "dept_name",
        "project_name",
        "role",
        "hours",
    )


def project_staffing(
    spark: SparkSession, input_dir: str, *, min_members: int = 2, hours_above: int = 40
) -> DataFrame:
    """Return projects with at least ``min_members`` whose mean hours, truncated to an integer, exceed ``hours_above``."""
    projects, assignments = read_tables(spark, input_dir, "projects", "emp_projects")
    staffing = assignments.groupBy("project_id").agg(
        F.count("*").alias("members"),
        truncated_mean(F.sum("hours"), F.count("hours")).alias("avg_hours"),
        F.sum("hours").alias("total_hours"),
    )
    filtered_staffing = staffing.filter(
        (F.col("members") >= min_members) & (F.col("avg_hours") > hours_above)
    )
    return projects.select("project_id", "project_name").join(
        filtered_staffing, "project_id"
    )


def department_project_budgets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return project count and total budget per department, with zeros for departments that have no projects."""
    departments, projects = read_tables(spark, input_dir, "departments", "projects")
    dept_totals = projects.groupBy("dept_id").agg(
        F.count("*").alias("projects"), F.sum("budget").alias("budgets")
    )
    return departments.join(dept_totals, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        coalesce_zero("projects").alias("project_count"),
        coalesce_zero("budgets", "decimal(25,2)").alias("total_budget"),
    )


def top_project_per_employee(
    spark: SparkSession, input_dir: str, *, keep_unassigned: bool = False
) -> DataFrame:
    """Return each employee's highest-budget project, breaking ties by lowest project id.

    With ``keep_unassigned``, employees with no matching project are included and labelled 'No Projects'.
    """
    employees, assignments, projects = read_tables(
        spark, input_dir, "employees", "emp_projects", "projects"
    )
    candidates = lookup_join(
        assignments,
        projects.select("project_id", "project_name", "budget"),
        "project_id",
        "inner",
    )
    top_projects = top_per_group(
        candidates, ["emp_id"], [F.desc_nulls_last("budget"), "project_id"]
    )
    name = F.when(F.col("project_id").isNull(), "No Projects").otherwise(
        F.col("project_name")
    )
    return employees.join(
        top_projects, "emp_id", "left" if keep_unassigned else "inner"
    ).select("emp_id", "first_name", "project_id", name.alias("project_name"), "budget")
