"""Top-down traversal of the reporting hierarchy, to any depth. Employees with no manager are the roots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.text import indent_text
from staffloom.operators.hierarchy import (
    subtree_totals,
    find_unreachable_nodes,
    with_paths,
)
from staffloom.plans.terms import full_name, is_active
from staffloom.sources.warehouse import read_table

PATH_WIDTH = 500


def org_chart(
    spark: SparkSession, input_dir: str, *, path_width: int = PATH_WIDTH
) -> DataFrame:
    """Return each employee's 0-based depth, indented name, and path of names from the root.

    Employees unreachable from any root are excluded; ``org_unreachable_staff`` lists them.
    """
    employees = read_table(spark, input_dir, "employees").select(
        "emp_id", "manager_id", full_name(), "job_title"
    )
    chart = with_paths(
        employees, "emp_id", "manager_id", "full_name", " → ", path_width
    )
    label = indent_text("full_name", F.col("depth")).alias("chart_label")
    return chart.select("emp_id", "depth", label, "job_title", "path")


def org_chart_active(
    spark: SparkSession, input_dir: str, *, path_width: int = PATH_WIDTH
) -> DataFrame:
    """Return the org chart of active employees, with 1-based depth. An inactive manager's subtree is excluded."""
    active = read_table(spark, input_dir, "employees").filter(is_active())
    chart = with_paths(active, "emp_id", "manager_id", "first_name", " > ", path_width)
    label = indent_text("first_name", F.col("depth")).alias("chart_label")
    return chart.select(
        "emp_id", (F.col("depth") + 1).alias("depth"), label, "salary", "path"
    )


def org_unreachable_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees unreachable from any root, with the cause: ``missing_manager``, ``in_cycle`` or ``below_cycle``.

    ``blocker_id`` identifies the reference to fix: the missing manager's ID, or the lowest ID in the cycle.
    """
    unreachable = find_unreachable_nodes(
        read_table(spark, input_dir, "employees"), "emp_id", "manager_id"
    )
    return unreachable.replace(
        "missing_parent", "missing_manager", "cause"
    ).withColumnRenamed("blocker", "blocker_id")


def manager_span_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the headcount, payroll and depth of all direct and indirect reports for each manager in the org chart."""
    employees = read_table(spark, input_dir, "employees")
    return subtree_totals(
        employees, "emp_id", "manager_id", payroll=F.col("salary")
    ).select(
        "emp_id",
        F.col("children").alias("direct_reports"),
        F.col("descendants").alias("total_reports"),
        F.col("payroll").cast("decimal(20,2)").alias("team_payroll"),
        F.col("height").alias("levels_below"),
    )
