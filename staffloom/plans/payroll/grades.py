"""Salary grade reports. Grade bounds are inclusive, and ranges may overlap or have gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero, truncated_mean
from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import rows_between
from staffloom.plans.payroll.subtotals import pay_rollup
from staffloom.plans.terms import is_active, with_grades
from staffloom.sources.warehouse import read_tables


def employee_salary_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join employees to every grade whose range contains their salary, dropping employees with no match."""
    employees, grades = read_tables(spark, input_dir, "employees", "salary_grades")
    return with_grades(employees, grades).select(
        "emp_id", "grade", "first_name", "salary", "label"
    )


def grade_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount and mean salary by department and salary grade, with subtotals and a grand total."""
    employees, departments, grades = read_tables(
        spark, input_dir, "employees", "departments", "salary_grades"
    )
    graded = with_grades(employees, grades)
    return pay_rollup(graded, departments, F.col("grade"), "grade", "ALL", "ALL").drop(
        "total_salary"
    )


def grade_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active headcount and mean project hours per salary grade, including empty grades.

    ``people`` counts each employee once. ``employee_rows`` counts them once per assignment, or once if unassigned.
    The mean is truncated to whole hours.
    """
    grades, employees, assignments = read_tables(
        spark, input_dir, "salary_grades", "employees", "emp_projects"
    )
    workload = assignments.groupBy("emp_id").agg(
        F.count("*").alias("assignments"),
        F.sum("hours").alias("hours"),
        F.count("hours").alias("with_hours"),
    )
    grade_stats = (
        with_grades(
            employees.filter(is_active()).join(workload, "emp_id", "left"), grades
        )
        .groupBy("grade")
        .agg(
            F.count("*").alias("people"),
            F.sum(F.coalesce("assignments", F.lit(1))).alias("employee_rows"),
            truncated_mean(F.sum("hours"), F.sum("with_hours")).alias(
                "avg_project_hours"
            ),
        )
    )
    return (
        grades.select("grade", "label")
        .join(grade_stats, "grade", "left")
        .fillna(0, ["people", "employee_rows"])
    )


def department_grade_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active headcount for every combination of department and salary grade, including zero counts.

    Each department is exploded into one row per grade index, so the grid inherits the partitioning of departments.
    """
    departments, grades, employees = read_tables(
        spark, input_dir, "departments", "salary_grades", "employees"
    )
    headcounts = (
        with_grades(employees.filter(is_active()), grades)
        .groupBy("dept_id", "grade")
        .count()
    )
    grade_count = grades.count()
    indexed_grades = rows_between(
        grades.select("grade", "label"), ["grade"], "slot", 1, grade_count
    )
    grid = departments.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), F.lit(grade_count).cast("bigint")))
    )
    return (
        lookup_join(grid, indexed_grades, "slot", "inner")
        .join(headcounts, ["dept_id", "grade"], "left")
        .select(
            "dept_id",
            "grade",
            "dept_name",
            "label",
            coalesce_zero("count").alias("headcount"),
        )
    )
