"""Salary comparisons and rankings across employees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import exact_mean, mean_amount, round_to_cents
from staffloom.functions.text import text_in
from staffloom.operators import windows
from staffloom.operators.inequalities import Inequality, with_partner_counts
from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import nth_highest, with_dense_rank
from staffloom.plans.terms import full_name, is_active, with_grades
from staffloom.sources.scratch import materialize_unless_small, stored
from staffloom.sources.warehouse import read_table, read_tables


def _mean_salary_aggregates() -> list[Column]:
    """Return aggregates for the exact ``mean`` salary and ``bar``, the above-average threshold floored to cents."""
    mean = mean_amount("salary")
    return [mean.alias("mean"), F.floor(mean, 2).cast("decimal(10,2)").alias("bar")]


def above_company_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active employees who earn more than the mean salary of all active employees."""
    active = read_table(spark, input_dir, "employees").filter(is_active())
    company_stats = active.agg(F.struct(*_mean_salary_aggregates())).scalar()
    return active.filter(F.col("salary") > company_stats["bar"]).select(
        "emp_id",
        "first_name",
        "salary",
        company_stats["mean"].cast("double").alias("company_avg"),
    )


def above_department_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active employees paid above their department's mean active salary, with the difference and grade.

    The grade is null if the salary falls outside every grade range.
    """
    employees, departments, grades = read_tables(
        spark, input_dir, "employees", "departments", "salary_grades"
    )
    active = employees.filter(is_active())
    dept_means = departments.select("dept_id", "dept_name").join(
        active.groupBy("dept_id").agg(*_mean_salary_aggregates()), "dept_id"
    )
    above_avg = lookup_join(
        active, materialize_unless_small(dept_means), "dept_id", "inner"
    ).filter(F.col("salary") > F.col("bar"))
    return with_grades(above_avg, grades, keep_ungraded=True).select(
        "emp_id",
        "grade",
        "first_name",
        "salary",
        "dept_name",
        round_to_cents(F.col("mean")).alias("dept_avg"),
        round_to_cents(F.col("salary") - F.col("mean"), precision=11).alias("above_by"),
    )


def salary_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank active employees by salary within each department, with difference from the mean and payroll share.

    Equal salaries share a rank and nulls tie for last. ``next_higher`` and ``next_lower`` are the lag and
    lead salaries, with ties broken by ``emp_id``, so they can equal the employee's own salary.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    salary = F.col("salary")
    active = (
        employees.filter(is_active())
        .dropna(subset="dept_id")
        .select("emp_id", "dept_id", full_name(), "salary")
    )
    ranked = windows.with_windows(
        active,
        groups=["dept_id"],
        order=[salary.desc_nulls_last()],
        tie_break=["emp_id"],
        next_higher=windows.lag("salary"),
        next_lower=windows.lead("salary"),
        payroll=windows.group_sum(salary),
        salaries=windows.group_sum(salary.isNotNull().cast("int")),
        dept_rank=windows.rank("salary"),
    )
    payroll_pct = F.try_divide(salary * 100, F.col("payroll").cast("decimal(20,2)"))
    return lookup_join(ranked, departments, "dept_id", "inner", origin=active).select(
        "emp_id",
        "dept_name",
        "full_name",
        "salary",
        "dept_rank",
        round_to_cents(salary - exact_mean("payroll", "salaries"), precision=11).alias(
            "vs_avg"
        ),
        F.round(payroll_pct, 1).cast("decimal(15,1)").alias("pct_payroll"),
        "next_higher",
        "next_lower",
    )


def company_salary_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the company-wide dense rank of each active employee's salary, starting at 1."""
    active = read_table(spark, input_dir, "employees").filter(is_active())
    return with_dense_rank(active.select("emp_id", "salary"), "salary", "salary_level")


def nth_highest_salaries(
    spark: SparkSession, input_dir: str, *, ranks: Sequence[int] = (2, 3)
) -> DataFrame:
    """Return the nth highest distinct salary of active employees for each of ``ranks``, or null if there is none."""
    active = read_table(spark, input_dir, "employees").filter(is_active())
    return nth_highest(active, "salary", ranks, "salary_rank")


def paid_below_leads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees paid less than project leads in their department, with the lead count and closest lead by pay.

    Uses a window over each department, ordered by salary descending, to avoid joining employees to every lead.
    Each lead adds a marker row that sorts after equal salaries, so the preceding markers are the higher-paid leads.
    """
    employees, assignments = read_tables(spark, input_dir, "employees", "emp_projects")
    leads = (
        assignments.filter(text_in("role", "lead"))
        .select("emp_id", F.lit(True).alias("leads"))
        .distinct()
    )
    marker_flags = F.when(F.col("leads"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    with_markers = (
        employees.dropna(subset=["dept_id", "salary"])
        .join(leads, "emp_id", "left")
        .select(
            "emp_id",
            "first_name",
            "dept_id",
            "salary",
            F.explode(marker_flags).alias("is_marker"),
        )
    )
    is_marker = F.col("is_marker")
    windowed = windows.with_windows(
        stored(with_markers),
        groups=["dept_id"],
        order=[F.desc("salary"), is_marker],
        tie_break=["emp_id"],
        better_paid_leads=windows.count_before(is_marker),
        nearest=windows.min_before(F.when(is_marker, F.struct("salary", "emp_id"))),
    )
    return windowed.filter(~is_marker & (F.col("better_paid_leads") > 0)).select(
        "emp_id",
        "first_name",
        "salary",
        "better_paid_leads",
        F.col("nearest.emp_id").alias("nearest_lead_id"),
        F.col("nearest.salary").alias("nearest_lead_salary"),
    )


def pay_inversion_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each employee, count the employees company-wide with a later hire date and a higher salary."""
    employees = read_table(spark, input_dir, "employees").select(
        "emp_id", "hire_date", "salary"
    )
    earns_more = Inequality("salary", ">")
    hired_later = Inequality("hire_date", ">")
    return with_partner_counts(
        employees, employees, earns_more, hired_later, "later_better_paid"
    )
