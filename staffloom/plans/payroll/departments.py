"""Department payroll reports. Employees are aggregated before joining, so large departments do not cause join skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import mean_amount, coalesce_zero, round_to_cents
from staffloom.operators.ordering import top_per_group
from staffloom.plans.terms import salary_desc_order, is_active
from staffloom.sources.warehouse import read_table, read_tables


def department_payroll(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active headcount and min, max, mean and total salary per department, largest payroll first.

    Departments with no active employees and employees with no matching department are excluded.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    payroll = (
        employees.filter(is_active())
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("headcount"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            round_to_cents(mean_amount("salary")).alias("avg_salary"),
            F.sum("salary").alias("total_payroll"),
        )
    )
    dept_payroll = departments.select("dept_id", "dept_name").join(payroll, "dept_id")
    return dept_payroll.orderBy(F.desc_nulls_last("total_payroll"), "dept_id")


def department_headcount(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount, active headcount and mean active salary per department, including empty departments."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    dept_stats = employees.groupBy("dept_id").agg(
        F.count("*").alias("everyone"),
        F.count_if(is_active()).alias("active"),
        round_to_cents(mean_amount(F.when(is_active(), F.col("salary")))).alias(
            "avg_active_salary"
        ),
    )
    return departments.join(dept_stats, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        coalesce_zero("everyone").alias("headcount"),
        coalesce_zero("active").alias("active_headcount"),
        "avg_active_salary",
    )


def high_paying_departments(
    spark: SparkSession, input_dir: str, *, above: int = 70_000
) -> DataFrame:
    """Return department ids whose mean active salary exceeds ``above``, including null and unmatched ids."""
    return (
        read_table(spark, input_dir, "employees")
        .filter(is_active())
        .groupBy("dept_id")
        .agg(F.count("*").alias("headcount"), mean_amount("salary").alias("mean"))
        .filter(F.col("mean") > above)
        .select(
            "dept_id", "headcount", F.col("mean").cast("double").alias("avg_salary")
        )
    )


def top_earner_per_department(
    spark: SparkSession, input_dir: str, *, earners: int = 1, keep_empty: bool = True
) -> DataFrame:
    """Return the top ``earners`` active employees by salary in each department.

    Departments with no active employees are labelled 'No employees', or dropped if ``keep_empty`` is false.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    top_earners = top_per_group(
        employees.filter(is_active()), ["dept_id"], salary_desc_order(), earners
    )
    name = F.when(F.col("emp_id").isNull(), "No employees").otherwise(
        F.col("first_name")
    )
    return departments.join(
        top_earners, "dept_id", "left" if keep_empty else "inner"
    ).select("dept_id", "dept_name", "emp_id", name.alias("top_earner"), "salary")
