"""Staff lists, directories and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_text, to_json_object, text_in
from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import assign_row_numbers, get_page
from staffloom.plans.terms import (
    join_active_to_departments,
    salary_desc_order,
    full_name,
    parse_phone_entries,
)
from staffloom.sources.scratch import materialize_unless_small
from staffloom.sources.warehouse import read_table, read_tables


def _read_active_staff(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    active = join_active_to_departments(
        *read_tables(spark, input_dir, "employees", "departments")
    )
    return active.select("emp_id", full_name(), *columns)


def staff_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active employees with row numbers assigned by department name, then salary descending."""
    staff = _read_active_staff(spark, input_dir, "job_title", "dept_name", "salary")
    numbered = assign_row_numbers(
        staff, [normalize_text("dept_name"), *salary_desc_order()], "list_position"
    ).rows
    return numbered.select("list_position", *staff.columns)


def top_paid_employees(
    spark: SparkSession, input_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the ``count`` highest-paid active employees with their departments, breaking ties by lowest id."""
    staff = _read_active_staff(spark, input_dir, "dept_name", "salary")
    return get_page(staff, salary_desc_order(), "list_position", 1, count).select(
        "list_position", *staff.columns
    )


def salary_list_page(
    spark: SparkSession, input_dir: str, *, number: int = 2, size: int = 5
) -> DataFrame:
    """Return one page of active employees ordered by salary descending."""
    staff = _read_active_staff(spark, input_dir, "salary", "dept_name")
    return get_page(staff, salary_desc_order(), "list_position", number, size).select(
        "list_position", *staff.columns
    )


def staff_at_location(
    spark: SparkSession, input_dir: str, *, site: str = "Quorrenholm"
) -> DataFrame:
    """Return employees of any status whose department is located at ``site``."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    site_departments = materialize_unless_small(
        departments.filter(text_in("location", site)).select("dept_id")
    )
    staff = lookup_join(employees, site_departments, "dept_id", "left_semi")
    return staff.select("emp_id", "first_name", "last_name", "dept_id", "salary")


def phone_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's valid phone numbers as a sorted, delimited string, excluding employees with none."""
    employees, details = read_tables(spark, input_dir, "employees", "employee_details")
    phone_numbers = (
        parse_phone_entries(details)
        .filter(F.col("problem").isNull())
        .groupBy("emp_id")
        .agg(
            F.sort_array(
                F.collect_set(F.concat_ws(": ", "phone_type", "phone_no"))
            ).alias("numbers")
        )
    )
    return employees.join(phone_numbers, "emp_id").select(
        "emp_id",
        full_name(),
        F.array_join("numbers", " | ").alias("all_phones"),
        F.size("numbers").cast("bigint").alias("phone_count"),
    )


def staff_without_phone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees of any status whose ``phone`` is null."""
    employees = read_table(spark, input_dir, "employees")
    return employees.filter(F.col("phone").isNull()).select(
        "emp_id", full_name(), "email"
    )


def employee_json_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serialize each employee as a JSON document, including department name and project ids."""
    employees, departments, assignments = read_tables(
        spark, input_dir, "employees", "departments", "emp_projects"
    )
    projects = assignments.groupBy("emp_id").agg(
        F.sort_array(F.collect_list("project_id")).alias("projects")
    )
    document = to_json_object(
        "emp_id",
        full_name().alias("name"),
        "salary",
        "hire_date",
        F.col("dept_name").alias("department"),
        F.coalesce("projects", F.array()).alias("projects"),
    )
    return (
        lookup_join(employees, departments, "dept_id")
        .join(projects, "emp_id", "left")
        .select("emp_id", document.alias("document"))
    )
