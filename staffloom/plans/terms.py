"""Business definitions shared across reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.operators.normalize import explode_delimited
from staffloom.operators.ranges import range_join

REPORT_DATE = date(2025, 6, 30)

# Default cutoff dates, each marking the start of a new feed delivery.
DELIVERY_CUTOFFS = (date(2025, 4, 1),)

# The range covers all case and trailing-space variants and, unlike the exact check, is pushed down to Parquet.
IS_ACTIVE = (
    "status >= 'ACTIVE' AND status < 'active!' AND lower(rtrim(status)) = 'active'"
)

# Minimum salary for each pay band above 'Junior'.
MID_FROM, SENIOR_FROM = 70_000, 90_000

# Validation rules for phone list entries.
PHONE_TYPES = ("mobile", "home", "work")
MAX_PHONE_LENGTH = 15


def is_active() -> Column:
    """Return whether ``status`` is 'active', ignoring case and trailing spaces. Null if ``status`` is null."""
    return F.expr(IS_ACTIVE)


def full_name() -> Column:
    """Concatenate first and last name without normalizing them. Null if either is null."""
    return F.expr("concat(first_name, ' ', last_name)").alias("full_name")


def pay_band() -> Column:
    """Classify ``salary`` as 'Senior', 'Mid' or 'Junior'. A null salary maps to 'Junior'."""
    salary = F.col("salary")
    band = (
        F.when(salary >= SENIOR_FROM, "Senior")
        .when(salary >= MID_FROM, "Mid")
        .otherwise("Junior")
    )
    return band.alias("band")


def salary_desc_order() -> list[Column]:
    """Return sort expressions for descending salary, with nulls last and ties broken by ``emp_id``."""
    return [F.desc_nulls_last("salary"), F.col("emp_id")]


def join_active_to_departments(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Inner join active employees to their departments."""
    return lookup_join(employees.filter(is_active()), departments, "dept_id", "inner")


def with_grades(
    df: DataFrame, grades: DataFrame, keep_ungraded: bool = False
) -> DataFrame:
    """Range join ``df`` to ``grades`` on ``salary``, returning each row once per matching grade."""
    return range_join(
        df, "salary", grades, "min_salary", "max_salary", keep_unmatched=keep_ungraded
    )


def parse_phone_entries(details: DataFrame) -> DataFrame:
    """Explode phone lists to one row per ``entry`` with ``phone_type``, ``phone_no`` and any validation ``problem``."""
    entry = F.col("entry")
    colon_pos = F.instr(entry, ":")
    validation_error = (
        F.when(colon_pos == 0, "no_type")
        .when(~F.col("phone_type").isin(*PHONE_TYPES), "unknown_type")
        .when(~F.length("phone_no").between(1, MAX_PHONE_LENGTH), "bad_length")
    )
    return (
        explode_delimited(
            details.select("detail_id", "emp_id", "phones"), "phones", ";", "entry"
        )
        .withColumn("phone_type", F.lower(F.trim(F.substring_index(entry, ":", 1))))
        .withColumn("phone_no", F.trim(F.substr(entry, colon_pos + 1)))
        .withColumn("problem", validation_error)
    )
