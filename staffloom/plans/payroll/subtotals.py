"""Headcount and payroll rollups, grouping sets and pivots."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import exact_mean, coalesce_zero
from staffloom.functions.text import normalize_text, text_in
from staffloom.plans.terms import is_active
from staffloom.sources.warehouse import read_table, read_tables

LARGE_DEPARTMENTS = ("Field Service", "Talent", "Treasury", "Brand Studio", "Logistics")


def pay_rollup(
    employees: DataFrame,
    departments: DataFrame,
    detail: Column,
    detail_name: str,
    subtotal_label: str,
    total_label: str,
) -> DataFrame:
    """Roll up headcount, total and mean salary by department and ``detail``, by department, and overall.

    ``row_kind`` identifies the aggregation level, distinguishing a null detail value from a subtotal.
    ``subtotal_label`` fills the rolled-up detail column, and ``total_label`` the rolled-up department name.
    """
    pre_aggregated = employees.groupBy("dept_id", detail.alias(detail_name)).agg(
        F.count("*").alias("people"),
        F.sum("salary").alias("pay"),
        F.count("salary").alias("salaries"),
    )
    row_kind = (
        F.when(F.grouping("dept_id") == 1, "total")
        .when(F.grouping(detail_name) == 1, "subtotal")
        .otherwise("detail")
    )
    keys = ["dept_id", "dept_name", detail_name]
    rollup = (
        pre_aggregated.join(departments, "dept_id")
        .groupingSets([keys, keys[:2], []], *keys)
        .agg(
            row_kind.alias("row_kind"),
            F.sum("people").alias("headcount"),
            F.sum("pay").cast("decimal(20,2)").alias("total_salary"),
            exact_mean(F.sum("pay"), F.sum("salaries"))
            .cast("double")
            .alias("avg_salary"),
        )
    )
    row_kind = F.col("row_kind")
    return rollup.select(
        "row_kind",
        "dept_id",
        F.when(row_kind == "total", total_label)
        .otherwise(F.col("dept_name"))
        .alias("dept_name"),
        F.when(row_kind != "detail", subtotal_label)
        .otherwise(F.col(detail_name))
        .alias(detail_name),
        "headcount",
        "total_salary",
        "avg_salary",
    )


def payroll_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount and salary by department and status, with department subtotals and a grand total."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    return pay_rollup(
        employees,
        departments,
        normalize_text("status"),
        "status",
        "ALL STATUSES",
        "GRAND TOTAL",
    )


def headcount_grouping_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount by department, by status, by both and overall; ``grouped_by`` identifies the grouping set."""
    headcounts = (
        read_table(spark, input_dir, "employees")
        .groupBy("dept_id", normalize_text("status").alias("status"))
        .count()
    )
    grouped_by = F.get(
        F.lit(["dept_status", "dept", "status", "all"]), F.grouping_id().cast("int")
    )
    return (
        headcounts.groupingSets(
            [["dept_id", "status"], ["dept_id"], ["status"], []], "dept_id", "status"
        )
        .agg(grouped_by.alias("grouped_by"), F.sum("count").alias("headcount"))
        .select("grouped_by", "dept_id", "status", "headcount")
    )


def headcount_pivot(
    spark: SparkSession, input_dir: str, *, names: Sequence[str] = LARGE_DEPARTMENTS
) -> DataFrame:
    """Pivot active headcount into a single row with one column per department in ``names``, defaulting to 0."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    headcounts = employees.filter(is_active()).groupBy("dept_id").count()
    columns = [
        coalesce_zero(F.sum(F.when(text_in("dept_name", name), F.col("count")))).alias(
            _column_name(name)
        )
        for name in names
    ]
    return headcounts.join(
        departments.filter(text_in("dept_name", *names)), "dept_id"
    ).agg(*columns)


def _column_name(department: str) -> str:
    return re.sub(r"\W+", "_", department.strip().lower())
