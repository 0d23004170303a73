"""Pay reports parameterized by department and job title, used to benchmark offers to new hires."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import mean_amount
from staffloom.functions.text import normalize_text
from staffloom.operators.subqueries import apply_report
from staffloom.plans.terms import salary_desc_order, is_active
from staffloom.sources.warehouse import read_tables

# Maps (employees, department id, job title) to a DataFrame. The last two may be literals or another table's columns.
# A title column must already be normalized with ``normalize_text``.
PayReport = Callable[[DataFrame, Column, Column], DataFrame]


def get_peers(
    employees: DataFrame, dept_id: Column | int, title: Column | str
) -> DataFrame:
    """Return active employees with a non-null salary and the given department and job title. Nulls never match."""
    target_title = normalize_text(F.lit(title)) if isinstance(title, str) else title
    # Projecting the normalized title as a column lets Spark aggregate the peers before joining to the outer query.
    candidates = employees.filter(is_active() & F.col("salary").isNotNull()).withColumn(
        "title", normalize_text("job_title")
    )
    return candidates.filter(
        (F.col("dept_id") == dept_id) & (F.col("title") == target_title)
    )


def peer_pay(
    employees: DataFrame, dept_id: Column | int, title: Column | str
) -> DataFrame:
    """Return one row with the peer count and min, max and mean salary, or no rows if there are no peers."""
    peer_stats = get_peers(employees, dept_id, title).select(
        F.count("*").alias("peer_count"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        mean_amount("salary").cast("double").alias("avg_salary"),
    )
    return peer_stats.filter(F.col("min_salary").isNotNull())


def best_paid_peers(
    employees: DataFrame, dept_id: Column | int, title: Column | str, count: int = 3
) -> DataFrame:
    """Return the id and salary of the ``count`` highest-paid peers."""
    top_peers = (
        get_peers(employees, dept_id, title).orderBy(*salary_desc_order()).limit(count)
    )
    return top_peers.select(
        F.col("emp_id").alias("peer_id"), F.col("salary").alias("peer_salary")
    )


PAY_REPORTS = {"peer_pay": peer_pay, "best_paid_peers": best_paid_peers}


def hire_pay_comparison(
    spark: SparkSession,
    input_dir: str,
    *,
    report: PayReport | str = "peer_pay",
    keep_unmatched: bool = True,
) -> DataFrame:
    """Compare each hire request's offer to the peer salary range, setting ``standing`` to 'below', 'within' or 'above'.

    ``report`` is applied to each request's department and job title. It may also be 'best_paid_peers' (multiple rows
    per request), a SQL table function name, or a callable like ``peer_pay``. ``standing`` is added only if it returns
    ``min_salary`` and ``max_salary``. Requests with no report rows are dropped if ``keep_unmatched`` is false.
    """
    requests, employees = read_tables(spark, input_dir, "hire_requests", "employees")
    rename_map = {
        name: f"offered_{name}" for name in ("salary", "dept_id", "job_title")
    }
    resolved_report = PAY_REPORTS.get(report, report)
    comparison = apply_report(
        requests.select("request_id", *rename_map).withColumnsRenamed(rename_map),
        (
            partial(resolved_report, employees)
            if callable(resolved_report)
            else resolved_report
        ),
        ["offered_dept_id", normalize_text("offered_job_title")],
        keep_unmatched,
    ).drop("offered_dept_id", "offered_job_title")
    if "peer_count" in comparison.columns:
        comparison = comparison.fillna({"peer_count": 0})
    if not {"min_salary", "max_salary"} <= set(comparison.columns):
        return comparison
    offer = F.col("offered_salary")
    peer_min = F.col("min_salary")
    peer_max = F.col("max_salary")
    standing = (
        F.when(offer < peer_min, "below")
        .when(offer > peer_max, "above")
        .when(offer >= peer_min, "within")
    )
    return comparison.withColumn("standing", standing)
