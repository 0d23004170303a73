"""Table copies optimized for a specific query pattern. Each run fully rebuilds its copy."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.dates import in_year
from staffloom.functions.numbers import exact_mean, coalesce_zero
from staffloom.functions.text import normalize_text
from staffloom.operators.joins import lookup_join
from staffloom.operators.layout import (
    choose_bucket_count,
    cluster_by_range,
    repartition_for_write,
    require_same_rows,
)
from staffloom.operators.skew import split_hot_groups
from staffloom.plans.terms import join_active_to_departments, is_active
from staffloom.sources.scratch import materialize_unless_small
from staffloom.sources.warehouse import WriteSpec, Release, Warehouse, read_table


def region_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return order count, total and mean amount per region from the ``orders_for_analysis`` projection."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    projected_orders = warehouse.read("customer_orders").select(
        "order_date", "amount", "status", "region"
    )
    warehouse.publish_tables(orders_for_analysis=projected_orders)
    return (
        warehouse.read("orders_for_analysis")
        .groupBy(normalize_text("region").alias("region"))
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("total_amount"))
        .withColumn(
            "avg_amount", exact_mean("total_amount", "order_count").cast("double")
        )
    )


def high_earner_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    above: int = 70_000,
) -> DataFrame:
    """Return active employees earning more than ``above`` from ``employees_by_status_and_salary``.

    The copy contains only the columns the lookup needs and is clustered by its filter columns. It is published
    only after validating that it returns the same result as the source table.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    table = "employees_by_status_and_salary"
    employees = warehouse.read("employees")
    departments = warehouse.read("departments")

    def select_high_earners(staff: DataFrame) -> DataFrame:
        high_earners = join_active_to_departments(
            staff.filter(F.col("salary") > above), departments
        )
        return high_earners.select("emp_id", "first_name", "salary", "dept_name")

    def write_copy(release: Release) -> None:
        sort_keys = ["status", "salary", "emp_id"]
        release.write(
            {
                table: cluster_by_range(
                    employees.select(*sort_keys, "first_name", "dept_id"), sort_keys
                )
            }
        )
        require_same_rows(
            select_high_earners(employees),
            select_high_earners(release.read(table)),
            table,
        )

    warehouse.publish(write_copy)
    return select_high_earners(warehouse.read(table))


def hires_in_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2022,
    order_by: Sequence[str] = ("hire_date",),
) -> DataFrame:
    """Return employees hired in ``year`` from ``employees_in_order``, sorted so that scans can skip other years.

    ``order_by`` lists the copy's sort columns. Prefix a column with '-' for descending order.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    sort_keys = [
        F.desc(column[1:]) if column.startswith("-") else F.asc(column)
        for column in order_by
    ]
    clustered = cluster_by_range(warehouse.read("employees"), [*sort_keys, "emp_id"])
    warehouse.publish_tables(employees_in_order=clustered)
    return warehouse.read("employees_in_order").filter(
        in_year(F.col("hire_date"), year)
    )


def active_staff_copy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``active_staff``, a projection of active employees clustered for ``lookup_active_staff``."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    active = (
        warehouse.read("employees")
        .filter(is_active())
        .select("emp_id", "dept_id", "salary", "first_name")
    )
    clustered = cluster_by_range(active, ["dept_id", "salary", "emp_id"])
    return warehouse.publish_tables(active_staff=clustered).read("active_staff")


def lookup_active_staff(
    spark: SparkSession,
    folder: str,
    dept_id: int | None,
    salary_range: tuple[Decimal, Decimal] | None = None,
) -> DataFrame:
    """Query the ``active_staff`` copy in ``folder`` by department and an optional inclusive ``salary_range``."""
    staff = read_table(spark, folder, "active_staff").filter(
        F.col("dept_id").eqNullSafe(dept_id)
    )
    return (
        staff
        if salary_range is None
        else staff.filter(F.col("salary").between(*salary_range))
    )


def employee_workload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count projects per active employee, using a shuffle-free bucketed join on ``emp_id``.

    Publishes ``employees_bucketed`` and ``emp_projects_bucketed`` with matching buckets. Each bucket is read by one
    task, so assignments with hot keys go to ``emp_projects_overflow`` to avoid skew.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.publish(_write_buckets)

    def count_assignments(suffix: str) -> DataFrame:
        return (
            warehouse.read(f"emp_projects_{suffix}")
            .groupBy("emp_id")
            .agg(F.count("*").alias(suffix))
        )

    active = warehouse.read("employees_bucketed").filter(is_active())
    with_counts = active.join(count_assignments("bucketed"), "emp_id", "left")
    with_counts = with_counts.join(
        materialize_unless_small(count_assignments("overflow")), "emp_id", "left"
    )
    return lookup_join(
        with_counts, warehouse.read("departments"), "dept_id", "inner", origin=active
    ).select(
        "emp_id",
        "first_name",
        "dept_name",
        (coalesce_zero("bucketed") + coalesce_zero("overflow")).alias("project_count"),
    )


def _write_buckets(release: Release) -> None:
    employees = release.read("employees")
    assignments = release.read("emp_projects")
    regular_rows, hot_rows = split_hot_groups(assignments, ["emp_id"])
    num_buckets = choose_bucket_count(employees, assignments)

    def build_bucket_spec(df: DataFrame) -> WriteSpec:
        return WriteSpec(
            repartition_for_write(df, "emp_id", num_buckets),
            buckets=(num_buckets, "emp_id"),
        )

    release.write(
        {
            "employees_bucketed": build_bucket_spec(employees),
            "emp_projects_bucketed": build_bucket_spec(regular_rows),
            "emp_projects_overflow": (
                assignments.limit(0) if hot_rows is None else hot_rows
            ),
        }
    )
