"""Table, column and key statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import union_all
from staffloom.operators.keys import key_usage
from staffloom.operators.profile import (
    column_profile,
    estimated_profile,
    histogram_bounds,
)
from staffloom.sources.schemas import KEYS
from staffloom.sources.warehouse import Snapshot, read_table

LARGEST_TABLES = ("emp_projects", "customer_orders", "order_items")
COUNTED_TABLES = ("employees", "projects", "customer_orders")


def employee_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact null count, distinct count, min and max for each column of ``employees``."""
    return column_profile(read_table(spark, input_dir, "employees"))


def table_statistics_approx(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = LARGEST_TABLES
) -> DataFrame:
    """Profile each column of large tables with exact row and null counts and an approximate distinct count."""
    snapshot = Snapshot.of(spark, input_dir)
    return union_all(
        estimated_profile(snapshot.read(table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in tables
    )


def order_amount_histogram(
    spark: SparkSession, input_dir: str, *, steps: int = 100
) -> DataFrame:
    """Return the bucket bounds of an equi-depth histogram of order amounts, within a rank error of 0.05%."""
    return histogram_bounds(
        read_table(spark, input_dir, "customer_orders"),
        "amount",
        steps,
        rank_error=0.0005,
    )


def identity_marks(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = COUNTED_TABLES
) -> DataFrame:
    """Return the first, last and next value of each table's identity key, and the gaps left by deletes."""
    snapshot = Snapshot.of(spark, input_dir)
    return union_all(
        key_usage(snapshot.read(table), *KEYS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in tables
    )
