"""Uniqueness checks, key discovery and relationship cardinality."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import union_all
from staffloom.operators.key_discovery import find_minimal_keys
from staffloom.operators.profile import cardinality, check_candidate_key
from staffloom.operators.validation import (
    find_primary_key_violations,
    find_duplicate_values,
)
from staffloom.session import run_concurrently
from staffloom.sources.schemas import KEYS
from staffloom.sources.warehouse import Snapshot, read_table

KEY_CANDIDATES = {
    "employees": [
        ["emp_id"],
        ["email"],
        ["phone"],
        ["first_name", "last_name", "hire_date"],
    ],
    "emp_projects": [["emp_id"], ["emp_id", "project_id"]],
    "order_items": [["order_id", "product_id"], ["order_id", "version", "product_id"]],
}

KEY_DISCOVERY_TABLES = ("departments", "projects", "emp_projects", "order_items")

# Relationship name -> (table, left column, right column).
RELATIONSHIPS = {
    "employee_detail": ("employee_details", "emp_id", "detail_id"),
    "employee_department": ("employees", "emp_id", "dept_id"),
    "manager_employee": ("employees", "manager_id", "emp_id"),
    "employee_project": ("emp_projects", "emp_id", "project_id"),
    "customer_order": ("customer_orders", "customer_id", "order_id"),
}


def duplicate_emails(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate employee email addresses, ignoring case and trailing spaces."""
    duplicates = find_duplicate_values(
        read_table(spark, input_dir, "employees"), ["email"], "emp_id"
    )
    return duplicates.toDF("email", "occurrences", "first_emp_id")


def phone_unique_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate phone numbers under two rules: ``unique`` allows one null, ``unique_not_null`` ignores nulls."""
    duplicates = find_duplicate_values(
        read_table(spark, input_dir, "employees"), ["phone"], "emp_id"
    )
    violated_rules = F.when(F.col("phone").isNull(), F.lit(["unique"])).otherwise(
        F.lit(["unique", "unique_not_null"])
    )
    return duplicates.select(
        F.explode(violated_rules).alias("rule_name"),
        "phone",
        "row_count",
        F.col("first_key").alias("first_emp_id"),
    )


def order_item_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find composite keys (order, version, product) in ``order_items`` that are duplicated or contain nulls."""
    return find_primary_key_violations(
        read_table(spark, input_dir, "order_items"),
        ["order_id", "version", "product_id"],
    )


def candidate_key_check(
    spark: SparkSession,
    input_dir: str,
    *,
    candidates: Mapping[str, Sequence[Sequence[str]]] = KEY_CANDIDATES
) -> DataFrame:
    """Check whether each column set in ``candidates``, keyed by table name, is a valid primary key."""
    snapshot = Snapshot.of(spark, input_dir)
    return union_all(
        check_candidate_key(snapshot.read(table), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, table_candidates in candidates.items()
        for columns in table_candidates
    )


def minimal_key_discovery(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = KEY_DISCOVERY_TABLES
) -> DataFrame:
    """Find all minimal column sets that uniquely identify each table's rows, ignoring exact duplicate rows.

    A set flagged ``has_null`` can be declared unique, but cannot be the primary key.
    """
    snapshot = Snapshot.of(spark, input_dir)

    def discover_keys(table: str) -> DataFrame:
        return find_minimal_keys(snapshot.read(table)).select(
            F.lit(table).alias("table_name"),
            F.concat_ws(",", "key_columns").alias("key_columns"),
            F.size("key_columns").alias("column_count"),
            "has_null",
            "distinct_rows",
        )

    return union_all(
        run_concurrently(spark, *(partial(discover_keys, table) for table in tables))
    )


def relationship_cardinality(
    spark: SparkSession,
    input_dir: str,
    *,
    relationships: Mapping[str, Sequence[str]] = RELATIONSHIPS
) -> DataFrame:
    """Classify each relationship's observed cardinality as one-to-one, one-to-many or many-to-many."""
    snapshot = Snapshot.of(spark, input_dir)
    return union_all(
        cardinality(snapshot.read(table), left, right, KEYS.get(table, ())).select(
            F.lit(name).alias("relationship"), "*"
        )
        for name, (table, left, right) in relationships.items()
    )
