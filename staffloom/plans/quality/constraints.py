"""Validation of stored and incoming rows against the staff database constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.rules import Rule, primary_key
from staffloom.operators.validation import (
    find_invalid_cells,
    build_scorecard,
    find_violations,
)
from staffloom.plans.staff_rules import (
    EMPLOYEE_TEXT_WIDTHS,
    REQUIRED_EMPLOYEE_COLUMNS,
    RULES,
    STATUS_WIDTH,
)
from staffloom.sources.schemas import KEYS
from staffloom.sources.warehouse import Snapshot, read_table

Rules = Mapping[str, Sequence[Rule]]
Keys = Mapping[str, Sequence[str]]

# The address file (employee_details) is known to be denormalized and is validated when it is loaded or normalized.
CORE_RULES = {
    table: rules for table, rules in RULES.items() if table != "employee_details"
}
ROW_RULES = {
    table: [rule for rule in rules if rule.kind != "unique"]
    for table, rules in CORE_RULES.items()
}
ALL_RULES = {
    table: (*primary_key(f"pk_{table}", *KEYS[table]), *rules)
    for table, rules in RULES.items()
}


def constraint_violations(
    spark: SparkSession, input_dir: str, *, rules: Rules = ROW_RULES, keys: Keys = KEYS
) -> DataFrame:
    """Return stored rows that violate a check or foreign key constraint, once per violated rule.

    Pass ``rules`` and row ``keys`` by table name to validate other rules or tables.
    """
    return find_violations(Snapshot.of(spark, input_dir).read, rules, keys)


def constraint_summary(
    spark: SparkSession, input_dir: str, *, rules: Rules = CORE_RULES, keys: Keys = KEYS
) -> DataFrame:
    """Return the rule count, violating row count and pass/fail status per table and rule kind."""
    return build_scorecard(Snapshot.of(spark, input_dir).read, rules, keys)


def rule_trust_report(
    spark: SparkSession, input_dir: str, *, rules: Rules = ALL_RULES, keys: Keys = KEYS
) -> DataFrame:
    """Return the violating row count and ``trusted`` flag for each rule, including primary keys."""
    report = build_scorecard(Snapshot.of(spark, input_dir).read, rules, keys, by="name")
    return report.select(
        "table_name",
        F.col("name").alias("rule_name"),
        "rows_checked",
        "violating_rows",
        "trusted",
    )


def required_value_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hire request values that are required but missing, or that exceed their column's maximum length."""
    max_lengths = {**EMPLOYEE_TEXT_WIDTHS, "status": STATUS_WIDTH}
    requests = read_table(spark, input_dir, "hire_requests")
    return find_invalid_cells(
        requests, ["request_id"], REQUIRED_EMPLOYEE_COLUMNS, max_lengths
    )
