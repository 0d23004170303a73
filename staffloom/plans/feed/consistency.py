"""Consistency checks between the change feed and the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators import windows
from staffloom.operators.changes import DELETE, INSERT, differing_columns
from staffloom.operators.joins import lookup_join
from staffloom.plans.bookkeeping import employee_feed_log
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import read_tables


def change_feed_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return changes that conflict with the employee's previous change or, for the first change, the stored row.

    Summaries and the audit trail rely on each change's before image, so these changes would make them incorrect.
    The usual cause is a missing earlier change. ``problem`` is 'already_exists', 'does_not_exist' or
    'old_values_differ'; for the last, ``differing_columns`` lists the mismatched columns.
    """
    employees, feed = read_tables(spark, input_dir, "employees", "employee_changes")
    op, before = F.col("op"), F.col("before")
    log = stored(
        employee_feed_log(feed)
        .select("change_id", "emp_id", "op", "old", "new")
        .distinct()
    )
    with_previous = windows.with_windows(
        log,
        ["emp_id"],
        ["change_id"],
        [],
        previous_op=windows.lag("op"),
        previous=windows.lag("new"),
    )
    previous_op = F.col("previous_op")
    expected_before = F.when(previous_op.isNull(), F.col("stored")).when(
        previous_op != DELETE, F.col("previous")
    )
    diff_cols = F.when(
        (op != INSERT) & before.isNotNull(),
        differing_columns(before, F.col("old"), employees.columns),
    )
    conflict_type = (
        F.when((op == INSERT) & before.isNotNull(), "already_exists")
        .when((op != INSERT) & before.isNull(), "does_not_exist")
        .when((op != INSERT) & (before != F.col("old")), "old_values_differ")
    )
    return (
        lookup_join(
            with_previous,
            employees.select("emp_id", F.struct("*").alias("stored")),
            "emp_id",
            origin=log,
        )
        .withColumn("before", expected_before)
        .filter(conflict_type.isNotNull())
        .select(
            "change_id",
            "emp_id",
            "op",
            conflict_type.alias("problem"),
            diff_cols.alias("differing_columns"),
        )
    )
