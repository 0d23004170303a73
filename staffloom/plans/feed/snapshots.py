"""Snapshot-based change data capture (CDC) for employee sources without a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.changes import diff_snapshots, after_images, before_images
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse, read_table


def employee_snapshot_diff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    newer_dir: str | None = None
) -> DataFrame:
    """Diff ``employees`` against the snapshot in ``newer_dir`` and return the inserts, deletes and updates.

    See ``compare_employee_snapshots`` for the published tables.
    """
    if newer_dir is None:
        raise ValueError("Name the folder of the later snapshot as newer_dir")
    newer = read_table(spark, newer_dir, "employees")
    return compare_employee_snapshots(Warehouse(spark, input_dir, output_dir), newer)


def compare_employee_snapshots(warehouse: Warehouse, newer: DataFrame) -> DataFrame:
    """Diff the employees in ``warehouse`` against a ``newer`` snapshot, using exact equality on every column.

    Publishes the full before and after images as ``employee_rows_removed`` and ``employee_rows_added``; updated
    employees appear in both. Returns ``employee_differences``: the action, changed columns, and old and new salary
    of each changed employee.
    """
    return warehouse.publish(_write_snapshot_diff, newer=newer).read(
        "employee_differences"
    )


def _write_snapshot_diff(release: Release, newer: DataFrame) -> None:
    log = stored(diff_snapshots(release.read("employees"), newer, "emp_id").log)
    differences = log.select(
        "emp_id",
        F.col("op").alias("action"),
        "changed_columns",
        F.col("old.salary").alias("old_salary"),
        F.col("new.salary").alias("new_salary"),
    )
    release.write(
        {
            "employee_differences": differences,
            "employee_rows_removed": before_images(log),
            "employee_rows_added": after_images(log),
        }
    )
