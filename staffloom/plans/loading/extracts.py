"""Jobs that load the HR database extracts and clean up orphan rows left by unvalidated loads."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import union_all
from staffloom.operators.rules import Rule, Unique, exclude_rules
from staffloom.operators.validation import require_valid, with_broken_rules
from staffloom.plans.feed.summary import rebuild_summary
from staffloom.plans.staff_rules import FK_EMP, FK_PROJECT, RULES
from staffloom.session import run_concurrently
from staffloom.sources.extracts import read_verified_extract
from staffloom.sources.literals import literal_rows
from staffloom.sources.schemas import KEYS
from staffloom.sources.warehouse import Release, Warehouse

# Each table is loaded in the earliest stage after all of its parent tables.
LOAD_STAGES = (
    ("departments",),
    ("employees", "projects"),
    ("employee_details", "emp_projects"),
)

# On a uniqueness violation, keep the first employee and the latest address.
_DEDUP_KEEP_POLICY = {"uq_email": "lowest", "uq_emp": "highest"}

# Rejecting a manager must not cascade to their subtree, and a duplicate name does not justify rejecting a row.
UNCHECKED_RULES = {
    "departments": ["uq_dept_name"],
    "employees": ["fk_manager"],
    "projects": ["uq_project_name"],
}


def hr_database_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five HR extracts into typed tables in dependency order, rejecting rows that fail validation.

    Rejections cascade from parent rows to child rows. Publishes each table under its name, its rejected rows
    with their ``broken_rules`` as ``<table>_rejected``, and the skipped rules as ``unchecked_rules``.
    Earlier versions are overwritten, and ``dept_summary`` is rebuilt if it exists.
    Returns ``load_report``, the number of rows read, loaded and rejected per table.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    load = partial(_load_tables, input_dir=input_dir)
    return warehouse.publish_once("hr_database_load", load, list(RULES)).read(
        "load_report"
    )


def _load_rules(table: str) -> Sequence[Rule]:
    rules = exclude_rules(RULES[table], UNCHECKED_RULES.get(table, []))
    return [
        (
            replace(rule, spare=_DEDUP_KEEP_POLICY[rule.name])
            if isinstance(rule, Unique)
            else rule
        )
        for rule in rules
    ]


def _load_tables(release: Release, input_dir: str) -> None:
    spark = release.spark
    tables = [table for stage in LOAD_STAGES for table in stage]
    verified = run_concurrently(
        spark,
        *(partial(read_verified_extract, spark, input_dir, table) for table in tables),
    )
    extracts = dict(zip(tables, verified, strict=True))

    def load_table(table: str) -> None:
        release.take_newer_extract(table)
        checked = with_broken_rules(
            extracts[table], _load_rules(table), KEYS[table], release.read
        )
        release.route(checked, "broken_rules", table, f"{table}_rejected")

    for stage in LOAD_STAGES:
        run_concurrently(spark, *(partial(load_table, table) for table in stage))
    if release.has("dept_summary"):
        rebuild_summary(release)

    def count_rows(table: str) -> DataFrame:
        dfs = {
            "read": extracts[table],
            "loaded": release.read(table),
            "rejected": release.read(f"{table}_rejected"),
        }
        tagged = union_all(
            df.select(F.lit(label).alias("part")) for label, df in dfs.items()
        )
        counts = (
            F.count_if(F.col("part") == label).alias(f"rows_{label}") for label in dfs
        )
        return tagged.agg(F.lit(table).alias("table_name"), *counts)

    unchecked = [
        (table, name) for table, names in UNCHECKED_RULES.items() for name in names
    ]
    release.write(
        {
            "load_report": union_all(map(count_rows, tables)),
            "unchecked_rules": literal_rows(
                spark, unchecked, "table_name string, rule_name string"
            ),
        }
    )


def orphan_assignment_cleanup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the project assignments whose employee or project does not exist.

    Publishes ``emp_projects`` after validating both foreign keys, and the removed rows as
    ``emp_projects_orphaned``. Returns the removed rows with a ``missing`` column: 'employee', 'project' or 'both'.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "orphan_assignment_cleanup", _remove_orphans, ["emp_projects"]
    )
    broken = F.col("broken_rules")
    missing = (
        F.when(broken == FK_EMP.name, "employee")
        .when(broken == FK_PROJECT.name, "project")
        .otherwise("both")
    )
    return (
        snapshot.read("emp_projects_orphaned")
        .withColumn("missing", missing)
        .drop("broken_rules")
    )


def _remove_orphans(release: Release) -> None:
    foreign_keys = (FK_EMP, FK_PROJECT)
    primary_key = KEYS["emp_projects"]
    checked = with_broken_rules(
        release.read("emp_projects"), foreign_keys, primary_key, release.read
    )
    release.route(checked, "broken_rules", "emp_projects", "emp_projects_orphaned")
    require_valid(release.read("emp_projects"), foreign_keys, primary_key, release.read)
