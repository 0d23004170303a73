"""Jobs that close or renumber departments on request, applying referential actions to employees and projects."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero
from staffloom.operators.changes import DELETE, Change, exclude_seen_ids
from staffloom.operators.joins import lookup_join, union_all
from staffloom.operators.ordering import top_per_group
from staffloom.operators.referential import (
    delete_with_actions,
    get_referencing_rows,
    rekey_with_actions,
)
from staffloom.operators.rules import (
    ReferentialAction,
    ForeignKey,
    NotExistsIn,
    RulesBroken,
    required,
)
from staffloom.operators.validation import with_broken_rules
from staffloom.plans.bookkeeping import build_updated_summary, register_new_requests
from staffloom.plans.changes.rekeying import write_and_verify
from staffloom.plans.staff_rules import FK_DEPT, FK_PROJECT, NUMBERED_PROJECT_RULES
from staffloom.session import run_concurrently
from staffloom.sources.schemas import KEYS
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse

_CHILD_TABLES = ("employees", "projects")
_UPSTREAM_FEEDS = ("dept_requests",)
_CLOSURE_LEDGER = "closures_fulfilled"
_RENUMBER_RULES = (
    ForeignKey("unknown_department", "departments", {"dept_id": "dept_id"}),
    required("no_new_key", "to_dept_id"),
    NotExistsIn("key_in_use", "departments", {"to_dept_id": "dept_id"}),
)


def _pending_closures(release: Release) -> DataFrame:
    """Return the departments pending closure. Fulfilled requests are skipped, as their key may have been reused."""
    requests_df = (
        release.delivered("dept_requests")
        .filter(F.col("kind") == "close")
        .select("request_id", "dept_id")
    )
    if release.has(_CLOSURE_LEDGER):
        requests_df = exclude_seen_ids(
            requests_df, "request_id", release.read(_CLOSURE_LEDGER), "dept_id"
        )
    return requests_df.select("dept_id").distinct()


def _closure_ledger_entries(
    release: Release, closed_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the requests fulfilled by the closures in ``closed_df``, as rows to append to the closure ledger."""
    requests_df = (
        release.delivered("dept_requests")
        .filter(F.col("kind") == "close")
        .select("dept_id", "request_id")
    )
    return {
        _CLOSURE_LEDGER: lookup_join(
            requests_df, closed_df.select("dept_id"), "dept_id", "left_semi"
        )
    }


def _build_updated_tables(
    release: Release, changes: Mapping[str, Change]
) -> dict[str, DataFrame]:
    tables = {table: change.after for table, change in changes.items()}
    return tables | build_updated_summary(release, changes["employees"].log)


def _rows_with_department(release: Release, tables: Sequence[str]) -> DataFrame:
    return union_all(
        release.read(table)
        .select(F.lit(table), *KEYS[table], "dept_id")
        .toDF("table_name", "row_id", "dept_id")
        for table in tables
    )


def department_close(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the departments pending closure, and set ``dept_id`` to null on their employees and projects.

    Publishes the three tables together. Returns ``department_close_effects``: every row of those tables with its
    resulting department and an effect of 'deleted', 'set_null' or 'kept'.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.publish_once(
        "department_close", _close_and_set_null, _UPSTREAM_FEEDS
    ).read("department_close_effects")


def _close_and_set_null(release: Release) -> None:
    foreign_keys = dict.fromkeys(_CHILD_TABLES, [FK_DEPT])
    changes = delete_with_actions(
        release.read, foreign_keys, "departments", _pending_closures(release)
    )
    closed_df = changes["departments"].deleted.select(
        "dept_id", F.lit(True).alias("closed")
    )
    is_unaffected = F.col("closed").isNull()
    effect = (
        F.when(is_unaffected, "kept")
        .when(F.col("table_name") == "departments", "deleted")
        .otherwise("set_null")
    )
    effects_df = lookup_join(
        _rows_with_department(release, ["departments", *_CHILD_TABLES]),
        closed_df,
        "dept_id",
    ).select(
        "table_name",
        "row_id",
        F.when(is_unaffected, F.col("dept_id")).alias("dept_id"),
        effect.alias("effect"),
    )
    release.write(
        {
            **_build_updated_tables(release, changes),
            "department_close_effects": effects_df,
        },
        _closure_ledger_entries(release, closed_df),
    )


def department_close_to_default(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    move_projects: bool = False,
) -> DataFrame:
    """Delete the departments pending closure, and reassign their employees to the default department.

    If the default department is missing or also pending closure, nothing changes and the reason is recorded under
    ``refused/department_close_to_default``. Otherwise publishes ``departments`` and ``employees``. Projects keep
    the closed department's id unless ``move_projects`` is set; the number of orphaned projects is logged and recorded
    under ``dangling_projects``. Returns ``department_moves``: every employee's old and new department.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    job_name = "department_close_to_default"
    return warehouse.publish_once(
        job_name, _close_and_reassign, _UPSTREAM_FEEDS, move_projects=move_projects
    ).read("department_moves")


def _close_and_reassign(release: Release, move_projects: bool) -> None:
    dept_fk = replace(FK_DEPT, on_delete=ReferentialAction.SET_DEFAULT)
    foreign_keys = dict.fromkeys(
        _CHILD_TABLES if move_projects else ["employees"], [dept_fk]
    )
    try:
        changes = delete_with_actions(
            release.read, foreign_keys, "departments", _pending_closures(release)
        )
        tables, closed_df = (
            _build_updated_tables(release, changes),
            changes["departments"].deleted,
        )
    except RulesBroken as error:
        release.record("refused/department_close_to_default", str(error))
        tables, closed_df = {}, release.read("departments").limit(0)
    is_moved = F.col("closed").isNotNull()
    flagged_df = lookup_join(
        release.read("employees"),
        closed_df.select("dept_id", F.lit(True).alias("closed")),
        "dept_id",
    )
    moves_df = flagged_df.select(
        "emp_id",
        F.col("dept_id").alias("old_dept_id"),
        F.when(is_moved, dept_fk.default)
        .otherwise(F.col("dept_id"))
        .alias("new_dept_id"),
        is_moved.alias("moved"),
    )
    release.write(
        {**tables, "department_moves": moves_df},
        _closure_ledger_entries(release, closed_df),
    )
    orphan_count = (
        get_referencing_rows(release.read("projects"), dept_fk, closed_df).count()
        if release.paths("projects")
        else 0
    )
    release.record("dangling_projects", orphan_count)
    if orphan_count:
        logging.getLogger(__name__).warning(
            "%d projects still name a closed department; see move_projects",
            orphan_count,
        )


def department_dissolve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the departments pending closure, cascading to their projects and those projects' assignments.

    Their employees are retained with a null ``dept_id``. Publishes the four tables together. Returns
    ``department_dissolve_effects``: one row per affected row, with an effect of 'deleted' or 'set_null'.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "department_dissolve", _close_and_cascade, _UPSTREAM_FEEDS
    )
    return snapshot.read("department_dissolve_effects")


def _close_and_cascade(release: Release) -> None:
    foreign_keys = {
        "employees": [FK_DEPT],
        "projects": [replace(FK_DEPT, on_delete=ReferentialAction.CASCADE)],
        "emp_projects": [FK_PROJECT],
    }
    changes = delete_with_actions(
        release.read, foreign_keys, "departments", _pending_closures(release)
    )
    effects_df = union_all(
        change.log.select(
            F.lit(table).alias("table_name"),
            F.concat_ws(":", *(f"old.{column}" for column in KEYS[table])).alias(
                "row_key"
            ),
            F.when(F.col("op") == DELETE, "deleted")
            .otherwise("set_null")
            .alias("effect"),
        )
        for table, change in changes.items()
    )
    tables = {
        **_build_updated_tables(release, changes),
        "department_dissolve_effects": effects_df,
    }
    release.write(
        tables, _closure_ledger_entries(release, changes["departments"].deleted)
    )


def blocked_department_closures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete only those departments pending closure that are no longer referenced.

    Publishes ``departments``, and the referencing employees and projects as ``closure_blockers``. Returns
    ``closure_outcomes``: each requested department's reference counts and outcome ('deleted', 'blocked' or 'unknown').
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.publish_once(
        "blocked_department_closures", _close_if_unused, _UPSTREAM_FEEDS
    ).read("closure_outcomes")


def _close_if_unused(release: Release) -> None:
    departments_df = release.read("departments")
    existing_df = departments_df.select("dept_id", F.lit(True).alias("known"))
    requested_df = stored(
        _pending_closures(release).join(existing_df, "dept_id", "left")
    )
    children_df = _rows_with_department(release, _CHILD_TABLES)
    employee_refs, project_refs = (coalesce_zero(table) for table in _CHILD_TABLES)
    ref_counts_df = children_df.groupBy("dept_id").agg(
        *(F.count_if(F.col("table_name") == t).alias(t) for t in _CHILD_TABLES)
    )
    outcome = (
        F.when(F.col("known").isNull(), "unknown")
        .when(employee_refs + project_refs > 0, "blocked")
        .otherwise("deleted")
    )
    outcomes_df = requested_df.join(ref_counts_df, "dept_id", "left").select(
        "dept_id",
        employee_refs.alias("employee_refs"),
        project_refs.alias("project_refs"),
        outcome.alias("outcome"),
    )
    blockers_df = get_referencing_rows(
        children_df, FK_DEPT, requested_df.filter("known")
    )
    release.write({"closure_outcomes": outcomes_df, "closure_blockers": blockers_df})
    unreferenced_df = release.read("closure_outcomes").filter(
        F.col("outcome") == "deleted"
    )
    release.write(
        {"departments": departments_df.join(unreferenced_df, "dept_id", "left_anti")},
        _closure_ledger_entries(release, unreferenced_df),
    )


def department_renumber(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    on_update: str = ReferentialAction.CASCADE,
) -> DataFrame:
    """Apply the requested department key changes, and cascade them to employees and projects.

    ``on_update`` may instead be 'set_null' or 'set_default' for the referencing rows, or 'no_action' to reject the
    whole change if any exist. Publishes the three tables together, and the rejected requests as
    ``renumbers_refused``. Returns ``department_renumber_effects``: each row's old and new department.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "department_renumber",
        _renumber,
        _UPSTREAM_FEEDS,
        on_update=ReferentialAction(on_update),
    )
    return snapshot.read("department_renumber_effects")


def _renumber(release: Release, on_update: ReferentialAction) -> None:
    accepted_df, rejected_df = _validate_renumber_requests(release)
    key_mapping_df = accepted_df.select("dept_id", F.col("to_dept_id").alias("new_key"))
    dept_fk = replace(FK_DEPT, on_update=on_update)
    foreign_keys = dict.fromkeys(_CHILD_TABLES, [dept_fk]) | (
        NUMBERED_PROJECT_RULES if release.has("numbered_projects") else {}
    )
    changes = rekey_with_actions(
        release.read, foreign_keys, "departments", "dept_id", key_mapping_df
    )

    new_key = F.col("new_key")
    uses_new_key = (F.col("table_name") == "departments") | F.lit(
        on_update == ReferentialAction.CASCADE
    )
    fallback_dept_id = (
        dept_fk.default if on_update == ReferentialAction.SET_DEFAULT else None
    )
    new_dept_id = (
        F.when(new_key.isNull(), F.col("dept_id"))
        .when(uses_new_key, new_key)
        .otherwise(fallback_dept_id)
    )
    effects_df = lookup_join(
        _rows_with_department(release, ["departments", *_CHILD_TABLES]),
        key_mapping_df,
        "dept_id",
    ).select(
        "table_name",
        "row_id",
        F.col("dept_id").alias("old_dept_id"),
        new_dept_id.alias("new_dept_id"),
    )
    release.write(
        {
            **_build_updated_tables(release, changes),
            "department_renumber_effects": effects_df,
            "renumbers_refused": rejected_df,
        }
    )


def renumber_with_project_keys(
    warehouse: Warehouse, projects_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Apply the requested department key changes, cascading to project keys and from there to assignments.

    ``projects_df`` has the composite key (``dept_id``, ``project_no``), which ``assignments_df`` references. After a
    check for new orphans, they are published with ``departments`` as ``numbered_projects`` and ``numbered_assignments``,
    and later runs start from those tables. The warehouse's ``employees`` and ``projects`` are updated too. Returns
    ``key_cascade_effects``: the old and new department of each row of ``departments`` and the two numbered tables.
    """
    initial_tables = dict(
        zip(NUMBERED_PROJECT_RULES, (projects_df, assignments_df), strict=True)
    )
    snapshot = warehouse.publish_once(
        "renumber_with_project_keys",
        partial(_renumber_with_cascade, given=initial_tables),
        _UPSTREAM_FEEDS,
    )
    return snapshot.read("key_cascade_effects")


def _renumber_with_cascade(release: Release, given: Mapping[str, DataFrame]) -> None:
    accepted_df, rejected_df = _validate_renumber_requests(release)
    unpublished_tables = {
        table: df for table, df in given.items() if not release.has(table)
    }
    foreign_keys = NUMBERED_PROJECT_RULES | dict.fromkeys(
        filter(release.paths, _CHILD_TABLES), [FK_DEPT]
    )

    def read_with_old_dept_id(table: str) -> DataFrame:
        df = (
            unpublished_tables[table]
            if table in unpublished_tables
            else release.read(table)
        )
        return df.withColumn("old_dept_id", F.col("dept_id"))

    key_mapping_df = accepted_df.select("dept_id", F.col("to_dept_id").alias("new_key"))
    changes = rekey_with_actions(
        read_with_old_dept_id, foreign_keys, "departments", "dept_id", key_mapping_df
    )

    def build_effects(table: str, display_name: str) -> DataFrame:
        old_key = (
            "old_dept_id" if column == "dept_id" else column
            for column in KEYS[display_name]
        )
        return changes[table].after.select(
            F.lit(display_name).alias("table_name"),
            F.concat_ws(":", *old_key).alias("row_key"),
            (F.col("project_no") if table in given else F.lit(None))
            .cast("bigint")
            .alias("project_no"),
            "old_dept_id",
            F.col("dept_id").alias("new_dept_id"),
        )

    effects_df = union_all(
        map(
            build_effects,
            ("departments", *given),
            ("departments", "projects", "emp_projects"),
        )
    )
    run_concurrently(
        release.spark,
        lambda: write_and_verify(release, foreign_keys, changes, unpublished_tables),
        lambda: release.write(
            {"key_cascade_effects": effects_df, "renumbers_refused": rejected_df}
        ),
    )


def _validate_renumber_requests(release: Release) -> tuple[DataFrame, DataFrame]:
    """Return the accepted renumber requests, and the rejected ones with their ``broken_rules``.

    Valid requests are deduplicated by keeping the earliest per department and then, among those, the earliest
    per new key.
    """
    requests_df = (
        release.delivered("dept_requests")
        .filter(F.col("kind") == "renumber")
        .drop("kind", "amount")
    )
    requests_df = register_new_requests(release, "renumbers_taken", requests_df)
    checked_df = stored(
        with_broken_rules(
            requests_df.distinct(), _RENUMBER_RULES, ["request_id"], release.read
        )
    )
    accepted_df = checked_df.filter(F.col("broken_rules") == "")
    for column in ("dept_id", "to_dept_id"):
        accepted_df = top_per_group(accepted_df, [column], ["request_id"])
    accepted_df = stored(accepted_df)
    return accepted_df, checked_df.join(accepted_df, "request_id", "left_anti").replace(
        "", "earlier_request", "broken_rules"
    )
