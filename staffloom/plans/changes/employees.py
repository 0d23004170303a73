"""Employee offboarding, phone number backfill, and write-through from the employee view."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.text import text_in
from staffloom.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    apply_change_log,
    get_latest_changes,
    resolve_view_writes,
    update_from,
    upsert,
)
from staffloom.operators.hierarchy import with_ancestors
from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import top_per_group
from staffloom.operators.referential import delete_with_actions
from staffloom.operators.rules import Check
from staffloom.operators.validation import with_broken_rules
from staffloom.plans.bookkeeping import (
    MERGED_VERSIONS,
    VIEW_VERSIONS,
    reconcile_summary,
    employee_feed_log,
    union_published_tables,
    with_change_metadata,
    start_summary,
    write_with_audit,
)
from staffloom.plans.staff_rules import RULES
from staffloom.plans.terms import parse_phone_entries
from staffloom.session import run_concurrently
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse

VIEW_WRITABLE_COLUMNS = ("first_name", "last_name", "salary", "status")
VIEW_WRITE_RULES = (
    Check(
        "not_null",
        f"op = '{DELETE}' OR (new.first_name IS NOT NULL AND new.last_name IS NOT NULL)",
    ),
    Check("chk_salary", f"op = '{DELETE}' OR new.salary > 0"),
)


def employee_offboarding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    changed_at: date | None = None,
    changed_by: str | None = None,
) -> DataFrame:
    """Delete inactive employees and their addresses and assignments, unless a retained employee reports to them.

    Blocked employees are retained too, so blocking propagates up the management chain. Publishes the three tables,
    writes this run's deleted child rows to ``<table>_offboarded``, and appends the deleted employees to
    ``employees_archive`` and ``employee_audit``. Returns ``offboarding_outcomes``: each inactive employee marked
    'deleted' or 'blocked', with counts of cascaded deletes.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    offboard = partial(_offboard, changed_at=changed_at, changed_by=changed_by)
    return warehouse.publish_once("employee_offboarding", offboard, ["employees"]).read(
        "offboarding_outcomes"
    )


def _offboard(
    release: Release, changed_at: date | None, changed_by: str | None
) -> None:
    employees = release.read("employees")
    is_candidate = text_in("status", "inactive").eqNullSafe(True)
    candidates = employees.filter(is_candidate)
    referenced_managers = employees.filter(~is_candidate).select(
        F.col("manager_id").alias("emp_id")
    )
    blocked = with_ancestors(referenced_managers, candidates, "emp_id", "manager_id")
    keys_to_delete = candidates.join(blocked, "emp_id", "left_anti").select("emp_id")
    changes = delete_with_actions(release.read, RULES, "employees", keys_to_delete)

    emp_change = changes.pop("employees")
    tables = {"employees": emp_change.after}
    log = with_change_metadata(emp_change.log, changed_at, changed_by)

    def write_child_tables() -> None:
        tasks = (
            partial(
                release.route, changes[name].marked, "op", name, f"{name}_offboarded"
            )
            for name in changes
        )
        run_concurrently(release.spark, *tasks)
        release.write(
            {
                "offboarding_outcomes": _offboarding_outcomes(
                    release, candidates, blocked
                )
            }
        )

    run_concurrently(
        release.spark,
        write_child_tables,
        lambda: write_with_audit(
            release, log, tables, append={"employees_archive": emp_change.deleted}
        ),
    )


def _offboarding_outcomes(
    release: Release, candidates: DataFrame, blocked: DataFrame
) -> DataFrame:
    def count_deleted_rows(table: str, count_col: str) -> DataFrame:
        return (
            release.read(f"{table}_offboarded")
            .groupBy("emp_id")
            .agg(F.count("*").alias(count_col))
        )

    return (
        candidates.select("emp_id", "first_name")
        .join(blocked.withColumn("outcome", F.lit("blocked")), "emp_id", "left")
        .join(
            count_deleted_rows("employee_details", "details_deleted"), "emp_id", "left"
        )
        .join(
            count_deleted_rows("emp_projects", "assignments_deleted"), "emp_id", "left"
        )
        .fillna({"outcome": "deleted", "details_deleted": 0, "assignments_deleted": 0})
    )


def phone_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill null phone numbers from each employee's latest address row with a valid number.

    Phone types are prioritized as work, mobile, then home. Publishes ``employees`` and returns
    ``phones_backfilled``: the backfilled numbers and the IDs of their source rows.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "phone_backfill", _backfill_phones, ["employees", "employee_details"]
    )
    return snapshot.read("phones_backfilled")


def _backfill_phones(release: Release) -> None:
    employees = release.read("employees")
    valid_phones = parse_phone_entries(release.read("employee_details")).filter(
        F.col("problem").isNull()
    )
    type_priority = F.array_position(
        F.lit(["work", "mobile", "home"]), F.col("phone_type")
    )
    preferred_phones = top_per_group(
        valid_phones, ["emp_id"], [F.desc("detail_id"), type_priority, "phone_no"]
    )
    updates = preferred_phones.join(
        employees.filter(F.col("phone").isNull()), "emp_id", "left_semi"
    )
    release.write(
        {
            "phones_backfilled": updates.select(
                "emp_id", F.col("phone_no").alias("phone"), "detail_id"
            )
        }
    )
    release.write(
        {
            "employees": update_from(
                employees, release.read("phones_backfilled"), "emp_id", ["phone"]
            ).after
        }
    )


def view_write_through(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply writes on the employee-department view to the underlying employees table.

    Each employee's latest change in the feed is one write, unless it has already been applied. Updates set only the
    names, salary and status. Writes with a null name or a non-positive salary are rejected.
    Publishes ``employees``, their audit records, ``dept_summary``, and the writes as ``view_writes_applied`` and
    ``view_writes_refused``. Returns the updated view, with this run's ``effect`` on each employee.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "view_write_through", _apply_view_writes, ["employee_changes"]
    )
    op = F.col("op")
    effect = (
        F.when(op == INSERT, "inserted").when(op == UPDATE, "updated").otherwise("none")
    )
    return (
        lookup_join(snapshot.read("employees"), snapshot.read("departments"), "dept_id")
        .join(
            snapshot.read("view_writes_applied").select("emp_id", "op"),
            "emp_id",
            "left",
        )
        .select("emp_id", *VIEW_WRITABLE_COLUMNS, "dept_name", effect.alias("effect"))
    )


def _apply_view_writes(release: Release) -> None:
    employees = release.read("employees")
    feed = employee_feed_log(release.delivered("employee_changes")).drop("old")
    applied_versions = union_published_tables(
        release, (MERGED_VERSIONS, VIEW_VERSIONS), "emp_id", "change_id"
    )
    writes = stored(get_latest_changes(feed, "emp_id", "change_id", applied_versions))
    resolved_writes = resolve_view_writes(
        employees, writes, "emp_id", VIEW_WRITABLE_COLUMNS
    )
    validated_writes = with_broken_rules(
        resolved_writes, VIEW_WRITE_RULES, ["emp_id"], release.read
    )
    log, _ = run_concurrently(
        release.spark,
        lambda: release.route(
            validated_writes,
            "broken_rules",
            "view_writes_applied",
            "view_writes_refused",
        ),
        lambda: start_summary(release),
    )
    versions = writes.select("emp_id", "change_id")
    reconcile_summary(release, versions)
    if release.has(VIEW_VERSIONS):
        versions = upsert(release.read(VIEW_VERSIONS), versions, "emp_id")
    write_with_audit(
        release,
        log,
        {
            "employees": apply_change_log(employees, log, "emp_id").after,
            VIEW_VERSIONS: versions,
        },
    )
