"""Bookkeeping published with each employee change: audit records, the summary, key counters and ledgers.

There are two audit trails. ``employee_audit`` records the changes that jobs actually applied to the table, and
``employee_feed_audit`` records the source changes reported by the feed.

The stored ``dept_summary`` always reflects ``employees`` plus the pending changes in ``dept_summary_ahead``: feed
changes that a refresh has counted but that have not been applied to the table yet. Once applied, they are retracted
and the actual table change is counted instead. Each change is therefore counted exactly once, regardless of job order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.functions.dates import timestamp_ntz_literal
from staffloom.operators.audit import build_audit_records
from staffloom.operators.changes import feed_to_change_log, exclude_seen_ids, undone
from staffloom.operators.joins import lookup_join, union_all
from staffloom.operators.keys import KeyAllocation, KeyCounter
from staffloom.operators.summaries import Summary
from staffloom.plans.terms import IS_ACTIVE
from staffloom.session import run_concurrently
from staffloom.sources.schemas import COLUMNS
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Snapshot

AUDITED_COLUMNS = ("salary", "status")
STAMP_COLUMNS = ("change_id", "changed_at", "changed_by")
LEDGER_COLUMNS = ("request_id", "digest")
AUDIT_COLUMNS = (
    "audit_id",
    "change_id",
    "action",
    "emp_id",
    "old_salary",
    "new_salary",
    "old_status",
    "new_status",
    "changed_at",
    "changed_by",
)

TABLE_AUDIT = "employee_audit"
FEED_AUDIT = "employee_feed_audit"
SUMMARY_AHEAD = "dept_summary_ahead"

# The latest change applied to each employee, either as a full-row merge or as a write through the view.
MERGED_VERSIONS = "employee_versions"
VIEW_VERSIONS = "view_write_versions"

DEPT_SUMMARY = Summary(
    keys=["dept_id"],
    row_count="headcount",
    sums={"total_salary": "salary"},
    counts={"active_count": IS_ACTIVE},
)


def read_key_counter(snapshot: Snapshot, sequence: str) -> KeyCounter:
    """Return the stored counter for a key sequence, or a new counter starting at 1."""
    record = snapshot.records.get(f"keys/{sequence}")
    return KeyCounter(**record["counter"]) if record else KeyCounter()


def union_published_tables(
    snapshot: Snapshot, tables: Sequence[str], *columns: str
) -> DataFrame | None:
    """Union ``columns`` from whichever ``tables`` have been published, or return None if none have."""
    dfs = [
        snapshot.read(table).select(*columns) for table in filter(snapshot.has, tables)
    ]
    return union_all(dfs) if dfs else None


def used_employee_keys(snapshot: Snapshot) -> DataFrame:
    """Return every current or previously issued ``emp_id``, including deleted ones. May contain duplicates."""
    current_df = snapshot.read("employees").select("emp_id")
    historical_df = union_published_tables(
        snapshot, (TABLE_AUDIT, FEED_AUDIT, MERGED_VERSIONS, "issued_keys"), "emp_id"
    )
    return current_df if historical_df is None else current_df.union(historical_df)


def increment_counter(release: Release, name: str) -> int:
    """Increment the counter ``name`` and return its new value, starting at 1."""
    release.record(name, release.records.get(name, 0) + 1)
    return release.records[name]


def resolve_delivery_number(
    release: Release, feed: str, turn: int, new_records_df: DataFrame
) -> int | None:
    """Return the delivery number for a period of ``feed``, or None if the period does not count as a delivery.

    ``turn`` is the zero-based index of the period within the run. On the first run every period is a delivery, even
    an empty one. On later runs a period counts only if ``new_records_df`` is not empty.
    """
    counter_name = f"deliveries/{feed}"
    return (
        None
        if release.records.get(counter_name, 0) > turn and new_records_df.isEmpty()
        else increment_counter(release, counter_name)
    )


def with_digest(requests_df: DataFrame) -> DataFrame:
    """Add ``digest``, a hash of each request's content. Ledgers identify a request by its id and digest."""
    return requests_df.withColumn(
        "digest", F.xxhash64(F.to_json(F.struct(*requests_df.columns)))
    )


def register_new_requests(
    release: Release, ledger: str, requests_df: DataFrame, *other_ledgers: str
) -> DataFrame:
    """Return the requests not yet in ``ledger`` or ``other_ledgers``, and append them to ``ledger``."""
    hashed_df = with_digest(requests_df)
    if (
        seen_df := union_published_tables(
            release, (ledger, *other_ledgers), *LEDGER_COLUMNS
        )
    ) is not None:
        hashed_df = stored(exclude_seen_ids(hashed_df, "request_id", seen_df, "digest"))
    release.write(append={ledger: hashed_df.select(*LEDGER_COLUMNS)})
    return hashed_df.drop("digest")


def record_key_allocation(
    release: Release, sequence: str, allocation: KeyAllocation
) -> DataFrame:
    """Record an allocation's counter and its first and last keys under ``keys/<sequence>``, and return its rows."""
    record = {
        "counter": asdict(allocation.counter),
        "first_key": allocation.first_key,
        "last_key": allocation.last_key,
    }
    release.record(f"keys/{sequence}", record)
    return allocation.rows


def employee_feed_log(
    feed_df: DataFrame, columns: Sequence[str] = tuple(COLUMNS["employees"])
) -> DataFrame:
    """Convert the employee change feed to a change log with change metadata and ``columns`` in its row images."""
    return feed_to_change_log(feed_df, "emp_id", columns, *STAMP_COLUMNS)


def with_change_metadata(
    change_log: DataFrame,
    changed_at: Column | date | None,
    changed_by: Column | str | None,
) -> DataFrame:
    """Add change metadata to the log of a job-initiated change. Defaults to the current time and session user."""
    return change_log.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": (
                F.localtimestamp()
                if changed_at is None
                else timestamp_ntz_literal(changed_at)
            ),
            "changed_by": F.current_user() if changed_by is None else F.lit(changed_by),
        }
    )


def employee_audit_records(
    change_log: DataFrame, null_changes: bool = True
) -> DataFrame:
    """Build audit records, without audit ids, from an employee change log that includes change metadata."""
    return build_audit_records(
        change_log, "emp_id", AUDITED_COLUMNS, *STAMP_COLUMNS, null_changes=null_changes
    )


def append_audit(
    release: Release,
    audit_table: str,
    audit_df: DataFrame,
    keyed_by: KeyAllocation | None = None,
) -> None:
    """Append ``audit_df`` to ``audit_table``, continuing its ``audit_id`` sequence.

    If the records cover exactly the employees in the ``keyed_by`` allocation, ids are derived from its keys without a sort.
    """
    counter = read_key_counter(release, audit_table)
    if keyed_by:
        allocation = counter.draw_alongside(audit_df, keyed_by, "emp_id", "audit_id")
    else:
        allocation = counter.draw(audit_df, ["change_id", "emp_id"], "audit_id")
    release.write(
        append={
            audit_table: record_key_allocation(release, audit_table, allocation).select(
                *AUDIT_COLUMNS
            )
        }
    )


def build_updated_summary(
    release: Release, change_log: DataFrame
) -> dict[str, DataFrame]:
    """Return the department summary to publish with an employee change, or an empty dict if none is maintained."""
    if not release.has("dept_summary"):
        return {}
    return {
        "dept_summary": DEPT_SUMMARY.refresh(release.read("dept_summary"), change_log)
    }


def read_applied_summary(snapshot: Snapshot) -> DataFrame:
    """Return the stored summary, excluding pending changes not yet applied to ``employees``."""
    summary_df = snapshot.read("dept_summary")
    pending_df = snapshot.published(SUMMARY_AHEAD)
    return DEPT_SUMMARY.report(
        summary_df
        if pending_df is None
        else DEPT_SUMMARY.refresh(summary_df, undone(pending_df))
    )


def start_summary(release: Release) -> None:
    """Initialize the department summary from the current employees if it does not exist yet."""
    if not release.has("dept_summary"):
        release.write({"dept_summary": DEPT_SUMMARY.build(release.read("employees"))})


def write_with_audit(
    release: Release,
    change_log: DataFrame,
    replace: Mapping[str, DataFrame],
    append: Mapping[str, DataFrame] | None = None,
    keyed_by: KeyAllocation | None = None,
) -> None:
    """Write a job's tables, audit records and summary. The employee ``change_log`` must include change metadata."""
    run_concurrently(
        release.spark,
        lambda: release.write(
            {**replace, **build_updated_summary(release, change_log)}, append
        ),
        lambda: append_audit(
            release, TABLE_AUDIT, employee_audit_records(change_log), keyed_by
        ),
    )


def reconcile_summary(release: Release, applied_df: DataFrame) -> None:
    """Retract pending changes from the summary, up to and including each ``emp_id``'s ``change_id`` in ``applied_df``."""
    if not release.has(SUMMARY_AHEAD):
        return
    pending_df = release.read(SUMMARY_AHEAD)
    joined_df = stored(
        lookup_join(
            pending_df,
            applied_df.select("emp_id", F.col("change_id").alias("taken_in")),
            "emp_id",
        )
    )
    is_applied = (F.col("change_id") <= F.col("taken_in")).eqNullSafe(True)
    still_pending_df = joined_df.filter(~is_applied).select(*pending_df.columns)
    release.write(
        {
            SUMMARY_AHEAD: still_pending_df,
            **build_updated_summary(release, undone(joined_df.filter(is_applied))),
        }
    )
