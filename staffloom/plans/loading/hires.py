"""Hire request ingestion: default values, validation and key assignment."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.dates import (
    Period,
    in_period,
    parse_iso_date,
    split_into_periods,
)
from staffloom.functions.text import normalize_text
from staffloom.operators.changes import insert_rows
from staffloom.operators.claims import find_losing_claimants
from staffloom.operators.joins import lookup_join
from staffloom.operators.keys import assign_missing_keys
from staffloom.operators.reshape import DEFAULT_MARKER, fill_defaults
from staffloom.operators.rules import (
    Check,
    NotExistsIn,
    Rule,
    Unique,
    max_lengths,
    required,
    exclude_rules,
)
from staffloom.operators.skew import HotKeys
from staffloom.operators.validation import build_scorecard, with_broken_rules
from staffloom.plans.bookkeeping import (
    LEDGER_COLUMNS,
    resolve_delivery_number,
    read_key_counter,
    record_key_allocation,
    with_change_metadata,
    start_summary,
    register_new_requests,
    used_employee_keys,
    with_digest,
    write_with_audit,
)
from staffloom.plans.staff_rules import (
    EMPLOYEE_CHECKS,
    EMPLOYEE_TEXT_WIDTHS,
    FK_DEPT,
    FK_MANAGER,
    REQUIRED_EMPLOYEE_COLUMNS,
)
from staffloom.plans.terms import DELIVERY_CUTOFFS
from staffloom.session import run_concurrently
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse, read_table

NOT_NULL = required("not_null", *REQUIRED_EMPLOYEE_COLUMNS)
PARSEABLE_DATE = Check("bad_date", "NOT bad_date")

# Row-level rules that need only the request, with defaults filled, and the existing tables.
SCREENING_RULES = (
    NOT_NULL,
    *EMPLOYEE_CHECKS,
    FK_DEPT,
    FK_MANAGER,
    NotExistsIn("uq_email", "employees", {"email": "email"}),
)
BATCH_RULES = (
    *SCREENING_RULES,
    PARSEABLE_DATE,
    max_lengths("too_long", EMPLOYEE_TEXT_WIDTHS),
    Unique(
        "uq_email", ["batch_id", "email"], where="email IS NOT NULL", spare="lowest"
    ),
)
SALARY_CAP = Check("chk_salary_cap", "salary < 200000")

# Ledger of requests already inserted as employees. Every hiring job appends to it and skips the requests it lists.
HIRED_REQUESTS = "hired_requests"


def with_hire_defaults(
    requests: DataFrame, overrides: Mapping[str, object] | None = None
) -> DataFrame:
    """Fill defaults in hire requests and parse ``hire_date``, flagging unparseable values in ``bad_date``.

    ``status`` defaults to 'active', and ``hire_date`` and ``created_at`` to the submission date and time.
    ``overrides`` sets other defaults, as literals or columns. ``sent`` preserves the raw status and hire date.
    """
    defaults = {
        "status": F.lit("active"),
        "hire_date": F.to_date("submitted_at"),
        "created_at": F.col("submitted_at"),
    }
    raw_date = F.col("hire_date")
    is_unparseable = (raw_date != DEFAULT_MARKER).eqNullSafe(True) & parse_iso_date(
        raw_date
    ).isNull()
    flagged = requests.withColumns(
        {"bad_date": is_unparseable, "sent": F.struct("status", "hire_date")}
    )
    override_exprs = {
        column: F.lit(value) for column, value in (overrides or {}).items()
    }
    return fill_defaults(
        flagged,
        defaults,
        override_exprs,
        parsed={"hire_date": parse_iso_date(raw_date)},
    )


def restore_raw_requests(requests: DataFrame) -> DataFrame:
    """Revert ``with_hire_defaults`` so that quarantined rows match the raw input exactly."""
    restored = requests.withColumns(
        {name: F.col("sent")[name] for name in ("status", "hire_date")}
    )
    return restored.drop("sent", "bad_date", "created_at", "digest")


def hire_defaults_fill(
    spark: SparkSession, input_dir: str, *, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Return each request's status, hire date and creation time with defaults filled. Explicit nulls are preserved."""
    filled = with_hire_defaults(read_table(spark, input_dir, "hire_requests"), defaults)
    return filled.select("request_id", "status", "hire_date", "created_at", "bad_date")


def hire_batch_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each batch of new hires atomically, as if the batches ran sequentially in ``batch_id`` order.

    Accepted requests get consecutive keys, are appended to ``employees`` and are logged in ``employee_audit``
    under their submitter. Rejected batches go unmodified to ``hire_batches_refused``, and the key counter is saved
    as ``keys/employees``. Returns ``hire_verdicts``: each request's broken rules, whether its batch was accepted,
    and its new key. Requests processed by an earlier run or hired by another job are skipped.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.publish_once(
        "hire_batch_load", _load_batches, ["hire_requests"]
    ).read("hire_verdicts")


def _load_batches(release: Release) -> None:
    spark = release.spark
    employees = release.read("employees")
    incoming = register_new_requests(
        release,
        "hire_batches_taken",
        release.delivered("hire_requests"),
        HIRED_REQUESTS,
    )
    requests = with_hire_defaults(with_digest(incoming))
    checked, counter = run_concurrently(
        spark,
        lambda: stored(
            with_broken_rules(requests, BATCH_RULES, ["request_id"], release.read)
        ),
        lambda: read_key_counter(release, "employees").beyond(
            used_employee_keys(release), "emp_id"
        ),
    )
    accepted, rejected = _split_valid_batches(checked)
    allocation, rejected = run_concurrently(
        spark,
        lambda: counter.draw(
            accepted.drop("emp_id"), ["batch_id", "request_id"], "emp_id"
        ),
        lambda: stored(restore_raw_requests(rejected)),
    )
    hires = stored(record_key_allocation(release, "employees", allocation))
    change = insert_rows(employees, hires, "submitted_at", "submitted_by")

    def build_report(df: DataFrame, is_accepted: bool, key: Column) -> DataFrame:
        outcome = F.lit(is_accepted).alias("accepted")
        return df.select(
            "request_id", "batch_id", "broken_rules", outcome, key.alias("new_emp_id")
        )

    report = build_report(hires, True, F.col("emp_id")).union(
        build_report(rejected, False, F.lit(None))
    )
    appends = {"employees": change.inserted, "hire_batches_refused": rejected}
    appends[HIRED_REQUESTS] = hires.select(*LEDGER_COLUMNS)
    write_with_audit(
        release,
        _with_submitter_metadata(change.log),
        {"hire_verdicts": report},
        appends,
        keyed_by=allocation,
    )


def _with_submitter_metadata(change_log: DataFrame) -> DataFrame:
    return with_change_metadata(
        change_log, F.col("submitted_at"), F.col("submitted_by")
    )


def _split_valid_batches(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked requests by whether their batch is accepted or rejected.

    Email uniqueness is the only cross-batch constraint: an otherwise valid batch is rejected if an earlier accepted
    batch contains one of its emails. The conflicting requests get ``uq_email`` added to their ``broken_rules``.
    """
    normalized = checked.withColumn("address", normalize_text("email"))
    is_valid = F.col("broken_rules") == ""
    hot_keys = HotKeys(normalized, ["batch_id"], ["address"])
    invalid_ids = checked.filter(~is_valid).select("batch_id").distinct()
    valid_emails = normalized.filter(is_valid).select("batch_id", "address")
    candidates = stored(
        lookup_join(valid_emails, invalid_ids, "batch_id", "left_anti", origin=hot_keys)
    )
    rejected_ids = invalid_ids.union(
        find_losing_claimants(candidates, "batch_id", "address", hot_keys)
    ).withColumn("lost", F.lit(True))
    resolved = stored(
        lookup_join(normalized, rejected_ids, "batch_id", origin=hot_keys)
    )
    accepted = resolved.filter(F.col("lost").isNull())

    rule_names = F.array_union(
        F.array_remove(F.split("broken_rules", ","), ""), F.lit(["uq_email"])
    )
    with_email_rule = F.when(
        F.col("holder") < F.col("batch_id"), F.array_join(F.sort_array(rule_names), ",")
    )
    accepted_emails = accepted.select("address", F.col("batch_id").alias("holder"))
    rejected = lookup_join(
        resolved.filter("lost"), accepted_emails, "address", origin=hot_keys
    )
    return (
        accepted.select(*checked.columns),
        rejected.withColumn(
            "broken_rules", F.coalesce(with_email_rule, "broken_rules")
        ).select(*checked.columns),
    )


def hire_supplied_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept supplied keys, reject key collisions, and generate missing keys above the highest key in use.

    Publishes and returns ``hire_keys`` for the unprocessed requests in this input directory. The keys are
    appended to ``issued_keys`` so they are never reused, even after the employee is deleted. The key
    counter, with the first and last generated key, is saved as ``keys/employees``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "hire_supplied_keys", _issue_keys, ["hire_requests"], folder=warehouse.input_dir
    )
    return snapshot.read("hire_keys")


def _issue_keys(release: Release, folder: str) -> None:
    requests = release.delivered("hire_requests").select(
        "request_id", "emp_id", F.lit(folder).alias("folder")
    )
    keyed = _with_keys(
        release, register_new_requests(release, "hire_keys_taken", requests)
    )
    release.write(
        {
            "hire_keys": keyed.select(
                "request_id", "outcome", F.col("emp_id").alias("new_emp_id")
            )
        }
    )
    release.write(
        append={
            "issued_keys": release.read("hire_keys")
            .select("new_emp_id")
            .dropna()
            .toDF("emp_id")
        }
    )


def _with_keys(release: Release, requests: DataFrame) -> DataFrame:
    used_keys = used_employee_keys(release)
    counter = read_key_counter(release, "employees")
    allocation = assign_missing_keys(
        requests, ["request_id"], "emp_id", used_keys, counter
    )
    return record_key_allocation(release, "employees", allocation)


def hire_keyed_insert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Insert hires one delivery at a time, using supplied keys and generating missing ones.

    Each date in ``cutoffs`` starts a new delivery. A request with a missing name or email or an unparseable date is
    'invalid', and one with a previously issued key is a 'clash'. Both go unmodified to ``keyed_hires_refused``. The
    'supplied' and 'generated' requests are appended to ``employees``, audited, and counted in ``dept_summary``.
    Returns every request processed so far with its delivery, its outcome and the main columns of its employee row.

    Requests hired by another job are skipped. A rerun processes only the deliveries that have new requests.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    for period_index, period in enumerate(split_into_periods(cutoffs)):
        insert = partial(_insert_delivery, turn=period_index)
        snapshot = warehouse.publish_once(
            "hire_keyed_insert", insert, ["hire_requests"], period=period
        )
    outcomes = snapshot.read("keyed_hire_outcomes")
    is_hired = F.col("emp_id").isNotNull()
    employees = snapshot.read("employees").select(
        "emp_id", "email", "salary", "status", "hire_date"
    )
    inserted = outcomes.filter(is_hired).join(employees, "emp_id", "left")
    return outcomes.filter(~is_hired).unionByName(inserted, allowMissingColumns=True)


def _insert_delivery(release: Release, period: Period, turn: int) -> None:
    incoming = release.delivered("hire_requests").filter(
        in_period("submitted_at", period)
    )
    requests, _ = run_concurrently(
        release.spark,
        lambda: register_new_requests(
            release, "keyed_hires_taken", incoming, HIRED_REQUESTS
        ),
        lambda: start_summary(release),
    )
    if not (
        delivery_no := resolve_delivery_number(release, "hire_requests", turn, requests)
    ):
        return
    filled = with_hire_defaults(with_digest(requests))
    checked = with_broken_rules(
        filled, (NOT_NULL, PARSEABLE_DATE), ["request_id"], release.read
    )
    checked = checked.withColumn("sent_key", F.col("emp_id")).withColumnRenamed(
        "broken_rules", "faults"
    )
    is_valid = F.col("faults") == ""
    invalid = checked.filter(~is_valid).withColumns(
        {"outcome": F.lit("invalid"), "emp_id": F.lit(None)}
    )
    resolved = stored(
        _with_keys(release, checked.filter(is_valid)).unionByName(invalid)
    )

    is_hired = F.col("emp_id").isNotNull()
    change = insert_rows(
        release.read("employees"),
        resolved.filter(is_hired),
        "submitted_at",
        "submitted_by",
    )
    reason = F.when(is_valid, F.col("outcome")).otherwise(F.col("faults"))
    rejected = restore_raw_requests(resolved.filter(~is_hired)).withColumn(
        "emp_id", F.col("sent_key")
    )
    appends = {
        "employees": change.inserted,
        "keyed_hires_refused": rejected.select(
            *requests.columns, reason.alias("reason")
        ),
        "keyed_hire_outcomes": resolved.select(
            "request_id", F.lit(delivery_no).alias("delivery"), "outcome", "emp_id"
        ),
        HIRED_REQUESTS: resolved.filter(is_hired).select(*LEDGER_COLUMNS),
    }
    write_with_audit(release, _with_submitter_metadata(change.log), {}, appends)


def salary_cap_new_rows_only(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Sequence[Rule] = (SALARY_CAP,),
    switched_off: Sequence[str] = (),
) -> DataFrame:
    """Enforce new ``rules``, by default a salary cap, on incoming requests but not on existing employees.

    Publishes ``hires_within_rules``, ``hires_against_rules`` and ``new_rule_trust``, where a rule is untrusted
    if existing rows violate it or ``switched_off`` disables it for this load. Returns every existing row as 'kept'
    (valid) or 'tolerated' (invalid) and every incoming row as 'accepted' or 'refused'.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "salary_cap_new_rows_only",
        _apply_new_rules,
        ["hire_requests"],
        rules=rules,
        switched_off=switched_off,
    )

    def build_report(
        df: DataFrame, origin: str, key: str, outcome: Column | str
    ) -> DataFrame:
        return df.select(
            F.lit(origin).alias("origin"),
            F.col(key).alias("row_id"),
            "salary",
            F.lit(outcome).alias("outcome"),
        )

    employees = with_broken_rules(
        snapshot.read("employees"), rules, ["emp_id"], snapshot.read
    )
    return (
        build_report(
            employees,
            "stored",
            "emp_id",
            F.when(F.col("broken_rules") == "", "kept").otherwise("tolerated"),
        )
        .union(
            build_report(
                snapshot.read("hires_within_rules"),
                "incoming",
                "request_id",
                "accepted",
            )
        )
        .union(
            build_report(
                snapshot.read("hires_against_rules"),
                "incoming",
                "request_id",
                "refused",
            )
        )
    )


def _apply_new_rules(
    release: Release, rules: Sequence[Rule], switched_off: Sequence[str]
) -> None:
    enabled_rules = exclude_rules(rules, switched_off)
    checked = with_broken_rules(
        release.delivered("hire_requests"), enabled_rules, ["request_id"], release.read
    )
    scorecard = (
        build_scorecard(
            release.read, {"employees": rules}, {"employees": ["emp_id"]}, by="name"
        )
        .withColumn("switched_off", F.col("name").isin(*switched_off))
        .withColumn("trusted", F.col("trusted") & ~F.col("switched_off"))
        .select(
            F.col("name").alias("rule_name"),
            "violating_rows",
            "switched_off",
            "trusted",
        )
    )
    run_concurrently(
        release.spark,
        lambda: release.route(
            checked, "broken_rules", "hires_within_rules", "hires_against_rules"
        ),
        lambda: release.write({"new_rule_trust": scorecard}),
    )
