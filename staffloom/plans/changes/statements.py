"""Employee updates and deletes driven by caller-supplied SQL predicates."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero
from staffloom.operators.changes import DELETE, UPDATE, Change, apply_change_log
from staffloom.operators.joins import any_of, lookup_join, union_all
from staffloom.operators.referential import delete_with_actions
from staffloom.operators.rules import (
    Check,
    NotExistsIn,
    Rule,
    RulesBroken,
    max_lengths,
    required,
)
from staffloom.operators.validation import require_valid
from staffloom.plans.bookkeeping import (
    employee_audit_records,
    with_change_metadata,
    start_summary,
    write_with_audit,
)
from staffloom.plans.staff_rules import (
    EMPLOYEE_TEXT_WIDTHS,
    REQUIRED_EMPLOYEE_COLUMNS,
    RULES,
)
from staffloom.sources.literals import literal_rows
from staffloom.sources.schemas import COLUMNS
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Snapshot, Warehouse


@dataclass(frozen=True)
class Statement:
    """An update (``set``) or ``delete`` of the employees that match the SQL predicate ``where``.

    The SQL in ``where`` and ``set`` can reference employee columns, department columns, and ``is_manager`` (whether
    any ``manager_id`` references the employee). String comparisons ignore case and trailing spaces, and rows for which
    the predicate is null do not match.
    """

    where: str
    set: Mapping[str, str] | None = None
    delete: bool = False

    def __post_init__(self):
        if bool(self.set) == self.delete:
            raise ValueError("A statement either sets columns or deletes")
        if invalid_columns := [
            name
            for name in self.set or ()
            if name == "emp_id" or name not in COLUMNS["employees"]
        ]:
            raise ValueError(f"Cannot set {', '.join(invalid_columns)}")


DEFAULT_STATEMENTS = (
    Statement("dept_name = 'Logistics'", {"status": "'active'"}),
    Statement("status = 'pending'", {"salary": "98000"}),
    Statement("status = 'active'", {"salary": "salary - 50000"}),
    Statement("age NOT BETWEEN 18 AND 65", delete=True),
    Statement("age NOT BETWEEN 18 AND 65 AND NOT is_manager", delete=True),
)

_LOG = "statement_log"
_LAST_CALL = "last_statement_call"
_LOG_SCHEMA = (
    "release int, call_id string, statement_no int, statement string, refused_by string"
)
_TABLES_USED = ("employees", "departments", "employee_details", "emp_projects")
_COLUMN_RULES = (
    *RULES["employees"],
    NotExistsIn("uq_email", "other_employees", {"email": "email"}),
    *(required("not_null", name) for name in REQUIRED_EMPLOYEE_COLUMNS),
    *(
        max_lengths("too_long", {name: width})
        for name, width in EMPLOYEE_TEXT_WIDTHS.items()
    ),
)


def conditional_employee_change(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    statements: Sequence[Statement | Mapping] = DEFAULT_STATEMENTS,
    changed_at: date | None = None,
    changed_by: str | None = None,
    call_id: str | None = None,
) -> DataFrame:
    """Run employee updates and deletes in order. Each is atomic and sees the result of the previous one.

    A statement is {"where": condition, "set": {column: value}} or {"where": condition, "delete": true}, in SQL. An
    update is rejected if a value it writes violates a constraint, and a delete if a retained employee reports to a
    deleted one. Accepted statements are published with their cascades, audit records and ``dept_summary``.
    ``statement_log`` records any violated constraints. Returns one row per statement and matched employee.

    Resubmitted statements are applied again unless the call is a retry. A call is a retry if the previous call with
    these statements was interrupted, or if it was the most recent call overall, was made by the same user, and the
    tables have not changed since. Pass ``call_id`` as an explicit idempotency key: the same statements run once per ID.
    """
    statements = [
        item if isinstance(item, Statement) else Statement(**item)
        for item in statements
    ]
    if not statements:
        raise ValueError("Give at least one statement")
    warehouse = Warehouse(spark, input_dir, output_dir)
    script_id = _digest(statements)
    call = (
        f"{script_id}/{call_id}"
        if call_id
        else _resolve_call_id(warehouse, script_id, len(statements), changed_by)
    )
    run_statement = partial(
        _run_statement,
        statements=statements,
        changed_at=changed_at,
        changed_by=changed_by,
    )
    snapshots = [
        warehouse.publish_once(
            "conditional_employee_change", run_statement, call=call, number=number
        )
        for number in range(1, len(statements) + 1)
    ]
    return union_all(snapshot.read("statement_outcomes") for snapshot in snapshots)


def _digest(value: object) -> str:
    return sha256(repr(value).encode()).hexdigest()[:16]


def _call_fingerprint(snapshot: Snapshot, call: str, user: str | None) -> str:
    """Hash the call ID, user and table paths. Republishing any of the tables changes the hash."""
    return _digest([call, user, *map(snapshot.paths, _TABLES_USED)])


def _resolve_call_id(
    snapshot: Snapshot, script_id: str, num_statements: int, user: str | None
) -> str:
    """Return the ID of the last call for ``script_id`` if this call is a retry, otherwise a new ID."""
    if snapshot.has(_LOG):
        last = (
            snapshot.read(_LOG)
            .filter(F.col("call_id").startswith(f"{script_id}#"))
            .orderBy(F.desc("release"))
            .first()
        )
        if last and (
            last.statement_no < num_statements
            or snapshot.records[_LAST_CALL]
            == _call_fingerprint(snapshot, last.call_id, user)
        ):
            return last.call_id
    return f"{script_id}#{snapshot.version + 1}"


def _run_statement(
    release: Release,
    statements: Sequence[Statement],
    call: str,
    number: int,
    changed_at: date | None,
    changed_by: str | None,
) -> None:
    statement = statements[number - 1]
    start_summary(release)
    log = stored(
        with_change_metadata(
            _plan_change_log(release, statement), changed_at, changed_by
        )
    )
    try:
        changes, rejection_reason = (
            _build_validated_changes(release, statement, log),
            None,
        )
    except RulesBroken as exc:
        changes, rejection_reason = {}, str(exc)

    tables = {table: change.after for table, change in changes.items()}
    tables["statement_outcomes"] = _build_outcome_report(log, changes).select(
        F.lit(number).alias("statement_no"), "*"
    )
    if changes:
        write_with_audit(release, log, tables)
    else:
        release.write(tables)
    log_entry = release.version + 1, call, number, repr(statement), rejection_reason
    release.record(_LAST_CALL, _call_fingerprint(release, call, changed_by))
    release.write(append={_LOG: literal_rows(release.spark, [log_entry], _LOG_SCHEMA)})


def _extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return the lowercased word tokens in the SQL expressions, a superset of the referenced column names."""
    return set(re.findall(r"\w+", " ".join(expressions).lower()))


def _plan_change_log(release: Release, statement: Statement) -> DataFrame:
    """Build the statement's proposed change log. ``misfit`` flags rows where a cast to the column type fails."""
    employees = release.read("employees")
    set_exprs = {name: str(sql) for name, sql in (statement.set or {}).items()}
    identifiers = _extract_identifiers([statement.where, *set_exprs.values()])
    view = employees.withColumn("old", F.struct(*employees.columns))
    if identifiers & COLUMNS["departments"].keys() - {"dept_id"}:
        view = lookup_join(view, release.read("departments"), "dept_id")
    if "is_manager" in identifiers:
        managers = employees.select(
            F.col("manager_id").alias("emp_id"), F.lit(True).alias("is_manager")
        ).distinct()
        view = view.join(managers, "emp_id", "left").fillna({"is_manager": False})
    collated_cols = {
        name: F.collate(name, "UTF8_LCASE_RTRIM")
        for name, dtype in view.dtypes
        if dtype == "string"
    }

    casts = {
        name: F.expr(sql).try_cast(COLUMNS["employees"][name])
        for name, sql in set_exprs.items()
    }
    after_image = F.struct(
        *(casts.get(name, F.col("old")[name]).alias(name) for name in employees.columns)
    )
    cast_failed = any_of(
        [
            F.lit(False),
            *(
                F.expr(set_exprs[name]).isNotNull() & casts[name].isNull()
                for name in casts
            ),
        ]
    )
    op = F.lit(DELETE if statement.delete else UPDATE)
    matched = view.withColumns(collated_cols).filter(statement.where)
    return matched.select(
        "emp_id",
        op.alias("op"),
        "old",
        after_image.alias("new"),
        cast_failed.alias("misfit"),
    )


def _build_validated_changes(
    release: Release, statement: Statement, log: DataFrame
) -> dict[str, Change]:
    """Return the changes by table, or an empty dict if no rows match.

    Raises ``RulesBroken`` if the statement violates a constraint.
    """
    if log.isEmpty():
        return {}
    if statement.delete:
        return delete_with_actions(
            release.read, RULES, "employees", log.select("emp_id")
        )

    def resolve_table(name: str) -> DataFrame:
        return (
            employees.join(log, "emp_id", "left_anti")
            if name == "other_employees"
            else release.read(name)
        )

    def references_updated_column(rule: Rule) -> bool:
        columns = (
            _extract_identifiers([rule.condition])
            if isinstance(rule, Check)
            else rule.columns
        )
        return not statement.set.keys().isdisjoint(columns)

    employees = release.read("employees")
    rules = [
        Check("out_of_range", "NOT misfit"),
        *filter(references_updated_column, _COLUMN_RULES),
    ]
    require_valid(log.select("new.*", "misfit"), rules, ["emp_id"], resolve_table)
    return {"employees": apply_change_log(employees, log, "emp_id")}


def _build_outcome_report(log: DataFrame, changes: Mapping[str, Change]) -> DataFrame:
    is_applied = F.lit(bool(changes))
    after_image = F.when(~is_applied, F.col("old")).when(
        F.col("op") != DELETE, F.col("new")
    )
    images = {"old": F.col("old"), "new": after_image}
    audit_records = employee_audit_records(log.filter(is_applied)).select(
        "emp_id", "action"
    )
    cascaded_deletes = [
        change.deleted.select("emp_id")
        for table, change in changes.items()
        if table != "employees"
    ]
    cascade_counts = (
        union_all([log.select("emp_id").limit(0), *cascaded_deletes])
        .groupBy("emp_id")
        .count()
    )
    return (
        log.join(audit_records, "emp_id", "left")
        .join(cascade_counts, "emp_id", "left")
        .select(
            "emp_id",
            is_applied.alias("applied"),
            *(
                image[name].alias(f"{side}_{name}")
                for name in ("salary", "status")
                for side, image in images.items()
            ),
            F.col("action").isNotNull().alias("audited"),
            coalesce_zero("count").alias("dependents_deleted"),
        )
    )
