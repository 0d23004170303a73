"""Budget transfers and salary raises, validated before publishing."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import choose, coalesce_zero
from staffloom.functions.text import text_in
from staffloom.operators.changes import (
    Change,
    apply_in_stages,
    deduplicate_deliveries,
    update_where,
)
from staffloom.operators.joins import lookup_join
from staffloom.operators.rules import RulesBroken
from staffloom.operators.skew import HotKeys
from staffloom.plans.bookkeeping import (
    union_published_tables,
    with_change_metadata,
    write_with_audit,
)
from staffloom.sources.literals import literal_rows
from staffloom.sources.schemas import COLUMNS
from staffloom.sources.scratch import materialize_unless_small, stored
from staffloom.sources.warehouse import Release, Warehouse

_WIDE_AMOUNT_TYPE = "decimal(25,2)"
_STAGE_REPORT_SCHEMA = "stage_no int, dept_name string, outcome string, raised_payroll decimal(30,2), failure string"


def budget_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transfer budget between departments, applying each debit and its credit atomically.

    Publishes ``departments`` after verifying that the total budget is unchanged. Requests are appended to
    ``transfers_applied`` or, with their ``problem``, to ``transfers_rejected``, and are never reprocessed.
    Returns ``budget_movements``, one row per department. Overdrafts are flagged there, not rejected. The returned
    ``old_budget`` is cast to the source type, so it is null if earlier transfers overflowed that type; the stored
    table keeps the full value.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    movements = warehouse.publish_once(
        "budget_transfers", _apply_transfers, ["dept_requests"]
    ).read("budget_movements")
    return movements.withColumn(
        "old_budget", F.col("old_budget").try_cast(COLUMNS["departments"]["budget"])
    )


def _apply_transfers(release: Release) -> None:
    departments = release.read("departments")
    requests = (
        release.delivered("dept_requests")
        .filter(F.col("kind") == "transfer")
        .drop("kind")
    )
    processed_ids = union_published_tables(
        release, ("transfers_applied", "transfers_rejected"), "request_id"
    )
    validated_requests = _validate_transfers(
        deduplicate_deliveries(requests, "request_id", processed_ids), departments
    )
    transfers = release.route(
        validated_requests,
        "problem",
        "transfers_applied",
        "transfers_rejected",
        append=True,
    )
    release.write({"budget_movements": _compute_budget_changes(departments, transfers)})

    movements = release.read("budget_movements")
    old_total, new_total = movements.agg(
        F.sum("old_budget"), F.sum("new_budget")
    ).first()
    if old_total != new_total:
        raise RulesBroken(
            f"The transfers would change the total budget from {old_total} to {new_total}"
        )
    updated = departments.drop("budget").join(
        movements.select("dept_id", F.col("new_budget").alias("budget")), "dept_id"
    )
    release.write({"departments": updated.select(*departments.columns)})


def _validate_transfers(transfers: DataFrame, departments: DataFrame) -> DataFrame:
    budget_flags = departments.select("dept_id", F.col("budget").isNotNull())
    hot_keys = HotKeys(transfers, ["dept_id"], ["to_dept_id"])
    with_payer = lookup_join(
        transfers,
        budget_flags.toDF("dept_id", "payer_funded"),
        "dept_id",
        origin=hot_keys,
    )
    enriched = lookup_join(
        with_payer,
        budget_flags.toDF("to_dept_id", "payee_funded"),
        "to_dept_id",
        origin=hot_keys,
    )
    rejection_reason = (
        F.when(~(F.col("amount") > 0).eqNullSafe(True), "amount_not_positive")
        .when(F.col("payer_funded").isNull(), "unknown_payer")
        .when(F.col("payee_funded").isNull(), "unknown_payee")
        .when(~F.col("payer_funded"), "payer_without_budget")
        .when(~F.col("payee_funded"), "payee_without_budget")
    )
    return enriched.select(*transfers.columns, rejection_reason.alias("problem"))


def _compute_budget_changes(departments: DataFrame, transfers: DataFrame) -> DataFrame:
    legs = transfers.select(
        "amount",
        F.posexplode(F.array("dept_id", "to_dept_id")).alias("side", "dept_id"),
    )
    debits, credits = (
        F.sum(F.when(F.col("side") == side, F.col("amount"))) for side in (0, 1)
    )
    totals = legs.groupBy("dept_id").agg(
        debits.alias("paid"), credits.alias("received")
    )
    return (
        departments.join(totals, "dept_id", "left")
        .select(
            "dept_id",
            "dept_name",
            F.col("budget").cast(_WIDE_AMOUNT_TYPE).alias("old_budget"),
            coalesce_zero("paid", _WIDE_AMOUNT_TYPE).alias("debits"),
            coalesce_zero("received", _WIDE_AMOUNT_TYPE).alias("credits"),
        )
        .withColumn(
            "new_budget",
            (F.col("old_budget") - F.col("debits") + F.col("credits")).cast(
                _WIDE_AMOUNT_TYPE
            ),
        )
        .withColumn("overdrawn", (F.col("new_budget") < 0).eqNullSafe(True))
    )


def staged_salary_raise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] = ("Field Service", "Treasury"),
    percent: Decimal = Decimal(10),
    changed_at: date | None = None,
    changed_by: str | None = None,
) -> DataFrame:
    """Raise salaries one named department at a time, rolling back to the last successful stage on failure.

    A stage fails if a new salary overflows the column type or a department's new payroll exceeds its budget.
    The failed stage is marked 'undone', later stages 'skipped' and earlier ones 'kept'. Publishes ``employees``, their
    audit records, and each stage's payroll and failure reason as ``raise_stages``. Returns ``raise_outcomes``, the
    old and new salary of every employee.
    """
    if len({name.rstrip(" ").lower() for name in stages}) != len(stages) or not stages:
        raise ValueError("Name at least one department, and each only once")
    warehouse = Warehouse(spark, input_dir, output_dir)
    raise_pay = partial(
        _apply_staged_raises, changed_at=changed_at, changed_by=changed_by
    )
    factor = (1 + Decimal(str(percent)) / 100).normalize()
    return warehouse.publish_once(
        "staged_salary_raise", raise_pay, stages=stages, factor=factor
    ).read("raise_outcomes")


def _apply_staged_raises(
    release: Release,
    stages: Sequence[str],
    factor: Decimal,
    changed_at: date | None,
    changed_by: str | None,
) -> None:
    spark = release.spark
    employees = release.read("employees")
    stage_no = F.coalesce(
        *(
            F.when(text_in("dept_name", name), number)
            for number, name in enumerate(stages, 1)
        )
    )
    departments = materialize_unless_small(
        release.read("departments")
        .select("dept_id", "budget", stage_no.alias("stage_no"))
        .dropna(subset="stage_no")
    )
    eligible = stored(
        lookup_join(employees, departments, "dept_id", "inner")
    ).withColumn("old_salary", F.col("salary"))
    new_salary = F.round(F.col("salary") * F.lit(factor), 2)
    payroll_by_stage: dict[int, Decimal | None] = {}

    def apply_stage(number: int, df: DataFrame) -> Change:
        in_stage = F.col("stage_no") == number
        payroll_by_stage[number], failure_reason = _validate_raise(
            df.filter(in_stage), new_salary
        )
        if failure_reason:
            raise RulesBroken(failure_reason)
        return update_where(df, in_stage, {"salary": new_salary})

    change, statuses, error = apply_in_stages(
        eligible, [partial(apply_stage, n + 1) for n in range(len(stages))]
    )
    ineligible = lookup_join(employees, departments, "dept_id", "left_anti").withColumn(
        "old_salary", F.col("salary")
    )
    all_employees = change.after.unionByName(ineligible, allowMissingColumns=True)
    outcome = F.coalesce(choose(F.col("stage_no"), statuses), F.lit("none")).alias(
        "outcome"
    )
    report_rows = [
        (
            number,
            name,
            status,
            payroll_by_stage.get(number),
            error if status == "undone" else None,
        )
        for number, (name, status) in enumerate(zip(stages, statuses, strict=True), 1)
    ]
    tables = {
        "employees": all_employees.select(*employees.columns),
        "raise_outcomes": all_employees.select(
            "emp_id", "old_salary", F.col("salary").alias("new_salary"), outcome
        ),
        "raise_stages": literal_rows(spark, report_rows, _STAGE_REPORT_SCHEMA),
    }
    write_with_audit(
        release, with_change_metadata(change.log, changed_at, changed_by), tables
    )


def _validate_raise(employees: DataFrame, new_salary: Column) -> Row:
    """Return the total payroll of ``employees`` after the raise, and the failure reason, if any."""
    overflows = F.count(new_salary) - F.count(
        new_salary.try_cast(employees.schema["salary"].dataType)
    )
    is_over_budget = F.bool_or(F.col("payroll") > F.col("budget"))
    failure_reason = F.when(F.sum("outgrown") > 0, "salary_out_of_range").when(
        is_over_budget, "over_budget"
    )
    totals = employees.groupBy("dept_id", "budget").agg(
        F.sum(new_salary).alias("payroll"), overflows.alias("outgrown")
    )
    return totals.agg(F.sum("payroll"), failure_reason).first()
